-- Both daily tables as (feed, date, city, avg_value).
SELECT 'weather' AS feed, DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER) AS date,
       city, avg(temperature) AS avg_value
FROM weather_readings GROUP BY 2, 3
UNION ALL
SELECT 'air' AS feed, DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER) AS date,
       city, avg(aqi) AS avg_value
FROM air_readings GROUP BY 2, 3
