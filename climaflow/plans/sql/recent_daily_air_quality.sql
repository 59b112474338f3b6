-- The ten newest daily mean AQI rows; NULL date last, ties by city with NULL first.
WITH daily AS (
  SELECT DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER) AS date,
         city, avg(aqi) AS avg_aqi
  FROM air_readings GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY date DESC NULLS LAST, city ASC NULLS FIRST) AS INTEGER) AS rank,
       date, city, avg_aqi
FROM daily
ORDER BY date DESC NULLS LAST, city ASC NULLS FIRST
LIMIT 10
