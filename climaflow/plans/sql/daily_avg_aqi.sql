-- Mean AQI per UTC date and station over all stored air readings.
SELECT DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER) AS date,
       city, avg(aqi) AS avg_aqi
FROM air_readings
GROUP BY 1, 2
