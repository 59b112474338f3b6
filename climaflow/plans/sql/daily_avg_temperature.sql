-- Mean temperature per UTC date and city over all stored weather readings.
SELECT DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER) AS date,
       city, avg(temperature) AS avg_temperature
FROM weather_readings
GROUP BY 1, 2
