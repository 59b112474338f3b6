-- Mean temperature per America/Santiago calendar date and city (daylight saving included).
SELECT CAST(timezone('America/Santiago', to_timestamp("timestamp")) AS DATE) AS date,
       city, avg(temperature) AS avg_temperature
FROM weather_readings
GROUP BY 1, 2
