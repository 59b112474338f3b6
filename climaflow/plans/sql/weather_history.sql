-- Every named reading with its position in its city, newest first, NULL timestamps last.
SELECT CAST(row_number() OVER (PARTITION BY city ORDER BY "timestamp" DESC NULLS LAST, id) AS INTEGER) AS pos,
       id, city, temperature, humidity, "timestamp"
FROM weather_readings WHERE city IS NOT NULL
