-- Each city's newest weather reading: greatest timestamp, NULL last, ties to the smaller id.
SELECT id, city, temperature, humidity, "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY "timestamp" DESC NULLS LAST, id) AS rn
  FROM weather_readings WHERE city IS NOT NULL)
WHERE rn = 1
