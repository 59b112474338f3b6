-- Each station's newest air reading: greatest timestamp, NULL last, ties to the smaller id.
SELECT id, city, aqi, pm25, pm10, "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY "timestamp" DESC NULLS LAST, id) AS rn
  FROM air_readings WHERE city IS NOT NULL)
WHERE rn = 1
