-- For each weather city, the first stored (smallest id) air reading of its station.
WITH s AS (
  SELECT w.city AS requested_city, coalesce(a.station, w.city) AS station
  FROM (SELECT DISTINCT city FROM weather_readings WHERE city IS NOT NULL) w
  LEFT JOIN city_aliases a ON a.city = w.city),
f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY city ORDER BY id) AS rn
                 FROM air_readings WHERE city IS NOT NULL) WHERE rn = 1)
SELECT s.requested_city, f.id, f.city, f.aqi, f.pm25, f.pm10, f."timestamp"
FROM f JOIN s ON f.city = s.station
