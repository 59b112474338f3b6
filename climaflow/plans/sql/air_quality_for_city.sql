-- For each weather city, every air reading of its station.
WITH s AS (
  SELECT w.city AS requested_city, coalesce(a.station, w.city) AS station
  FROM (SELECT DISTINCT city FROM weather_readings WHERE city IS NOT NULL) w
  LEFT JOIN city_aliases a ON a.city = w.city)
SELECT s.requested_city, r.id, r.city, r.aqi, r.pm25, r.pm10, r."timestamp"
FROM air_readings r JOIN s ON r.city = s.station
