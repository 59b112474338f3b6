-- Each weather city with its station, whether an alias maps it, and the station's air readings.
WITH s AS (
  SELECT w.city, coalesce(a.station, w.city) AS station, a.city IS NOT NULL AS aliased
  FROM (SELECT DISTINCT city FROM weather_readings WHERE city IS NOT NULL) w
  LEFT JOIN city_aliases a ON a.city = w.city),
r AS (
  SELECT city AS station, count(*) AS n, min("timestamp") AS lo, max("timestamp") AS hi
  FROM air_readings WHERE city IS NOT NULL GROUP BY 1)
SELECT s.city, s.station, s.aliased, coalesce(r.n, 0) AS air_readings,
       r.lo AS first_air_timestamp, r.hi AS last_air_timestamp
FROM s LEFT JOIN r ON r.station = s.station
