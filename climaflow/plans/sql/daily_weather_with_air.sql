-- Per city and UTC date: mean temperature beside the mean AQI of the city's station on that date.
WITH w AS (
  SELECT DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER) AS date, city,
         avg(temperature) AS avg_temperature
  FROM weather_readings WHERE city IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2),
a AS (
  SELECT DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER) AS date, city AS station,
         avg(aqi) AS avg_aqi
  FROM air_readings WHERE city IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2),
s AS (
  SELECT w.city, coalesce(al.station, w.city) AS station
  FROM (SELECT DISTINCT city FROM weather_readings WHERE city IS NOT NULL) w
  LEFT JOIN city_aliases al ON al.city = w.city)
SELECT w.date, w.city, s.station, w.avg_temperature, a.avg_aqi
FROM w JOIN s ON s.city = w.city
LEFT JOIN a ON a.date = w.date AND a.station = s.station
