-- Each distinct weather city with its station, or itself when it has no alias.
SELECT w.city, coalesce(a.station, w.city) AS station
FROM (SELECT DISTINCT city FROM weather_readings WHERE city IS NOT NULL) w
LEFT JOIN city_aliases a ON a.city = w.city
