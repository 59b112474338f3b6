-- All weather readings of the city Valdoria, matched exactly.
SELECT id, city, temperature, humidity, "timestamp" FROM weather_readings WHERE city = 'Valdoria'
