-- UTC calendar date of each weather reading.
SELECT id, DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER) AS date FROM weather_readings
