-- First stored weather reading per (city, timestamp); rows with a NULL key part all stay.
SELECT id, city, temperature, humidity, "timestamp" FROM weather_readings w
WHERE city IS NULL OR "timestamp" IS NULL
   OR NOT EXISTS (SELECT 1 FROM weather_readings e
                  WHERE e.city = w.city AND e."timestamp" = w."timestamp" AND e.id < w.id)
