-- First stored weather reading per timestamp alone; rows with a NULL timestamp all stay.
SELECT id, city, temperature, humidity, "timestamp" FROM weather_readings w
WHERE "timestamp" IS NULL
   OR NOT EXISTS (SELECT 1 FROM weather_readings e WHERE e."timestamp" = w."timestamp" AND e.id < w.id)
