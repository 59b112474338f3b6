WITH every AS (
  SELECT 'temperature' AS measure, id, city, timestamp, temperature AS value FROM weather_readings
  UNION ALL SELECT 'aqi', id, city, timestamp, aqi FROM air_readings),
placed AS (
  SELECT *, date_trunc('month', make_timestamp(timestamp * 1000000)) AS month, timestamp // 3600 % 24 AS hour
  FROM every WHERE city IS NOT NULL AND timestamp IS NOT NULL AND value IS NOT NULL),
described AS (
  SELECT *, median(value) OVER g AS usual, count(*) OVER g AS readings FROM placed
  WINDOW g AS (PARTITION BY measure, city, month, hour)),
spread AS (
  SELECT *, median(abs(value - usual)) OVER (PARTITION BY measure, city, month, hour) AS spread FROM described)
SELECT measure, id, city, timestamp, value, usual, spread, readings FROM spread WHERE abs(value - usual) > 5 * spread
