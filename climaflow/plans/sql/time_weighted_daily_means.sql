WITH every AS (
  SELECT 'weather' AS feed, city, timestamp, arg_min(temperature, id) AS value FROM weather_readings
  WHERE city IS NOT NULL AND timestamp IS NOT NULL AND temperature IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'air', city, timestamp, arg_min(aqi, id) FROM air_readings
  WHERE city IS NOT NULL AND timestamp IS NOT NULL AND aqi IS NOT NULL GROUP BY ALL),
followed AS (
  SELECT *, lead(timestamp) OVER (PARTITION BY feed, city ORDER BY timestamp) AS following FROM every),
held AS (SELECT *, least(following, timestamp + 86400) AS until FROM followed WHERE following IS NOT NULL),
days AS (SELECT *, unnest(range(timestamp // 86400, (until - 1) // 86400 + 1)) AS day FROM held),
parts AS (SELECT *, least(until, (day + 1) * 86400) - greatest(timestamp, day * 86400) AS seconds FROM days)
SELECT feed, DATE '1970-01-01' + CAST(day AS INTEGER) AS date, city, sum(value * seconds) / sum(seconds) AS mean_value,
       CAST(sum(seconds) AS BIGINT) AS covered_seconds
FROM parts GROUP BY feed, day, city
