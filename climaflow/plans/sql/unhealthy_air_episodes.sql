WITH once AS (
  SELECT city, timestamp, arg_min(aqi, id) AS aqi FROM air_readings
  WHERE city IS NOT NULL AND aqi IS NOT NULL AND timestamp IS NOT NULL GROUP BY city, timestamp
), marked AS (
  SELECT *, CASE WHEN aqi > 100 AND lag(aqi) OVER w > 100 AND timestamp - lag(timestamp) OVER w <= 86400 THEN 0 ELSE 1 END AS begins
  FROM once WINDOW w AS (PARTITION BY city ORDER BY timestamp)
), runs AS (
  SELECT *, sum(begins) OVER (PARTITION BY city ORDER BY timestamp) AS run FROM marked
)
SELECT city, min(timestamp) AS start_timestamp, max(timestamp) AS end_timestamp, count(*) AS readings, max(aqi) AS peak_aqi
FROM runs WHERE aqi > 100 GROUP BY city, run
