-- Per feed, cities whose newest stored reading trails the feed's newest reading by more than a day.
WITH n AS (
  SELECT 'weather' AS feed, city, max("timestamp") AS last_timestamp FROM weather_readings
  WHERE city IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY city
  UNION ALL
  SELECT 'air' AS feed, city, max("timestamp") AS last_timestamp FROM air_readings
  WHERE city IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY city),
e AS (SELECT feed, max(last_timestamp) AS "end" FROM n GROUP BY feed)
SELECT n.feed, n.city, n.last_timestamp, e."end" - n.last_timestamp AS age
FROM n JOIN e ON e.feed = n.feed
WHERE e."end" - n.last_timestamp > 86400
