-- Ids after the weather store's largest id, in arrival order of the weather messages.
WITH m AS (SELECT DISTINCT "partition", "offset", record_ts FROM topic_log WHERE topic = 'weather-data')
SELECT "partition", "offset",
       (SELECT coalesce(max(id), 0) FROM weather_readings)
         + row_number() OVER (ORDER BY record_ts, "partition", "offset") AS id
FROM m
