-- Both feed topics once per record, with seq in arrival order.
WITH m AS (SELECT DISTINCT topic, "partition", "offset", record_ts, "value" FROM topic_log
           WHERE topic IN ('weather-data', 'air-quality-data'))
SELECT topic, "partition", "offset", record_ts, "value",
       row_number() OVER (ORDER BY record_ts, topic, "partition", "offset") AS seq
FROM m
