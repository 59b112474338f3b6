-- One row per broker record; landing copies are identical.
SELECT DISTINCT topic, "partition", "offset", record_ts, "key", "value" FROM topic_log
