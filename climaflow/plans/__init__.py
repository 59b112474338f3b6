"""Runnable jobs.  Each takes ``(spark, source_dir)``: a folder holding the
landed tables as ``<name>.parquet`` (``topic_log``, ``weather_responses``,
``air_responses``, ``weather_readings``, ``air_readings``, ``city_aliases``),
and returns a DataFrame.  Jobs that write (stores, daily tables, topics,
quarantine) write into a fresh run folder under ``spark.checkpoint.dir`` and
return what they wrote, read back."""
