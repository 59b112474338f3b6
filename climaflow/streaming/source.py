"""The message log as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climaflow.schemas import LOG_SCHEMA
from climaflow.sources.log import from_kafka


def read_log_stream(spark: SparkSession, path: str, glob: str | None = None,
                    files_per_trigger: int | None = None, fmt: str = "parquet",
                    options: dict | None = None, topic: str | None = None) -> DataFrame:
    """The log's fixed columns as a stream, or those of one topic.

    ``fmt="kafka"`` subscribes to a broker instead (``options`` carry the
    servers, ``subscribe`` and ``startingOffsets=earliest``).  Landed files may
    repeat records; :func:`climaflow.streaming.offsets.first_copies` drops the
    copies once a query has cut the columns down to those it needs.
    """
    if fmt == "kafka":
        stream = from_kafka(spark.readStream.format("kafka").options(**(options or {})).load())
    else:
        reader = spark.readStream.schema(LOG_SCHEMA).format(fmt).options(**(options or {}))
        if glob:
            reader = reader.option("pathGlobFilter", glob)
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
        stream = reader.load(path)
    return stream.where(F.col("topic") == F.lit(topic)) if topic else stream
