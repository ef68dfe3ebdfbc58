"""The raw message stream.

Messages are plain ';'-separated strings. From Kafka the key is ignored and
offset, partition and broker timestamp become ``msg_offset``,
``topic_partition`` and ``arrival_time``. From files (Parquet, JSON) the
table already has those columns and is read with the declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.sources.schemas import TXN_MESSAGES


def read_messages(spark: SparkSession, path: str | None, fmt: str = "parquet",
                  options: dict[str, str] | None = None, glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to the message stream; columns msg_offset, topic_partition, arrival_time, value."""
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        raw = reader.load()
        return raw.select(F.col("offset").alias("msg_offset"), F.col("partition").alias("topic_partition"),
                          F.col("timestamp").alias("arrival_time"), F.col("value").cast("string").alias("value"))
    reader = reader.schema(TXN_MESSAGES)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).select("msg_offset", "topic_partition", "arrival_time", "value")


def start_message_copy(messages: DataFrame, out: str, checkpoint: str, once: bool = True):
    """Land the stream unchanged in a Parquet folder; a restart resumes after the last batch."""
    w = messages.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="1 second")
    return w.start(out)
