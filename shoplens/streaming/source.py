"""Stream sources of the raw ad-click log.

A file source reads log records (``log_offset, log_partition, arrival_time,
value``) as they land in a folder, in file order; a Kafka source maps the
topic's records to the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoplens.schemas import AD_CLICK_LOG


#: Offsets count up within a partition of the log.
RECORD_KEY = ["log_partition", "log_offset"]


def without_copies(stream: DataFrame, delay: str | None = None) -> DataFrame:
    """Each log record once, however late it arrives.

    The keys seen so far are kept as state on disk (:func:`start_query`).  A ``delay`` bounds that state, but records that
    arrive further behind the newest are then lost."""
    if delay is None:
        return stream.dropDuplicates(RECORD_KEY)
    return stream.withWatermark("arrival_time", delay).dropDuplicatesWithinWatermark(RECORD_KEY)


def ad_log_stream(spark: SparkSession, folder: str, *, glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Log records from the Parquet files landing in ``folder`` (and below)."""
    reader = spark.readStream.schema(AD_CLICK_LOG).option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def kafka_ad_log_stream(spark: SparkSession, brokers: str, topic: str,
                        starting_offsets: str = "latest") -> DataFrame:
    """Log records of a Kafka topic: offset, partition, broker timestamp as
    arrival time and the value as text.  Needs the Kafka connector on the
    class path."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", brokers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .load()
            .select(F.col("offset").alias("log_offset"),
                    F.col("partition").alias("log_partition"),
                    F.col("timestamp").alias("arrival_time"),
                    F.col("value").cast("string").alias("value")))


def read_through(batch: DataFrame) -> None:
    """Reads a micro-batch whose results are stored already.  Spark needs it read
    to the end, or it loses track of the copies that it removed."""
    batch.write.format("noop").mode("overwrite").save()


def start_query(spark: SparkSession, writer: DataStreamWriter, checkpoint: str, available_now: bool,
                interval: str) -> StreamingQuery:
    """Starts a query whose state is kept on disk, so that it may outgrow the
    executors' memory."""
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        writer = writer.option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()
    finally:
        spark.conf.set(setting, before)
