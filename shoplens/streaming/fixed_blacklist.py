"""Ad reports kept by native stateful streams against a fixed blacklist.

With the blacklist fixed for the run there is no feedback loop, so Spark's
own state store keeps the running counts: a streaming aggregation in update
mode emits the keys whose counts changed, with their absolute values, and a
``foreachBatch`` sink records them per epoch (:mod:`shoplens.streaming.state`).
Writing absolute counts makes a replayed batch harmless, and the state store
and the sink both resume from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators import ads as D
from shoplens.sinks import ad_tables
from shoplens.sinks.tables import upsert_accumulate
from shoplens.sources.ad_log import parse_records
from shoplens.streaming.source import ad_log_stream, start_query, without_copies
from shoplens.streaming.state import EpochState, TableSpec


def _spec(name: str, keys: list[str], types: list[T.DataType]) -> TableSpec:
    fields = [T.StructField(k, t) for k, t in zip(keys, types)] + [
        T.StructField("click_count", T.LongType())]
    return TableSpec(name, T.StructType(fields), "latest", tuple(keys))


CITY_SPEC = _spec("city_totals", ["event_date", "province", "city", "ad_id"],
                  [T.DateType(), T.StringType(), T.StringType(), T.LongType()])
MINUTE_SPEC = _spec("minute_counts", ["minute_start", "ad_id"], [T.TimestampType(), T.LongType()])
USER_AD_SPEC = _spec("user_ad_counts", ["event_date", "user_id", "ad_id"],
                     [T.DateType(), T.LongType(), T.LongType()])
PROVINCE_SPEC = _spec("province_totals", ["event_date", "province", "ad_id"],
                      [T.DateType(), T.StringType(), T.LongType()])
TOP_SPEC = TableSpec("province_top3", T.StructType([
    T.StructField("event_date", T.DateType()), T.StructField("province", T.StringType()),
    T.StructField("rank", T.IntegerType()), T.StructField("ad_id", T.LongType()),
    T.StructField("click_count", T.LongType())]), "latest", ("event_date", "province"))


def eligible_clicks(spark: SparkSession, log_dir: str, blacklist: DataFrame, *,
                    glob: str | None = None, max_files_per_trigger: int | None = None,
                    dedup_delay: str | None = None) -> DataFrame:
    """Valid clicks of users not on the fixed blacklist, as a stream; a record
    delivered twice counts once, and without a delay no record is too late."""
    stream = ad_log_stream(spark, log_dir, glob=glob, max_files_per_trigger=max_files_per_trigger)
    return D.drop_blacklisted(parse_records(without_copies(stream, dedup_delay)), blacklist)


class KeyedStream:
    """A streaming count written to an epoch-keyed sink under ``root``."""

    def __init__(self, spark: SparkSession, root: str, specs: list[TableSpec], generation: int = 50):
        self.state = EpochState(spark, root, specs, generation)

    def table(self, name: str) -> DataFrame:
        return self.state.read(name, self.state.last_committed())


def _start(counts: DataFrame, handler, checkpoint: str, available_now: bool,
           interval: str) -> StreamingQuery:
    return start_query(counts.sparkSession, counts.writeStream.outputMode("update").foreachBatch(handler), checkpoint,
                       available_now, interval)


def start_counts(clicks: DataFrame, sink: KeyedStream, spec: TableSpec, keys: list, checkpoint: str,
                 *, available_now: bool = True, interval: str = "5 seconds") -> StreamingQuery:
    """Running counts of ``clicks`` per ``keys`` (columns named as ``spec``),
    the changed keys of each batch recorded in the sink."""
    counts = clicks.groupBy(*keys).agg(F.count(F.lit(1)).alias("click_count"))

    def handler(batch: DataFrame, epoch: int) -> None:
        sink.state.write(spec.name, batch, epoch)
        sink.state.commit(epoch)

    return _start(counts, handler, checkpoint, available_now, interval)


def start_city_totals(clicks: DataFrame, sink: KeyedStream, checkpoint: str, **kw) -> StreamingQuery:
    keys = [D.event_date().alias("event_date"), "province", "city", "ad_id"]
    return start_counts(clicks, sink, CITY_SPEC, keys, checkpoint, **kw)


def start_minute_counts(clicks: DataFrame, sink: KeyedStream, checkpoint: str, **kw) -> StreamingQuery:
    keys = [F.date_trunc("minute", "event_time").alias("minute_start"), "ad_id"]
    return start_counts(clicks, sink, MINUTE_SPEC, keys, checkpoint, **kw)


def start_user_ad_counts(clicks: DataFrame, sink: KeyedStream, checkpoint: str, **kw) -> StreamingQuery:
    keys = [D.event_date().alias("event_date"), "user_id", "ad_id"]
    return start_counts(clicks, sink, USER_AD_SPEC, keys, checkpoint, **kw)


def start_province_top_ads(clicks: DataFrame, sink: KeyedStream, checkpoint: str, k: int = 3,
                           **kw) -> StreamingQuery:
    """Daily province totals in the state store; after each batch every touched
    (day, province) is re-ranked over its full running totals, not only the
    changed rows, and its group in the top-ads sink is replaced."""
    counts = (clicks.groupBy(D.event_date().alias("event_date"), "province", "ad_id")
              .agg(F.count(F.lit(1)).alias("click_count")))
    state = sink.state

    def handler(batch: DataFrame, epoch: int) -> None:
        state.write(PROVINCE_SPEC.name, batch, epoch)
        touched = state.read_epoch(PROVINCE_SPEC.name, epoch).select("event_date", "province").distinct()
        totals = state.read(PROVINCE_SPEC.name, epoch).join(touched, ["event_date", "province"], "left_semi")
        w = Window.partitionBy("event_date", "province").orderBy(F.desc("click_count"), F.asc("ad_id"))
        top = (totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(k))
               .select("event_date", "province", "rank", "ad_id", "click_count"))
        state.write(TOP_SPEC.name, top, epoch)
        state.commit(epoch)

    return _start(counts, handler, checkpoint, kw.get("available_now", True),
                  kw.get("interval", "5 seconds"))


def stored_plus_streamed(stored_counters: DataFrame, streamed: DataFrame) -> DataFrame:
    """The counters table after the stream: stored counts plus the stream's
    own running counts (absolute, so replays add nothing)."""
    new = streamed.withColumnRenamed("event_date", "date")
    return upsert_accumulate(ad_tables.counters_from_stored(stored_counters), new,
                             ["date", "user_id", "ad_id"])
