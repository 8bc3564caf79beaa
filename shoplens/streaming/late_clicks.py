"""Daily totals of a stream that gives up on late clicks, with an account of what
it gave up.

A click is too late when it happened more than ``delay`` before the latest click
of the arrival batches before its own.  Days that no click can reach any more
are final, so reports may close them.  Every eligible click is counted exactly
once: in the totals, or as dropped.

Of the earlier batches only two numbers are kept, the latest event time of the
newest batch and that of all batches before it; the second one serves when a
micro-batch of the stream ends amid an arrival batch.  Records must therefore
come in order of their arrival batches, as a queue delivers them; within a
micro-batch their order doesn't matter.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators import ads as D
from shoplens.sinks.live_tables import LiveTable, LiveTables, day_slot
from shoplens.sources.ad_log import parse_records
from shoplens.streaming.source import RECORD_KEY, read_through, start_query, without_copies

TABLES = [
    LiveTable("city_totals", (("date", "date"), ("province", "string"), ("city", "string"), ("ad_id", "long"),
                              ("click_count", "long")), "sum", ("date", "province", "city", "ad_id"), "date"),
    LiveTable("dropped", (("date", "date"), ("province", "string"), ("click_count", "long")), "sum",
              ("date", "province"), "date"),
]
#: Before the first batch nothing has happened yet.
NEVER = -(2**62)


class LateClickJob:
    """The batch function and tables of one stream.  ``blacklist`` is fixed;
    ``delay`` is an interval such as ``1 day``."""

    def __init__(self, spark: SparkSession, tables_root: str, blacklist: DataFrame, delay: str = "1 day",
                 batch_seconds: int = 5, generation: int = 50):
        self.live = LiveTables(spark, tables_root, TABLES, generation)
        self.live.start({})
        self.blacklist = blacklist
        self.delay = delay
        self.batch_seconds = batch_seconds

    def process_batch(self, batch: DataFrame, epoch: int) -> None:
        version = self.live.version()
        if epoch <= version.epoch:
            read_through(batch)
            return
        clicks = parse_records(batch.dropDuplicates(RECORD_KEY), self.batch_seconds).persist(
            StorageLevel.MEMORY_AND_DISK)
        try:
            last, latest, before = (version.notes.get(k, NEVER) for k in ("batch", "latest", "before"))
            # One row per arrival batch: the latest event before it.
            moments = clicks.groupBy("batch_id").agg(F.unix_micros(F.max("event_time")).alias("latest"))
            earlier = F.max("latest").over(Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1))
            moments = moments.select("batch_id", "latest", F.greatest(
                F.coalesce(earlier, F.lit(NEVER)),
                F.when(F.col("batch_id") > last, F.lit(max(latest, before))).otherwise(F.lit(before))).alias("before"))
            newest = moments.orderBy(F.desc("batch_id")).limit(1).collect()
            if not newest:
                self.live.commit(epoch, {}, {})
                return
            slots = [r.slot for r in clicks.select(day_slot(D.event_date()).alias("slot")).distinct().collect()]
            eligible = D.drop_blacklisted(clicks, self.blacklist).join(moments.select("batch_id", "before"), "batch_id")
            counted = eligible.groupBy(D.event_date().alias("date"), "province", "city", "ad_id").agg(
                F.count_if(~self._late()).alias("kept"), F.count_if(self._late()).alias("late"))
            changes = {
                "city_totals": counted.where("kept > 0").withColumnRenamed("kept", "click_count"),
                "dropped": counted.where("late > 0").groupBy("date", "province").agg(F.sum("late").alias("click_count")),
            }
            notes = {"batch": newest[0].batch_id, "latest": newest[0].latest, "before": newest[0].before}
            if newest[0].batch_id == last:
                notes["latest"] = max(latest, newest[0].latest)
            elif newest[0].batch_id < last:
                notes = {"batch": last, "latest": latest, "before": before}
            self.live.commit(epoch, changes, dict.fromkeys(("city_totals", "dropped"), slots), notes)
        finally:
            clicks.unpersist()

    def _late(self) -> Column:
        latest = F.when(F.col("before") > NEVER, F.timestamp_micros("before"))
        return F.coalesce(F.col("event_time") < latest - F.expr(f"INTERVAL {self.delay}"), F.lit(False))

    def city_totals(self) -> DataFrame:
        return self.live.read("city_totals").withColumnRenamed("date", "event_date")

    def dropped(self) -> DataFrame:
        return self.live.read("dropped").select(F.col("date").alias("event_date"), "province",
                                                F.col("click_count").alias("dropped_clicks"))


def start_late_clicks(job: LateClickJob, log: DataFrame, checkpoint: str, *, dedup_delay: str | None = None,
                      available_now: bool = True, interval: str = "5 seconds") -> StreamingQuery:
    """Starts the job over a stream of log records."""
    writer = without_copies(log, dedup_delay).writeStream.foreachBatch(job.process_batch)
    return start_query(job.live.spark, writer, checkpoint, available_now, interval)
