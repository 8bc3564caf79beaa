"""The ad-click stream job: live blacklist, running daily totals by province
and city, the daily top ads of each province and complete per-minute counts.

The blacklist feeds back into the stream's own input, which a streaming plan
cannot express, so the job is one ``foreachBatch`` query.  Its five tables are
live tables (:mod:`shoplens.sinks.live_tables`): every micro-batch updates them
together, and other programs read them while the job runs.  They start with
the stored rows of earlier runs.  Records are de-duplicated across micro-batches
by their partition and offset.

Each micro-batch may hold many 5-second arrival batches; within it the ban
rule is applied by arrival batch with the same set-based plan as the batch
form (:func:`shoplens.operators.ads.ban_batches`), so the results do not
depend on how the queue was cut into micro-batches.  For micro-batch ``e``:

1. bad lines go to the rejects table;
2. clicks of users banned in an earlier arrival batch are dropped, and so are
   those of users whom staff have banned by then (:func:`ban_users`);
3. running counts (stored counters plus earlier accepted counts plus this
   micro-batch's clicks by arrival batch) decide the new bans;
4. the accepted clicks update the counters, the city totals and the minute
   counts, and every touched (day, province) group is re-ranked over the
   merged totals.

The typed records, the new bans and the accepted clicks are each worked out once and
kept in files until the micro-batch ends.  A cache would not do: Spark finds
cached rows by comparing plans, misses them in plans that use them many times,
and then removes the copies of the whole micro-batch again for each use.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators import ads as D
from shoplens.sinks import ad_tables
from shoplens.sinks.live_tables import STORED, LiveTable, LiveTables, Version, day_slot
from shoplens.sources.ad_log import typed_records
from shoplens.sources.tables import read_table
from shoplens.streaming.source import RECORD_KEY, ad_log_stream, read_through, start_query, without_copies

STAT_KEY = ["date", "province", "city", "ad_id"]
AD_TABLES = [
    # ``batch_id`` is the arrival batch of a ban, null for users listed before.
    LiveTable("ad_blacklist", (("user_id", "long"), ("batch_id", "long"))),
    LiveTable("ad_user_click_count", (("date", "date"), ("user_id", "long"), ("ad_id", "long"), ("click_count", "long")),
              "sum", ("date", "user_id", "ad_id"), "date"),
    LiveTable("ad_stat", (("date", "date"), ("province", "string"), ("city", "string"), ("ad_id", "long"),
                          ("click_count", "long")), "replace", tuple(STAT_KEY), "date"),
    LiveTable("ad_province_top3", (("date", "date"), ("province", "string"), ("ad_id", "long"), ("click_count", "long")),
              "latest", ("date", "province"), "date"),
    LiveTable("ad_click_trend", (("date", "date"), ("hour", "int"), ("minute", "int"), ("ad_id", "long"),
                                 ("click_count", "long")), "replace", ("date", "hour", "minute", "ad_id"), "date"),
    # How many clicks each arrival batch added to each day.
    LiveTable("day_changes", (("date", "date"), ("batch_id", "long"), ("click_count", "long")), "sum",
              ("date", "batch_id"), "date"),
    LiveTable("rejects", (("log_offset", "long"), ("log_partition", "int"), ("arrival_time", "timestamp"),
                          ("value", "string")), day="arrival_time"),
]
REPORT_TABLES = ["ad_blacklist", "ad_user_click_count", "ad_stat", "ad_province_top3", "ad_click_trend"]
CLICK_COLUMNS = ["event_time", "province", "city", "user_id", "ad_id", "batch_id"]
HAND_BANS = "user_id long, since timestamp"


def ban_users(spark: SparkSession, tables_root: str, users: DataFrame, since: str | None = None) -> None:
    """Adds users to the blacklist of a running job by hand.

    Their clicks stop to count with the first arrival batch that starts at or
    after ``since`` (a UTC time, now by default).  The job reads the list anew
    in every micro-batch and never removes anyone from it."""
    moment = F.lit(since).cast("timestamp") if since else F.current_timestamp()
    (users.select(F.col("user_id").cast("long"), moment.alias("since")).distinct()
     .write.mode("append").parquet(f"{tables_root.rstrip('/')}/hand_bans"))


class AdTables:
    """The job's tables as any program reads them, during a run or after it."""

    def __init__(self, spark: SparkSession, root: str, generation: int = 50):
        self.spark = spark
        self.live = LiveTables(spark, root, AD_TABLES, generation)

    def hand_bans(self) -> DataFrame | None:
        """Users banned by hand so far with their earliest time, if any."""
        if not any(name.startswith("part-") for name in self.live.files.names("hand_bans")):
            return None
        return self.spark.read.schema(HAND_BANS).parquet(f"{self.live.root}/hand_bans").groupBy("user_id").agg(
            F.min("since").alias("since"))

    def read(self, name: str, version: Version | None = None) -> DataFrame:
        """One of the five report tables, or the rejects."""
        rows = self.live.read(name, version)
        if name != "ad_blacklist":
            return rows
        by_hand = self.hand_bans()
        users = rows.select("user_id")
        return (users if by_hand is None else users.union(by_hand.select("user_id"))).distinct()

    def read_all(self) -> DataFrame:
        """Every row of the five tables as of one version, each with its
        ``table_name``; columns that a table lacks are null."""
        version, found = self.live.version(), None
        for name in REPORT_TABLES:
            rows = self.read(name, version).withColumn("table_name", F.lit(name))
            found = rows if found is None else found.unionByName(rows, allowMissingColumns=True)
        return found.select("table_name", "date", "hour", "minute", "province", "city", "user_id", "ad_id", "click_count")

    def bans(self) -> DataFrame:
        """Every user on the job's own list, with the arrival batch of the ban;
        null for users listed before the first run."""
        return self.live.read("ad_blacklist").select("user_id", F.col("batch_id").alias("banned_batch"))

    def city_totals(self) -> DataFrame:
        """Running daily totals per province, city and ad of the accepted clicks,
        without the totals stored before the stream began."""
        counted = self.live.rows("ad_stat", self.live.version()).where(F.col("epoch") > STORED)
        return counted.groupBy(F.col("date").alias("event_date"), *STAT_KEY[1:]).agg(
            F.sum("click_count").cast("long").alias("click_count"))

    def changed_days(self) -> DataFrame:
        """For each day the clicks it got, how many arrival batches changed it and
        the last of them."""
        return self.live.read("day_changes").groupBy(F.col("date").alias("event_date")).agg(
            F.sum("click_count").cast("long").alias("click_count"), F.count(F.lit(1)).alias("batch_count"),
            F.max("batch_id").alias("last_batch_id"))


class AdStreamJob(AdTables):
    """The batch function of one ad stream and its tables.

    ``stored_root`` holds the tables as they were before the first run; they are
    read, never written.  ``tables_root`` holds the live tables, which belong
    with the query's checkpoint: restart both together.  ``blacklist`` replaces
    the stored one."""

    def __init__(self, spark: SparkSession, stored_root: str, tables_root: str, threshold: int = 100, top_k: int = 3,
                 batch_seconds: int = 5, generation: int = 50, blacklist: DataFrame | None = None):
        super().__init__(spark, tables_root, generation)
        self.threshold = threshold
        self.top_k = top_k
        self.batch_seconds = batch_seconds
        if blacklist is None:
            blacklist = read_table(spark, stored_root, "ad_blacklist")
        stored = {name: read_table(spark, stored_root, name) for name in REPORT_TABLES[1:]}
        self.live.start({
            "ad_blacklist": blacklist.select("user_id", F.lit(None).cast("long").alias("batch_id")).distinct(),
            "ad_user_click_count": ad_tables.counters_from_stored(stored["ad_user_click_count"]),
            "ad_stat": ad_tables.ad_stat_from_stored(stored["ad_stat"]),
            "ad_province_top3": ad_tables.top3_from_stored(stored["ad_province_top3"]),
            "ad_click_trend": ad_tables.trend_from_stored(stored["ad_click_trend"]),
        })

    def process_batch(self, batch: DataFrame, epoch: int) -> None:
        """Adds a micro-batch that may hold copies of its own records."""
        self.process_unique(batch.dropDuplicates(RECORD_KEY), epoch)

    def process_unique(self, batch: DataFrame, epoch: int) -> None:
        """Adds a micro-batch that holds each record once."""
        live, version = self.live, self.live.version()
        if epoch <= version.epoch:
            read_through(batch)
            return
        folder = f"_batch-{uuid.uuid4().hex}"
        try:
            records = self._kept(typed_records(batch, self.batch_seconds), f"{folder}/records")
            clicks = records.where("valid").select(*CLICK_COLUMNS)
            rejects = records.where("not valid").select("log_offset", "log_partition", "arrival_time", "value")
            # Which of the fixed number of day slots the records fall in; this
            # prunes the tables to the days that the micro-batch can change.
            day = F.when(F.col("valid"), D.event_date()).otherwise(F.to_date("arrival_time"))
            places = records.select("valid", day_slot(day).alias("slot")).distinct().collect()
            if not places:
                live.commit(epoch, {}, {})
                return
            slots = [row.slot for row in places if row.valid]
            by_hand = self.hand_bans()
            if by_hand is not None:
                starts = F.col("batch_id") * F.lit(self.batch_seconds)
                clicks = clicks.join(by_hand, "user_id", "left").where(
                    F.col("since").isNull() | (starts < F.unix_micros("since") / F.lit(1_000_000))).drop("since")
            before = live.rows("ad_blacklist", version).select("user_id", F.col("batch_id").alias("banned_batch"))
            bans = self._kept(self._new_bans(clicks, before, version, slots), f"{folder}/bans")
            accepted = self._kept(D.accepted_ad_clicks(clicks, before.unionByName(bans)), f"{folder}/accepted")
            totals = D.city_ad_totals(accepted).withColumnRenamed("event_date", "date")
            changes = {
                "ad_blacklist": bans.withColumnRenamed("banned_batch", "batch_id"),
                "ad_user_click_count": D.user_ad_daily_clicks(accepted).withColumnRenamed("event_date", "date"),
                "ad_stat": totals,
                "ad_province_top3": self._top_ads(totals, version, slots, epoch),
                "ad_click_trend": D.ad_minute_clicks(accepted).withColumnRenamed("event_date", "date"),
                "day_changes": accepted.groupBy(D.event_date().alias("date"), "batch_id").agg(
                    F.count(F.lit(1)).alias("click_count")),
                "rejects": rejects,
            }
            touched = dict.fromkeys((t.name for t in AD_TABLES if t.day), slots)
            touched["rejects"] = [row.slot for row in places if not row.valid]
            live.commit(epoch, changes, touched)
        finally:
            self.live.files.delete(folder)

    def _kept(self, rows: DataFrame, folder: str) -> DataFrame:
        """The same rows, read from files that are written now."""
        path = f"{self.live.root}/{folder}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _new_bans(self, clicks: DataFrame, before: DataFrame, version: Version, slots: list[int]) -> DataFrame:
        fresh = clicks.join(before.select("user_id"), "user_id", "left_anti")
        keys = fresh.select(D.event_date().alias("date"), "user_id", "ad_id").distinct()
        # Only the counters of keys in this micro-batch are added up.
        counted = self.live.rows("ad_user_click_count", version, slots).join(keys, ["date", "user_id", "ad_id"], "left_semi")
        running = counted.groupBy(F.col("date").alias("event_date"), "user_id", "ad_id").agg(
            F.sum("click_count").cast("long").alias("stored_count"))
        return D.ban_batches(fresh, running, self.threshold)

    def _top_ads(self, totals: DataFrame, version: Version, slots: list[int], epoch: int) -> DataFrame:
        """The top ads of every (day, province) that got clicks, ranked over all
        totals of the group."""
        touched = totals.select("date", "province").distinct()
        rows = self.live.rows("ad_stat", version, slots).join(touched, ["date", "province"], "left_semi")
        merged = self.live.tables["ad_stat"].merged(
            rows.unionByName(totals.withColumn("epoch", F.lit(epoch).cast("long"))))
        ranked = merged.groupBy("date", "province", "ad_id").agg(F.sum("click_count").cast("long").alias("click_count"))
        best = Window.partitionBy("date", "province").orderBy(F.desc("click_count"), "ad_id")
        return ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= F.lit(self.top_k)).drop("rank")


def start_ad_stream(job: AdStreamJob, log: str | DataFrame, checkpoint: str, *, glob: str | None = None,
                    max_files_per_trigger: int | None = None, dedup_delay: str | None = None,
                    available_now: bool = True, interval: str = "5 seconds") -> StreamingQuery:
    """Starts the job over a stream of log records, such as those of
    :mod:`shoplens.streaming.source`, or over the log files in a folder.

    ``available_now`` processes what is there and stops (a replay, or a
    catch-up run); otherwise a micro-batch runs every ``interval``."""
    if isinstance(log, str):
        log = ad_log_stream(job.spark, log, glob=glob, max_files_per_trigger=max_files_per_trigger)
    writer = without_copies(log, dedup_delay).writeStream.foreachBatch(job.process_unique)
    return start_query(job.spark, writer, checkpoint, available_now, interval)
