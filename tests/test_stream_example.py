"""The ad stream on a small queue built here: bans feed back from the next
micro-batch on, totals survive a restart, and a replayed batch changes
nothing.  Users, ads and times are made up for the test."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import types as T

from shoplens.operators import ads as D
from shoplens.schemas import AD_BLACKLIST, AD_CLICK_LOG, AD_CLICK_TREND, AD_PROVINCE_TOP3, AD_STAT, AD_USER_CLICK_COUNT
from shoplens.sources import ad_log
from shoplens.sources.ad_log import parse_ad_log
from shoplens.streaming.ad_stream import AdStreamJob, AdTables, ban_users, start_ad_stream
from shoplens.streaming.late_clicks import LateClickJob
from shoplens.streaming.queue_source import QueueReader, queue_ad_log_stream
from shoplens.streaming.state import EpochState, TableSpec

UTC = dt.timezone.utc
BASE = dt.datetime(2018, 6, 23, 10, 0, 0)

# batch, event time, province, city, user, ad
CLICKS = [
    (0, "2018-06-23 10:00:01", "p1", "c1", 1, 5),
    (0, "2018-06-23 10:00:02", "p1", "c1", 1, 5),
    (0, "2018-06-23 10:00:03", "p1", "c2", 2, 6),
    (1, "2018-06-23 10:00:59", "p1", "c1", 1, 5),
    (1, "2018-06-23 10:01:00", "p1", "c1", 1, 5),
    (2, "2018-06-23 10:01:05", "p1", "c1", 1, 6),
    (2, "2018-06-23 10:01:06", "p1", "c2", 2, 6),
    (2, "2018-06-24 00:00:00", "p1", "c2", 2, 6),
    (2, "2018-06-23 10:00:30", "p2", "c3", 3, 5),
]


def records():
    out = []
    for i, (b, t, prov, city, user, ad) in enumerate(CLICKS):
        ms = int(dt.datetime.fromisoformat(t).replace(tzinfo=UTC).timestamp() * 1000)
        arrival = BASE + dt.timedelta(seconds=5 * (b + 1) + 1 + 0.1 * i)
        out.append((b, (i, 0, arrival, f"{ms} {prov} {city} {user} {ad}")))
    # A bad line and a copy of a record delivered again in the next batch.
    out.append((1, (100, 0, BASE + dt.timedelta(seconds=11), "1529748001000 p1 c1 x 5")))
    out.append((2, (3, 0, out[3][1][2], out[3][1][3])))
    return out


@pytest.fixture()
def stored(spark):
    root = tempfile.mkdtemp(prefix="shoplens-stored-")
    for name, schema in [("ad_blacklist", AD_BLACKLIST), ("ad_user_click_count", AD_USER_CLICK_COUNT),
                         ("ad_stat", AD_STAT), ("ad_province_top3", AD_PROVINCE_TOP3),
                         ("ad_click_trend", AD_CLICK_TREND)]:
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")
    return root


def write_batch(spark, queue, b, stamp):
    rows = [r for batch, r in records() if batch == b]
    path = f"{queue}/{b:03d}"
    spark.createDataFrame(rows, AD_CLICK_LOG).coalesce(1).write.parquet(path)
    for name in os.listdir(path):
        os.utime(os.path.join(path, name), (stamp, stamp))


def run(spark, stored, work):
    job = AdStreamJob(spark, stored, f"{work}/tables", threshold=2, generation=2)
    start_ad_stream(job, f"{work}/queue", f"{work}/checkpoint", max_files_per_trigger=1).awaitTermination()
    return job


def check(job):
    bans = {r.user_id: r.banned_batch for r in job.bans().collect()}
    first = (BASE + dt.timedelta(seconds=5 * 2 + 1)).replace(tzinfo=UTC).timestamp() // 5
    assert bans == {1: int(first)}
    counters = sorted((str(r.date), r.user_id, r.ad_id, r.click_count) for r in job.read("ad_user_click_count").collect())
    assert counters == [("2018-06-23", 1, 5, 4), ("2018-06-23", 2, 6, 2), ("2018-06-23", 3, 5, 1),
                        ("2018-06-24", 2, 6, 1)]
    totals = sorted((str(r.event_date), r.province, r.city, r.ad_id, r.click_count)
                    for r in job.city_totals().collect())
    assert totals == [("2018-06-23", "p1", "c1", 5, 4), ("2018-06-23", "p1", "c2", 6, 2),
                      ("2018-06-23", "p2", "c3", 5, 1), ("2018-06-24", "p1", "c2", 6, 1)]
    top = sorted((str(r.date), r.province, r.ad_id, r.click_count) for r in job.read("ad_province_top3").collect())
    assert top == [("2018-06-23", "p1", 5, 4), ("2018-06-23", "p1", 6, 2), ("2018-06-23", "p2", 5, 1),
                   ("2018-06-24", "p1", 6, 1)]
    trend = sorted((str(r.date), r.hour, r.minute, r.ad_id, r.click_count) for r in job.read("ad_click_trend").collect())
    assert trend == [("2018-06-23", 10, 0, 5, 4), ("2018-06-23", 10, 0, 6, 1), ("2018-06-23", 10, 1, 5, 1),
                     ("2018-06-23", 10, 1, 6, 1), ("2018-06-24", 0, 0, 6, 1)]
    assert [r.log_offset for r in job.read("rejects").collect()] == [100]


def test_stream_restart_and_replay(spark, stored):
    work = tempfile.mkdtemp(prefix="shoplens-stream-")
    write_batch(spark, f"{work}/queue", 0, 1_700_000_000)
    write_batch(spark, f"{work}/queue", 1, 1_700_000_001)
    run(spark, stored, work)
    # Forget Spark's record of the last batch, as if the job died after its
    # writes: the restart runs that batch again.
    commits = f"{work}/checkpoint/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")
    write_batch(spark, f"{work}/queue", 2, 1_700_000_002)
    check(run(spark, stored, work))


def test_lost_snapshot_is_an_error(spark):
    counts = TableSpec("counts", T.StructType([T.StructField("k", T.LongType()), T.StructField("click_count", T.LongType())]),
                       "sum", ("k",))
    state = EpochState(spark, tempfile.mkdtemp(prefix="shoplens-state-"), [counts], generation=1)
    state.write("counts", spark.createDataFrame([(1, 2)], "k long, click_count long"), 0)
    assert state.read("counts", 0).collect() == [(1, 2)]
    # The first generation never wrote its snapshot.
    with pytest.raises(AnalysisException):
        state.read("counts", 1).collect()
    state.commit(0)
    assert state.read("counts", 1).collect() == [(1, 2)]


def test_batch_form_equals_stream(spark):
    log = spark.createDataFrame([r for _, r in records()], AD_CLICK_LOG)
    clicks = parse_ad_log(log)
    empty_counts = spark.createDataFrame([], "event_date date, user_id bigint, ad_id bigint, stored_count bigint")
    bans = D.blacklist_users(clicks, spark.createDataFrame([], AD_BLACKLIST), empty_counts, 2)
    assert [r.user_id for r in bans.collect()] == [1]
    accepted = D.accepted_ad_clicks(clicks, bans)
    assert accepted.count() == 8
    assert sorted(r.log_offset for r in accepted.collect()) == [0, 1, 2, 3, 4, 6, 7, 8]


def frame(spark, batch):
    return spark.createDataFrame([r for b, r in records() if b == batch], AD_CLICK_LOG)


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_readers_see_whole_versions_and_old_files_go(spark, stored):
    root = tempfile.mkdtemp(prefix="shoplens-live-")
    job, reader = AdStreamJob(spark, stored, root, threshold=100, generation=1), AdTables(spark, root)
    assert reader.read_all().count() == 0
    job.process_batch(frame(spark, 0), 0)
    version, before = reader.live.version(), rows(reader.read("ad_stat"), "date", "city", "click_count")
    # Half of a micro-batch's writes are there, but not the switch to them.
    job.live._write("changes/epoch=1", {"ad_stat": reader.live.rows("ad_stat", version)}, ["table_name"])
    assert rows(reader.read("ad_stat"), "date", "city", "click_count") == before
    job.process_batch(frame(spark, 1), 1)
    job.process_batch(frame(spark, 1), 1)
    assert rows(reader.live.read("ad_stat", version), "date", "city", "click_count") == before
    assert reader.read("ad_stat").agg({"click_count": "sum"}).first()[0] == 5
    # The third day slot is new; the others' snapshots move only with new clicks.
    job.process_batch(spark.createDataFrame([(50, 0, BASE + dt.timedelta(seconds=60), "1529971200000 p1 c1 9 9")],
                                            AD_CLICK_LOG), 2)
    assert sorted(reader.live.version().snapshots["ad_stat"].values()) == [1, 2]
    assert "epoch=0" not in os.listdir(f"{root}/changes") and "gen=1" in os.listdir(f"{root}/snapshots")


def test_bans_by_hand_reach_a_running_job(spark, stored):
    job = AdStreamJob(spark, stored, tempfile.mkdtemp(prefix="shoplens-bans-"), threshold=100)
    job.process_batch(frame(spark, 0), 0)
    users = spark.createDataFrame([(1,), (1,), (77,)], "user_id long")
    ban_users(spark, job.live.root, users, "2018-06-23 10:00:10")
    job.process_batch(frame(spark, 1), 1)
    job.process_batch(frame(spark, 2), 2)
    assert rows(job.read("ad_user_click_count").where("user_id = 1"), "ad_id", "click_count") == [(5, 2)]
    assert rows(job.read("ad_blacklist"), "user_id") == [(1,), (77,)] and job.bans().count() == 0


def test_a_micro_batch_is_read_only_once(spark, stored, monkeypatch):
    read, root = spark.sparkContext.accumulator(0), tempfile.mkdtemp(prefix="shoplens-once-")

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    batch = spark.createDataFrame([r for _, r in records()], AD_CLICK_LOG)
    job = AdStreamJob(spark, stored, root, threshold=2)
    commit = job.live.commit

    def commit_without_cache(*changes):
        spark.catalog.clearCache()
        commit(*changes)

    monkeypatch.setattr(job.live, "commit", commit_without_cache)
    job.process_batch(batch.mapInArrow(counted, batch.schema), 0)
    assert read.value == len(records())
    assert not any(name.startswith("_batch") for name in os.listdir(root))


def test_a_micro_batch_takes_its_texts_apart_once(spark, stored, monkeypatch):
    job = AdStreamJob(spark, stored, tempfile.mkdtemp(prefix="shoplens-typed-"), threshold=2)
    kept, texts = job._kept, []

    def watched(rows, folder):
        rows = kept(rows, folder)
        if "value" in rows.columns:
            texts.extend(r.value for r in rows.where("value is not null").select("value").collect())
        return rows

    monkeypatch.setattr(job, "_kept", watched)
    job.process_batch(spark.createDataFrame([r for _, r in records()], AD_CLICK_LOG), 0)
    # Later steps can only parse what still has its text: the one bad line.
    assert texts == [r.value for r in job.read("rejects").collect()] and len(texts) == 1


def test_typed_records_are_the_clicks_and_the_rejects(spark):
    values = ["1529971200000 p c 1 2", "253402300800000 p c 1 2", "9223372036854775807 p c 1 2", "x p c 1 2", None, "",
              "1529971200000 p  1 2", "1529971200000 p c 99999999999999999999 2", "1 p c 1 2 3", "0 é c 1 2"]
    log = spark.createDataFrame([(i, 0, BASE + dt.timedelta(seconds=i), v) for i, v in enumerate(values)], AD_CLICK_LOG)
    typed = ad_log.typed_records(log)
    for rows, wanted in ((typed.where("valid"), ad_log.parse_records(log)),
                         (typed.where("not valid"), ad_log.reject_records(log))):
        assert sorted(rows.select(*wanted.columns).collect(), key=lambda r: r[0]) == sorted(wanted.collect(), key=lambda r: r[0])
    assert typed.count() == len(values) and typed.where("valid").count() == 2


def write_segment(spark, topic, partition, first, records):
    rows = [(first + i, BASE + dt.timedelta(seconds=i), value) for i, value in enumerate(records)]
    spark.createDataFrame(rows, "log_offset long, arrival_time timestamp, value string").coalesce(1).write.parquet(
        f"{topic}/log_partition={partition}/from={first}")


def test_a_queue_is_read_on_from_the_last_offset_of_each_partition(spark, stored):
    work = tempfile.mkdtemp(prefix="shoplens-topic-")
    click = "1529748001000 p1 c1 {} 5"
    write_segment(spark, f"{work}/topic", 0, 0, [click.format(1), "bad line", click.format(2)])
    write_segment(spark, f"{work}/topic", 1, 0, [click.format(3)])
    job = AdStreamJob(spark, stored, f"{work}/tables")
    start_ad_stream(job, queue_ad_log_stream(spark, f"{work}/topic"), f"{work}/checkpoint").awaitTermination()
    write_segment(spark, f"{work}/topic", 1, 1, [click.format(4), "another bad line"])
    write_segment(spark, f"{work}/topic", 2, 0, [click.format(5)])
    start_ad_stream(job, queue_ad_log_stream(spark, f"{work}/topic"), f"{work}/checkpoint").awaitTermination()
    assert rows(job.read("ad_user_click_count"), "user_id", "click_count") == [(i, 1) for i in range(1, 6)]
    assert rows(job.read("rejects"), "log_partition", "log_offset") == [(0, 1), (1, 2)]


def test_start_positions_of_a_queue(spark):
    topic = tempfile.mkdtemp(prefix="shoplens-topic-")
    write_segment(spark, topic, 0, 7, ["a", "b", "c"])
    ends = {"0": 10}
    for start, values in [("earliest", ["a", "b", "c"]), ("latest", []), (json.dumps({"0": 9}), ["c"])]:
        reader = QueueReader(f"file://{topic}", start)
        assert reader.latestOffset() == ends
        parts = reader.partitions(reader.initialOffset(), ends)
        assert [v for p in parts for b in reader.read(p) for v in b.column("value").to_pylist()] == values


@pytest.mark.parametrize("cuts", [[], [2], [1, 3, 4]])
def test_late_clicks_are_counted_apart(spark, cuts):
    # Arrival second, event time, user; user 9 is banned but moves the clock.
    clicks = [(0, "10:00:00", 1), (1, "09:00:00", 1), (5, "09:30:00", 2), (6, "12:00:00", 9), (7, "09:59:59", 3),
              (12, "10:59:59", 1), (12, "11:00:00", 1), (13, "08:00:00", 9)]
    log = [(i, 0, BASE + dt.timedelta(seconds=s), f"{int(dt.datetime.fromisoformat(f'2018-06-23 {t}').replace(tzinfo=UTC).timestamp() * 1000)} p1 c1 {u} 5")
           for i, (s, t, u) in enumerate(clicks)]
    banned = spark.createDataFrame([(9,), (9,)], AD_BLACKLIST)
    job = LateClickJob(spark, tempfile.mkdtemp(prefix="shoplens-late-"), banned, "1 hour")
    for epoch, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(log)])):
        job.process_batch(spark.createDataFrame(log[a:b], AD_CLICK_LOG), epoch)
    assert rows(job.dropped(), "province", "dropped_clicks") == [("p1", 1)]
    assert rows(job.city_totals(), "city", "click_count") == [("c1", 5)]
