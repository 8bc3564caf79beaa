"""The ad stream over logs stored as one file or many, in any order of arrival,
and values that look valid but are not."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from shoplens.functions.labels import product_status
from shoplens.plans import ad_reports, stream_reports, table_updates
from shoplens.sources.ad_log import ad_log_rejects, parse_ad_log
from shoplens.sources.tables import read_table

STORED = ["ad_blacklist", "ad_user_click_count", "ad_stat", "ad_province_top3", "ad_click_trend"]


@pytest.fixture(scope="module")
def late_parts(spark, sf_small):
    """The stored tables, with the log in three part files, newest first."""
    root = tempfile.mkdtemp(prefix="shoplens-parts-")
    for name in STORED:
        read_table(spark, sf_small, name).write.parquet(f"{root}/{name}.parquet")
    log = read_table(spark, sf_small, "ad_click_log")
    day = F.dayofmonth("arrival_time")
    for part in (day > 18, day.between(9, 18), day < 9):
        log.where(part).coalesce(1).write.mode("append").parquet(f"{root}/ad_click_log.parquet")
    return root


def test_late_part_files_give_the_totals_of_the_whole_log(spark, sf_small, late_parts):
    expected = sorted(map(tuple, ad_reports.city_ad_totals(spark, sf_small).collect()))
    one_file = stream_reports.ad_stream_job(spark, sf_small)
    parts = stream_reports.run_ad_stream(spark, late_parts, max_files_per_trigger=1)
    columns = ad_reports.city_ad_totals(spark, sf_small).columns
    assert sorted(map(tuple, one_file.select(*columns).collect())) == expected
    # With the newest days first, users may be banned at another time, but
    # nobody else's clicks change.
    banned = parts.bans().union(ad_reports.blacklist_users(spark, sf_small)).select("user_id")
    clicks = ad_reports.parse_ad_log(spark, sf_small).join(banned, "user_id", "left_anti")
    stored = table_updates.accepted_user_ad_counts(spark, sf_small).join(banned, "user_id", "left_anti")
    assert clicks.count() > 0
    assert sorted(map(tuple, parts.read("ad_user_click_count").join(banned, "user_id", "left_anti")
                      .select(*stored.columns).collect())) == sorted(map(tuple, stored.collect()))


def test_fixed_blacklist_stream_reads_every_part(spark, sf_small, late_parts):
    whole = stream_reports.stream_city_ad_totals(spark, sf_small).collect()
    parts = stream_reports.stream_city_ad_totals(spark, late_parts).collect()
    assert whole and sorted(map(tuple, parts)) == sorted(map(tuple, whole))


def test_times_that_no_timestamp_holds_are_rejected(spark):
    times = ["1772323200000", "9223372036854775807", "1772323200000000", "99999999999999999999"]
    log = spark.createDataFrame([(i, 0, f"{t} p c 1 2") for i, t in enumerate(times)],
                                "log_offset long, log_partition int, value string").withColumn(
        "arrival_time", F.timestamp_millis(F.lit(1772323200000)))
    assert [r.log_offset for r in parse_ad_log(log).collect()] == [0]
    assert sorted(r.log_offset for r in ad_log_rejects(log).collect()) == [1, 2, 3]


@pytest.mark.parametrize("info, label", [
    ('{"product_status": 0}', "Self"), ('{"product_status": "0", "x": [1]}', "Self"), ('{"product_status": 0.0}', "Self"),
    ('{"product_status": "0.0"}', "Third Party"), ('{"product_status": "-0.0"}', "Third Party"),
    ('{"product_status": "00"}', "Third Party"), ('{"product_status": -0.0}', "Self"), ('{"product_status": null}', "Third Party"),
    ('{"product_status": 1}', "Third Party"), ("{'product_status': 0}", "Third Party"),
    ('{"product_status": 0} tail', "Third Party"), ('{"product_status": 0}, {}', "Third Party"),
    ('{"product_status": 0', "Third Party"), ("{}", "Third Party"), ("", "Third Party"), (None, "Third Party")])
def test_product_status_needs_a_whole_json_object(spark, info, label):
    row = spark.createDataFrame([(info,)], "info string").select(product_status(F.col("info"))).first()
    assert row[0] == label
