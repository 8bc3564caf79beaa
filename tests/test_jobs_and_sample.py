"""The stratified sample by its laws, the three batch jobs against the reports
they store, and the watermarked stream against the unbounded one."""

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplens.plans import area_reports as A
from shoplens.plans import jobs as J
from shoplens.plans import page_reports as P
from shoplens.plans import session_reports as R
from shoplens.plans import stream_reports as SR
from tests.oracle import assert_same, duck, rows_of_spark, rows_of_sql


@pytest.fixture(scope="module")
def con(sf_check):
    return duck(sf_check)


@pytest.mark.parametrize("sample_size", [100, 1000])
def test_session_sample_laws(spark, sf_check, con, sample_size):
    drawn = R.session_sample(spark, sf_check, sample_size, seed=3)
    rows = drawn.collect()
    assert len(rows) <= sample_size
    ids = [r.session_id for r in rows]
    assert len(ids) == len(set(ids)), "a session was drawn twice"
    if sample_size == 1000:
        # The SQL states the quotas of the report's default sample size.
        quotas = {(d, h): q for d, h, q in con.sql(
            "SELECT date, hour, quota FROM (" + R.SAMPLE_QUOTAS_SQL + ")").fetchall()}
    else:
        quotas = {(r.date, r.hour): r.quota for r in R.sample_quotas(spark, sf_check, sample_size).collect()}
    per_hour = Counter((r.start_time.date(), r.start_time.hour) for r in rows)
    assert {k: v for k, v in quotas.items() if v} == dict(per_hour)
    known = {s for (s,) in con.sql(
        "SELECT session_id FROM (" + R.SESSIONS_WITH_USERS_SQL + ")").fetchall()}
    assert set(ids) <= known
    wanted = rows_of_sql(con, "SELECT session_id, start_time, search_keywords, click_category_ids FROM ("
                         + R.SESSION_SUMMARY_SQL + ")")
    assert not rows_of_spark(drawn) - wanted, "a drawn row differs from its session summary"
    assert sorted(ids) == sorted(r.session_id for r in R.session_sample(spark, sf_check, sample_size, seed=3)
                                 .collect())


def test_session_report_job_stores_every_report(spark, sf_check, con):
    out = tempfile.mkdtemp(prefix="reports-")
    first = J.session_report_job(spark, sf_check, out)
    second = J.session_report_job(spark, sf_check, out)
    (a,), (b,) = first.collect(), second.collect()
    assert a.task_id != b.task_id
    assert_same(first.drop("task_id"), con, R.SESSION_RATIOS_SQL, "session_stat")
    stored = spark.read.parquet(f"{out}/session_stat")
    assert stored.count() == 2, "an earlier run's row is gone"
    for table, sql in [("top10_category", R.TOP_CATEGORIES_SQL),
                       ("top10_session", R.TOP_SESSIONS_PER_CATEGORY_SQL)]:
        rows = spark.read.parquet(f"{out}/{table}").where(F.col("task_id") == a.task_id).drop("task_id")
        assert_same(rows, con, sql, table)
    sample = spark.read.parquet(f"{out}/session_random_extract")
    # At 100 sessions over four weeks every hour's quota rounds down to 0, so
    # the sample may be empty; whatever it holds belongs to the two runs.
    assert {r.task_id for r in sample.select("task_id").distinct().collect()} <= {a.task_id, b.task_id}
    mine = sample.where(F.col("task_id") == a.task_id).drop("task_id")
    assert rows_of_spark(mine) == rows_of_spark(R.session_sample(spark, sf_check, 100, seed=42))


def test_session_details_hold_every_action_of_the_sample(spark, sf_check, con, tmp_path):
    first = J.session_detail_job(spark, sf_check, str(tmp_path), seed=3)
    second = J.session_detail_job(spark, sf_check, str(tmp_path), seed=4)
    ids = [r.session_id for r in R.session_sample(spark, sf_check, 1000, seed=3).collect()]
    wanted = R.actions_in_date_range(spark, sf_check).where(F.col("session_id").isin(ids))
    assert ids and rows_of_spark(first.drop("task_id")) == rows_of_spark(wanted.select(*J.DETAIL_COLUMNS))
    assert first.union(second).select("task_id").distinct().count() == 2
    assert spark.read.parquet(f"{tmp_path}/session_random_extract").select("task_id").distinct().count() == 2


def test_page_conversion_job(spark, sf_check, con, tmp_path):
    out = str(tmp_path / "reports")
    rows = J.page_conversion_job(spark, sf_check, out).collect()
    assert len(rows) == 1 and rows[0].task_id
    assert_same(J.page_conversion_job(spark, sf_check, out).drop("task_id"), con,
                P.CONVERSION_SUMMARY_SQL, "page_conversion_job")
    rejected = str(tmp_path / "rejected")
    with pytest.raises(ValueError):
        J.page_conversion_job(spark, sf_check, rejected, flow=(3,))
    assert not (tmp_path / "rejected").exists()


def test_area_top_products_job(spark, sf_check, con, tmp_path):
    job = J.area_top_products_job(spark, sf_check, str(tmp_path / "reports"))
    assert job.select("task_id").distinct().count() == 1
    assert_same(job.drop("task_id"), con, A.AREA_TOP_PRODUCTS_SQL, "area_top_products_job")


def test_watermarked_totals_bounded_by_full_totals(spark, sf_check, con):
    full = rows_of_sql(con, SR.STREAM_CITY_AD_TOTALS_SQL)
    counts = {k[:-1]: k[-1] for k in full.elements()}
    bounded = SR.stream_city_ad_totals_watermarked(spark, sf_check).collect()
    assert bounded
    for r in bounded:
        key = (r.event_date, r.province, r.city, r.ad_id)
        assert key in counts and r.click_count <= counts[key]
    # A delay longer than the log's whole span drops nothing.
    assert_same(SR.stream_city_ad_totals_watermarked(spark, sf_check, delay="36500 days"), con,
                SR.STREAM_CITY_AD_TOTALS_SQL, "watermarked totals")
