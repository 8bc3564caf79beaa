"""The batch jobs: each runs its reports under one new task id and
appends the rows to report tables under ``out_dir``.

The session job reads the log once: one row per session, with its counts per
category, is checkpointed to the shared checkpoint folder, and the four reports
are built from these rows.  A lost executor doesn't make them read the log again.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shoplens.config import new_work_dir, work_root
from shoplens.operators import areas as A
from shoplens.operators import categories as C
from shoplens.operators import pages as P
from shoplens.operators import sampling as M
from shoplens.operators import sessions as S
from shoplens.params import DEFAULT_FILTER, DEFAULT_FLOW, DateRange, SessionFilter
from shoplens.sinks.tables import append_report
from shoplens.sources.actions import actions_in_date_range
from shoplens.sources.dimensions import read_cities, read_products, read_users


DETAIL_COLUMNS = ["user_id", "session_id", "page_id", "action_time", "search_keyword", "click_category_id",
                  "click_product_id", "order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids"]


def new_task_id() -> str:
    return uuid.uuid4().hex


def _reports_dir(spark: SparkSession, out_dir: str | None) -> str:
    return out_dir or new_work_dir(spark, "reports")


def _read_task(spark: SparkSession, path: str, schema, task_id: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path).where(F.col("task_id") == F.lit(task_id))


def session_report_job(spark: SparkSession, root: str, out_dir: str | None = None,
                       dates: DateRange = DateRange(), f: SessionFilter = DEFAULT_FILTER,
                       sample_size: int = 100, seed: int = 42, k: int = 10) -> DataFrame:
    """Reports 1 to 4 under one task id; returns the session_stat row."""
    work_root(spark)
    out = _reports_dir(spark, out_dir)
    task_id = new_task_id()
    activity = C.session_activity(actions_in_date_range(spark, root, dates))
    sessions = S.sessions_with_users(activity, read_users(spark, root)).checkpoint()
    filtered = S.filter_sessions(sessions, f)
    append_report(S.session_ratios(filtered), f"{out}/session_stat", task_id)
    append_report(M.session_sample(sessions, sample_size, seed), f"{out}/session_random_extract", task_id)
    top = C.top_categories(C.category_counts(filtered), k).checkpoint()
    append_report(top, f"{out}/top10_category", task_id)
    top_sessions = C.top_sessions_per_category(C.session_category_clicks(filtered, top), k)
    append_report(top_sessions, f"{out}/top10_session", task_id)
    schema = "task_id string, session_count bigint, " + ", ".join(
        f"{c} double" for c in S.RATIO_COLUMNS)
    return _read_task(spark, f"{out}/session_stat", schema, task_id)


def session_detail_job(spark: SparkSession, root: str, out_dir: str | None = None,
                       dates: DateRange = DateRange(), sample_size: int = 1000, seed: int = 42) -> DataFrame:
    """Every action of a drawn sample of sessions under one task id.  The sample
    is stored first and read back, so the details belong to the stored draw
    even if the log changes meanwhile."""
    out = _reports_dir(spark, out_dir)
    task_id = new_task_id()
    actions = actions_in_date_range(spark, root, dates)
    sessions = S.sessions_with_users(S.session_summary(actions), read_users(spark, root))
    append_report(M.session_sample(sessions, sample_size, seed), f"{out}/session_random_extract", task_id)
    # At most sample_size ids, so they are broadcast.
    drawn = F.broadcast(_read_task(spark, f"{out}/session_random_extract", "task_id string, session_id string", task_id))
    details = C.actions_of_sessions(actions, drawn).select(*DETAIL_COLUMNS)
    append_report(details, f"{out}/session_detail", task_id)
    return _read_task(spark, f"{out}/session_detail", StructType(
        [StructField("task_id", StringType()), *details.schema.fields]), task_id)


def page_conversion_job(spark: SparkSession, root: str, out_dir: str | None = None,
                        dates: DateRange = DateRange(),
                        flow: Sequence[int] = DEFAULT_FLOW) -> DataFrame:
    """Report 5: the packed conversion rates under a task id.  A flow of fewer
    than two pages is rejected before anything is written."""
    P.check_flow(flow)
    out = _reports_dir(spark, out_dir)
    task_id = new_task_id()
    actions = actions_in_date_range(spark, root, dates)
    counts = P.page_transition_counts(P.page_transitions(actions), flow)
    summary = P.conversion_summary(counts, P.entry_page_views(actions, flow))
    append_report(summary, f"{out}/page_split_convert_rate", task_id)
    return _read_task(spark, f"{out}/page_split_convert_rate",
                      "task_id string, convert_rate string", task_id)


def area_top_products_job(spark: SparkSession, root: str, out_dir: str | None = None,
                          dates: DateRange = DateRange(), k: int = 3) -> DataFrame:
    """Report 6: the top products of each area under a task id."""
    out = _reports_dir(spark, out_dir)
    task_id = new_task_id()
    rows = A.area_top_products_from_actions(
        actions_in_date_range(spark, root, dates), read_cities(spark, root),
        read_products(spark, root), k)
    append_report(rows, f"{out}/area_top3_product", task_id)
    schema = ("task_id string, area string, area_level string, rank int, product_id bigint, "
              "city_infos string, click_count bigint, product_name string, product_status string")
    return _read_task(spark, f"{out}/area_top3_product", schema, task_id)
