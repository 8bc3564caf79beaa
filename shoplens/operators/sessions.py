"""Session summaries, the user join, the session filter and the duration and
depth shares of the session report.

A session is every action sharing a ``session_id``; there is no gap-based
sessionisation.  The summary is one aggregate over the clean actions with a
map-side partial step, so a busy session sends one partial row per task to
the shuffle rather than all its actions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import half_up_ratio
from shoplens.params import DEFAULT_FILTER, SessionFilter

# Session-duration buckets in seconds, inclusive at both ends; the last is open.
VISIT_BUCKETS = [
    ("1s_3s", 1, 3), ("4s_6s", 4, 6), ("7s_9s", 7, 9), ("10s_30s", 10, 30),
    ("30s_60s", 31, 60), ("1m_3m", 61, 180), ("3m_10m", 181, 600),
    ("10m_30m", 601, 1800), ("30m", 1801, None),
]
# Session-depth buckets in actions, inclusive at both ends; the last is open.
STEP_BUCKETS = [
    ("1_3", 1, 3), ("4_6", 4, 6), ("7_9", 7, 9), ("10_30", 10, 30),
    ("30_60", 31, 60), ("60", 61, None),
]

SUMMARY_COLUMNS = ["session_id", "user_id", "start_time", "end_time", "visit_length",
                   "step_length", "search_keywords", "click_category_ids"]
USER_COLUMNS = ["age", "professional", "city", "sex"]


def session_summary(actions: DataFrame) -> DataFrame:
    """One row per session: smallest user id, first and last action time,
    whole seconds between them, action count, distinct non-empty keywords
    (by code point) and distinct clicked categories (ascending)."""
    kw = F.col("search_keyword")
    return (
        actions.groupBy("session_id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.min("action_time").alias("start_time"),
            F.max("action_time").alias("end_time"),
            F.count(F.lit(1)).alias("step_length"),
            F.array_sort(F.collect_set(F.when(kw != F.lit(""), kw))).alias("search_keywords"),
            F.array_sort(F.collect_set("click_category_id")).alias("click_category_ids"),
        )
        .withColumn("visit_length",
                    F.unix_seconds("end_time") - F.unix_seconds("start_time"))
        .select(*SUMMARY_COLUMNS)
    )


def sessions_with_users(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Sessions of known users with age, profession, home city and sex.

    ``users`` must hold one row per user_id.  The join is left to adaptive
    execution: it broadcasts the users only when their measured size is
    under the broadcast threshold, and splits a skewed user (a crawler
    owning many sessions) across tasks otherwise."""
    return sessions.join(users.select("user_id", *USER_COLUMNS), "user_id", "inner") \
        .select(*sessions.columns, *USER_COLUMNS)


def session_conditions(f: SessionFilter) -> Column | None:
    """The AND of the set conditions of ``f``; None when none is set.

    A null value fails any set condition on it."""
    conds: list[Column] = []
    if f.start_age is not None and f.end_age is not None:
        conds.append(F.col("age").between(f.start_age, f.end_age))
    if f.professionals:
        conds.append(F.col("professional").isin(list(f.professionals)))
    if f.cities:
        conds.append(F.col("city").isin(list(f.cities)))
    if f.sex:
        conds.append(F.col("sex") == F.lit(f.sex))
    if f.keywords:
        conds.append(F.arrays_overlap(
            F.col("search_keywords"), F.array(*[F.lit(k) for k in f.keywords])))
    if f.category_ids:
        conds.append(F.arrays_overlap(
            F.col("click_category_ids"),
            F.array(*[F.lit(int(c)).cast("bigint") for c in f.category_ids])))
    if not conds:
        return None
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    # A null comparison drops the row, as a failed condition does.
    return F.coalesce(out, F.lit(False))


def filter_sessions(sessions: DataFrame, f: SessionFilter = DEFAULT_FILTER) -> DataFrame:
    """The sessions (with user attributes) that pass every set condition."""
    cond = session_conditions(f)
    return sessions if cond is None else sessions.where(cond)


def _in_bucket(c: Column, lo: int, hi: int | None) -> Column:
    return (c >= lo) if hi is None else c.between(lo, hi)


def _bucket_counts(sessions: DataFrame, measure: str,
                   buckets: Sequence[tuple[str, int, int | None]]) -> DataFrame:
    c = F.col(measure)
    return sessions.agg(*[
        F.count_if(_in_bucket(c, lo, hi)).alias(name) for name, lo, hi in buckets])


def _unpivot(counts: DataFrame, buckets, lo_name: str, hi_name: str) -> DataFrame:
    rows = ", ".join(
        f"'{name}', cast({lo} as bigint), cast({'null' if hi is None else hi} as bigint), `{name}`"
        for name, lo, hi in buckets)
    return counts.selectExpr(
        f"stack({len(buckets)}, {rows}) as (bucket, {lo_name}, {hi_name}, session_count)")


def visit_length_histogram(sessions: DataFrame) -> DataFrame:
    """Sessions per duration bucket, all nine buckets present.  A zero-second
    session is in no bucket."""
    return _unpivot(_bucket_counts(sessions, "visit_length", VISIT_BUCKETS),
                    VISIT_BUCKETS, "min_seconds", "max_seconds")


def step_length_histogram(sessions: DataFrame) -> DataFrame:
    """Sessions per step-count bucket, all six buckets present."""
    return _unpivot(_bucket_counts(sessions, "step_length", STEP_BUCKETS),
                    STEP_BUCKETS, "min_steps", "max_steps")


RATIO_COLUMNS = (
    [f"visit_length_{name}_ratio" for name, _, _ in VISIT_BUCKETS]
    + [f"step_length_{name}_ratio" for name, _, _ in STEP_BUCKETS]
)


def _ratio_aggs() -> list[Column]:
    v, s = F.col("visit_length"), F.col("step_length")
    return (
        [F.count(F.lit(1)).alias("session_count")]
        + [F.count_if(_in_bucket(v, lo, hi)).alias(f"_v_{name}") for name, lo, hi in VISIT_BUCKETS]
        + [F.count_if(_in_bucket(s, lo, hi)).alias(f"_s_{name}") for name, lo, hi in STEP_BUCKETS]
    )


def _ratios(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    total = F.col("session_count")
    return counts.select(
        *keys, "session_count",
        *[half_up_ratio(F.col(f"_v_{name}"), total).alias(f"visit_length_{name}_ratio")
          for name, _, _ in VISIT_BUCKETS],
        *[half_up_ratio(F.col(f"_s_{name}"), total).alias(f"step_length_{name}_ratio")
          for name, _, _ in STEP_BUCKETS],
    )


def session_ratios(sessions: DataFrame) -> DataFrame:
    """Exactly one row: the session count and the 15 bucket shares, rounded
    half up to two places.  No sessions gives count 0 and shares 0.0.

    One global aggregate of conditional counts: each task counts its share
    of the sessions and only 16 numbers per task cross the shuffle."""
    return _ratios(sessions.agg(*_ratio_aggs()), [])


def session_ratios_by_day(sessions: DataFrame) -> DataFrame:
    """The shares of ``session_ratios`` per UTC start day of the sessions."""
    counts = sessions.groupBy(F.to_date("start_time").alias("start_date")).agg(*_ratio_aggs())
    return _ratios(counts, ["start_date"])
