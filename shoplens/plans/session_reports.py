"""Session reports over the stored tables: each function takes the session and
the folder holding the tables and returns the report as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import categories as C
from shoplens.operators import sampling as M
from shoplens.operators import sessions as S
from shoplens.params import ALL_DATES, DEFAULT_FILTER, DateRange, SessionFilter
from shoplens.sources.actions import actions_in_date_range as _clean
from shoplens.sources.dimensions import read_users

# Professions and sex of the profile filter report.
PROFILE_FILTER = SessionFilter(professionals=("engineer", "software engineer"), sex="female")
# Keywords of the keyword filter report, matched exactly.
KEYWORD_FILTER = SessionFilter(keywords=("tea", "café"))
# Clicked categories of the category filter report.
CATEGORY_FILTER = SessionFilter(category_ids=(1, 11, 44, 49))


def actions_in_date_range(spark: SparkSession, root: str, dates: DateRange = DateRange()) -> DataFrame:
    return _clean(spark, root, dates)


def session_summary(spark: SparkSession, root: str, dates: DateRange = DateRange()) -> DataFrame:
    return S.session_summary(_clean(spark, root, dates))


def sessions_with_users(spark: SparkSession, root: str, dates: DateRange = DateRange()) -> DataFrame:
    return S.sessions_with_users(S.session_summary(_clean(spark, root, dates)), read_users(spark, root))


def filter_sessions(spark: SparkSession, root: str, dates: DateRange = DateRange(),
                    f: SessionFilter = DEFAULT_FILTER) -> DataFrame:
    return S.filter_sessions(sessions_with_users(spark, root, dates), f)


def sessions_by_profile(spark: SparkSession, root: str) -> DataFrame:
    return filter_sessions(spark, root, ALL_DATES, PROFILE_FILTER)


def sessions_by_keywords(spark: SparkSession, root: str) -> DataFrame:
    return filter_sessions(spark, root, ALL_DATES, KEYWORD_FILTER)


def sessions_by_categories(spark: SparkSession, root: str) -> DataFrame:
    return filter_sessions(spark, root, ALL_DATES, CATEGORY_FILTER)


def visit_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    return S.visit_length_histogram(filter_sessions(spark, root))


def step_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    return S.step_length_histogram(filter_sessions(spark, root))


def session_ratios(spark: SparkSession, root: str, dates: DateRange = DateRange(),
                   f: SessionFilter = DEFAULT_FILTER) -> DataFrame:
    return S.session_ratios(filter_sessions(spark, root, dates, f))


def session_ratios_by_day(spark: SparkSession, root: str) -> DataFrame:
    return S.session_ratios_by_day(filter_sessions(spark, root))


def sessions_per_hour(spark: SparkSession, root: str) -> DataFrame:
    return M.sessions_per_hour(sessions_with_users(spark, root))


def sample_quotas(spark: SparkSession, root: str, sample_size: int = 1000) -> DataFrame:
    return M.sample_quotas(M.sessions_per_hour(sessions_with_users(spark, root)), sample_size)


def session_sample(spark: SparkSession, root: str, sample_size: int = 1000, seed: int = 42) -> DataFrame:
    return M.session_sample(sessions_with_users(spark, root), sample_size, seed)


def filtered_activity(spark: SparkSession, root: str, dates: DateRange = DateRange(),
                      f: SessionFilter = DEFAULT_FILTER) -> DataFrame:
    """The sessions that pass the filter, with their counts per category."""
    sessions = C.session_activity(_clean(spark, root, dates))
    return S.filter_sessions(S.sessions_with_users(sessions, read_users(spark, root)), f)


def active_categories(spark: SparkSession, root: str) -> DataFrame:
    return C.session_categories(filtered_activity(spark, root)).select("category_id").distinct()


def category_clicks(spark: SparkSession, root: str) -> DataFrame:
    return C.counted(category_counts(spark, root), "click_count")


def category_orders(spark: SparkSession, root: str) -> DataFrame:
    return C.counted(category_counts(spark, root), "order_count")


def category_payments(spark: SparkSession, root: str) -> DataFrame:
    return C.counted(category_counts(spark, root), "pay_count")


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    return C.category_counts(filtered_activity(spark, root))


def top_categories(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return C.top_categories(category_counts(spark, root), k)


def session_category_clicks(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Spark computes the sessions once and reads them twice: for the top
    categories, and for the clicks on these."""
    sessions = filtered_activity(spark, root)
    return C.session_category_clicks(sessions, C.top_categories(C.category_counts(sessions), k))


def top_sessions_per_category(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return C.top_sessions_per_category(session_category_clicks(spark, root), k)


# DuckDB SQL stating what the session reports return, over views named after
# the stored tables.  The clean actions of 2026-03-01 to 2026-03-28 come first.
CLEAN_ACTIONS_CTE = r"""
raw AS (
  SELECT DISTINCT * FROM user_visit_action
  WHERE date BETWEEN '2026-03-01' AND '2026-03-28'
),
clean AS (
  SELECT CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date, user_id, session_id, page_id,
         try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS action_time, search_keyword,
         NULLIF(click_category_id, -1) AS click_category_id,
         NULLIF(click_product_id, -1) AS click_product_id,
         list_filter(list_transform(string_split(order_category_ids, ','), lambda x: CASE WHEN regexp_full_match(trim(x), '-?[0-9]+') THEN TRY_CAST(trim(x) AS BIGINT) END), lambda x: x IS NOT NULL) AS order_category_ids,
         list_filter(list_transform(string_split(order_product_ids, ','), lambda x: CASE WHEN regexp_full_match(trim(x), '-?[0-9]+') THEN TRY_CAST(trim(x) AS BIGINT) END), lambda x: x IS NOT NULL) AS order_product_ids,
         list_filter(list_transform(string_split(pay_category_ids, ','), lambda x: CASE WHEN regexp_full_match(trim(x), '-?[0-9]+') THEN TRY_CAST(trim(x) AS BIGINT) END), lambda x: x IS NOT NULL) AS pay_category_ids,
         list_filter(list_transform(string_split(pay_product_ids, ','), lambda x: CASE WHEN regexp_full_match(trim(x), '-?[0-9]+') THEN TRY_CAST(trim(x) AS BIGINT) END), lambda x: x IS NOT NULL) AS pay_product_ids,
         city_id
  FROM raw
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
    AND regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)"""

SESSIONS_CTE = CLEAN_ACTIONS_CTE + r""",
sessions AS (
  SELECT session_id, min(user_id) AS user_id, min(action_time) AS start_time,
         max(action_time) AS end_time,
         CAST(epoch(max(action_time)) - epoch(min(action_time)) AS BIGINT) AS visit_length,
         count(*) AS step_length,
         coalesce(list_sort(list_distinct(list(search_keyword) FILTER (WHERE search_keyword IS NOT NULL AND search_keyword <> ''))), []::VARCHAR[]) AS search_keywords,
         coalesce(list_sort(list_distinct(list(click_category_id) FILTER (WHERE click_category_id IS NOT NULL))), []::BIGINT[]) AS click_category_ids
  FROM clean GROUP BY session_id
),
users AS (SELECT DISTINCT * FROM user_info),
with_users AS (
  SELECT s.*, u.age, u.professional, u.city, u.sex
  FROM sessions s JOIN users u ON s.user_id = u.user_id
),
filtered AS (SELECT * FROM with_users WHERE age BETWEEN 20 AND 50)"""

ACTIONS_IN_DATE_RANGE_SQL = "WITH " + CLEAN_ACTIONS_CTE + " SELECT * FROM clean"
SESSION_SUMMARY_SQL = "WITH " + SESSIONS_CTE + " SELECT * FROM sessions"
SESSIONS_WITH_USERS_SQL = "WITH " + SESSIONS_CTE + " SELECT * FROM with_users"
FILTER_SESSIONS_SQL = "WITH " + SESSIONS_CTE + " SELECT * FROM filtered"

_ALL_DATES_SESSIONS_CTE = SESSIONS_CTE.replace(
    "WHERE date BETWEEN '2026-03-01' AND '2026-03-28'", "")
SESSIONS_BY_PROFILE_SQL = "WITH " + _ALL_DATES_SESSIONS_CTE + r"""
SELECT * FROM with_users WHERE professional IN ('engineer', 'software engineer') AND sex = 'female'"""
SESSIONS_BY_KEYWORDS_SQL = "WITH " + _ALL_DATES_SESSIONS_CTE + r"""
SELECT * FROM with_users WHERE list_has_any(search_keywords, ['tea', 'café'])"""
SESSIONS_BY_CATEGORIES_SQL = "WITH " + _ALL_DATES_SESSIONS_CTE + r"""
SELECT * FROM with_users WHERE list_has_any(click_category_ids, [1, 11, 44, 49]::BIGINT[])"""

VISIT_LENGTH_HISTOGRAM_SQL = "WITH " + SESSIONS_CTE + r""",
buckets(bucket, min_seconds, max_seconds) AS (VALUES
  ('1s_3s', 1, 3), ('4s_6s', 4, 6), ('7s_9s', 7, 9), ('10s_30s', 10, 30), ('30s_60s', 31, 60),
  ('1m_3m', 61, 180), ('3m_10m', 181, 600), ('10m_30m', 601, 1800), ('30m', 1801, NULL))
SELECT b.bucket, CAST(b.min_seconds AS BIGINT) AS min_seconds, CAST(b.max_seconds AS BIGINT) AS max_seconds,
       count(f.session_id) AS session_count
FROM buckets b LEFT JOIN filtered f
  ON f.visit_length >= b.min_seconds AND (b.max_seconds IS NULL OR f.visit_length <= b.max_seconds)
GROUP BY ALL"""

STEP_LENGTH_HISTOGRAM_SQL = "WITH " + SESSIONS_CTE + r""",
buckets(bucket, min_steps, max_steps) AS (VALUES
  ('1_3', 1, 3), ('4_6', 4, 6), ('7_9', 7, 9), ('10_30', 10, 30), ('30_60', 31, 60), ('60', 61, NULL))
SELECT b.bucket, CAST(b.min_steps AS BIGINT) AS min_steps, CAST(b.max_steps AS BIGINT) AS max_steps,
       count(f.session_id) AS session_count
FROM buckets b LEFT JOIN filtered f
  ON f.step_length >= b.min_steps AND (b.max_steps IS NULL OR f.step_length <= b.max_steps)
GROUP BY ALL"""

_RATIO_SELECT = r"""
  count(*) AS session_count,
  count(*) FILTER (WHERE visit_length BETWEEN 1 AND 3) AS v1, count(*) FILTER (WHERE visit_length BETWEEN 4 AND 6) AS v2,
  count(*) FILTER (WHERE visit_length BETWEEN 7 AND 9) AS v3, count(*) FILTER (WHERE visit_length BETWEEN 10 AND 30) AS v4,
  count(*) FILTER (WHERE visit_length BETWEEN 31 AND 60) AS v5, count(*) FILTER (WHERE visit_length BETWEEN 61 AND 180) AS v6,
  count(*) FILTER (WHERE visit_length BETWEEN 181 AND 600) AS v7, count(*) FILTER (WHERE visit_length BETWEEN 601 AND 1800) AS v8,
  count(*) FILTER (WHERE visit_length >= 1801) AS v9,
  count(*) FILTER (WHERE step_length BETWEEN 1 AND 3) AS s1, count(*) FILTER (WHERE step_length BETWEEN 4 AND 6) AS s2,
  count(*) FILTER (WHERE step_length BETWEEN 7 AND 9) AS s3, count(*) FILTER (WHERE step_length BETWEEN 10 AND 30) AS s4,
  count(*) FILTER (WHERE step_length BETWEEN 31 AND 60) AS s5, count(*) FILTER (WHERE step_length >= 61) AS s6"""


def _r(c: str) -> str:
    return (f"CASE WHEN session_count = 0 THEN 0.0 ELSE "
            f"CAST((200 * {c} + session_count) // (2 * session_count) AS DOUBLE) / 100 END")


_RATIO_OUT = ", ".join(
    [f"{_r(f'v{i}')} AS visit_length_{n}_ratio" for i, n in enumerate(
        ["1s_3s", "4s_6s", "7s_9s", "10s_30s", "30s_60s", "1m_3m", "3m_10m", "10m_30m", "30m"], 1)]
    + [f"{_r(f's{i}')} AS step_length_{n}_ratio" for i, n in enumerate(
        ["1_3", "4_6", "7_9", "10_30", "30_60", "60"], 1)])

SESSION_RATIOS_SQL = ("WITH " + SESSIONS_CTE + ", counts AS (SELECT " + _RATIO_SELECT
                      + " FROM filtered) SELECT session_count, " + _RATIO_OUT + " FROM counts")
SESSION_RATIOS_BY_DAY_SQL = (
    "WITH " + SESSIONS_CTE + ", counts AS (SELECT CAST(start_time AS DATE) AS start_date, "
    + _RATIO_SELECT + " FROM filtered GROUP BY 1) SELECT start_date, session_count, "
    + _RATIO_OUT + " FROM counts")

SESSIONS_PER_HOUR_SQL = "WITH " + SESSIONS_CTE + r""",
per_hour AS (
  SELECT CAST(start_time AS DATE) AS date, CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS session_count
  FROM with_users GROUP BY 1, 2)
SELECT *, CAST(sum(session_count) OVER (PARTITION BY date) AS BIGINT) AS day_session_count FROM per_hour"""

SAMPLE_QUOTAS_SQL = "WITH " + SESSIONS_CTE + r""",
per_hour AS (
  SELECT CAST(start_time AS DATE) AS date, CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS session_count
  FROM with_users GROUP BY 1, 2),
with_day AS (SELECT *, CAST(sum(session_count) OVER (PARTITION BY date) AS BIGINT) AS day_session_count FROM per_hour),
days AS (SELECT count(DISTINCT date) AS n FROM per_hour)
SELECT w.*, CAST(least(w.session_count, (w.session_count * (1000 // d.n)) // w.day_session_count) AS BIGINT) AS quota
FROM with_day w, days d"""

_FILTERED_ACTIONS_CTE = SESSIONS_CTE + r""",
factions AS (SELECT * FROM clean WHERE session_id IN (SELECT session_id FROM filtered)),
events AS (
  SELECT click_category_id AS category_id, 'click' AS kind FROM factions WHERE click_category_id IS NOT NULL
  UNION ALL SELECT unnest(order_category_ids), 'order' FROM factions
  UNION ALL SELECT unnest(pay_category_ids), 'pay' FROM factions),
counts AS (
  SELECT category_id, count(*) FILTER (WHERE kind = 'click') AS click_count,
         count(*) FILTER (WHERE kind = 'order') AS order_count,
         count(*) FILTER (WHERE kind = 'pay') AS pay_count
  FROM events GROUP BY category_id),
top AS (
  SELECT CAST(row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS INTEGER) AS rank, *
  FROM counts ORDER BY rank LIMIT 10),
scc AS (
  SELECT click_category_id AS category_id, session_id, count(*) AS click_count
  FROM factions WHERE click_category_id IN (SELECT category_id FROM top)
  GROUP BY 1, 2)"""

ACTIVE_CATEGORIES_SQL = "WITH " + _FILTERED_ACTIONS_CTE + " SELECT DISTINCT category_id FROM events"
CATEGORY_CLICKS_SQL = "WITH " + _FILTERED_ACTIONS_CTE + \
    " SELECT category_id, click_count FROM counts WHERE click_count > 0"
CATEGORY_ORDERS_SQL = "WITH " + _FILTERED_ACTIONS_CTE + \
    " SELECT category_id, order_count FROM counts WHERE order_count > 0"
CATEGORY_PAYMENTS_SQL = "WITH " + _FILTERED_ACTIONS_CTE + \
    " SELECT category_id, pay_count FROM counts WHERE pay_count > 0"
CATEGORY_COUNTS_SQL = "WITH " + _FILTERED_ACTIONS_CTE + " SELECT * FROM counts"
TOP_CATEGORIES_SQL = "WITH " + _FILTERED_ACTIONS_CTE + " SELECT * FROM top"
SESSION_CATEGORY_CLICKS_SQL = "WITH " + _FILTERED_ACTIONS_CTE + " SELECT * FROM scc"
TOP_SESSIONS_PER_CATEGORY_SQL = "WITH " + _FILTERED_ACTIONS_CTE + r"""
SELECT category_id, CAST(rank AS INTEGER) AS rank, session_id, click_count FROM (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id) AS rank FROM scc)
WHERE rank <= 10"""
