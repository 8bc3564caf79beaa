"""Page conversion reports over the stored tables.  They use the date range
but no user filter."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import pages as P
from shoplens.params import DEFAULT_FLOW, DateRange
from shoplens.plans.session_reports import CLEAN_ACTIONS_CTE
from shoplens.sources.actions import actions_in_date_range

# Named flows of the several-flows report.
DEFAULT_FLOWS = {"a": (1, 2, 3, 4, 5, 6, 7), "b": (3, 4, 5), "c": (10, 11, 12, 13), "d": (2, 2, 3)}


def page_transitions(spark: SparkSession, root: str, dates: DateRange = DateRange()) -> DataFrame:
    return P.page_transitions(actions_in_date_range(spark, root, dates))


def page_transition_counts(spark: SparkSession, root: str,
                           flow: Sequence[int] = DEFAULT_FLOW) -> DataFrame:
    return P.page_transition_counts(P.page_transitions(actions_in_date_range(spark, root)), flow)


def entry_page_views(spark: SparkSession, root: str, flow: Sequence[int] = DEFAULT_FLOW) -> DataFrame:
    return P.entry_page_views(actions_in_date_range(spark, root), flow)


def page_conversion_rates(spark: SparkSession, root: str,
                          flow: Sequence[int] = DEFAULT_FLOW) -> DataFrame:
    return P.flow_conversion(actions_in_date_range(spark, root), flow)


def conversion_summary(spark: SparkSession, root: str, flow: Sequence[int] = DEFAULT_FLOW,
                       dates: DateRange = DateRange()) -> DataFrame:
    P.check_flow(flow)
    actions = actions_in_date_range(spark, root, dates)
    counts = P.page_transition_counts(P.page_transitions(actions), flow)
    return P.conversion_summary(counts, P.entry_page_views(actions, flow))


def page_conversion_by_day(spark: SparkSession, root: str,
                           flow: Sequence[int] = DEFAULT_FLOW) -> DataFrame:
    return P.page_conversion_by_day(actions_in_date_range(spark, root), flow)


def multi_flow_conversion(spark: SparkSession, root: str,
                          flows: Mapping[str, Sequence[int]] = DEFAULT_FLOWS) -> DataFrame:
    return P.multi_flow_conversion(actions_in_date_range(spark, root), flows)


# DuckDB SQL stating what the page reports return, for the default flow
# 1,2,3,4,5,6,7 over the clean actions of 2026-03-01 to 2026-03-28.
_PAGE_CTE = CLEAN_ACTIONS_CTE + r""",
transitions AS (
  SELECT * FROM (
    SELECT session_id,
           CAST(row_number() OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS INTEGER) AS step,
           page_id AS from_page_id,
           lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS to_page_id
    FROM clean) WHERE to_page_id IS NOT NULL),
steps(step, from_page_id, to_page_id) AS (VALUES (1, 1, 2), (2, 2, 3), (3, 3, 4), (4, 4, 5), (5, 5, 6), (6, 6, 7)),
counts AS (
  SELECT CAST(s.step AS INTEGER) AS step, CAST(s.from_page_id AS BIGINT) AS from_page_id,
         CAST(s.to_page_id AS BIGINT) AS to_page_id,
         (SELECT count(*) FROM transitions t WHERE t.from_page_id = s.from_page_id AND t.to_page_id = s.to_page_id) AS transition_count
  FROM steps s),
views AS (SELECT count(*) FILTER (WHERE page_id = 1) AS view_count FROM clean),
rates AS (
  SELECT c.*, CASE WHEN c.step = 1 THEN v.view_count ELSE lag(c.transition_count) OVER (ORDER BY c.step) END AS divisor
  FROM counts c, views v)"""

PAGE_TRANSITIONS_SQL = "WITH " + _PAGE_CTE + " SELECT * FROM transitions"
PAGE_TRANSITION_COUNTS_SQL = "WITH " + _PAGE_CTE + " SELECT * FROM counts"
ENTRY_PAGE_VIEWS_SQL = "WITH " + _PAGE_CTE + " SELECT CAST(1 AS BIGINT) AS page_id, view_count FROM views"
PAGE_CONVERSION_RATES_SQL = "WITH " + _PAGE_CTE + r"""
SELECT step, from_page_id, to_page_id, transition_count,
       CASE WHEN divisor = 0 THEN NULL ELSE transition_count / divisor END AS rate FROM rates"""
CONVERSION_SUMMARY_SQL = "WITH " + _PAGE_CTE + r"""
SELECT string_agg(from_page_id || '_' || to_page_id || '=' ||
         CASE WHEN divisor = 0 THEN 'null'
              ELSE CAST(CAST((2 * transition_count * 1000000 + divisor) // (2 * divisor) AS DECIMAL(38, 0)) / 1000000 AS DECIMAL(38, 6))::VARCHAR END,
         '|' ORDER BY step) AS convert_rate
FROM rates"""
PAGE_CONVERSION_BY_DAY_SQL = "WITH " + CLEAN_ACTIONS_CTE + r""",
transitions AS (
  SELECT * FROM (
    SELECT date, session_id, page_id AS from_page_id,
           lead(page_id) OVER (PARTITION BY date, session_id ORDER BY action_time, page_id) AS to_page_id
    FROM clean) WHERE to_page_id IS NOT NULL),
steps(step, from_page_id, to_page_id) AS (VALUES (1, 1, 2), (2, 2, 3), (3, 3, 4), (4, 4, 5), (5, 5, 6), (6, 6, 7)),
days AS (SELECT date, count(*) FILTER (WHERE page_id = 1) AS view_count FROM clean GROUP BY date),
counts AS (
  SELECT d.date, d.view_count, CAST(s.step AS INTEGER) AS step, CAST(s.from_page_id AS BIGINT) AS from_page_id,
         CAST(s.to_page_id AS BIGINT) AS to_page_id,
         (SELECT count(*) FROM transitions t WHERE t.date = d.date AND t.from_page_id = s.from_page_id
                                              AND t.to_page_id = s.to_page_id) AS transition_count
  FROM days d, steps s),
rates AS (
  SELECT *, CASE WHEN step = 1 THEN view_count
                 ELSE lag(transition_count) OVER (PARTITION BY date ORDER BY step) END AS divisor
  FROM counts)
SELECT date, step, from_page_id, to_page_id, transition_count,
       CASE WHEN divisor = 0 THEN NULL ELSE transition_count / divisor END AS rate FROM rates"""

MULTI_FLOW_CONVERSION_SQL = "WITH " + CLEAN_ACTIONS_CTE + r""",
transitions AS (
  SELECT * FROM (
    SELECT session_id, page_id AS from_page_id,
           lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS to_page_id
    FROM clean) WHERE to_page_id IS NOT NULL),
steps(flow_name, step, from_page_id, to_page_id, first_page) AS (VALUES
  ('a', 1, 1, 2, 1), ('a', 2, 2, 3, 1), ('a', 3, 3, 4, 1), ('a', 4, 4, 5, 1), ('a', 5, 5, 6, 1), ('a', 6, 6, 7, 1),
  ('b', 1, 3, 4, 3), ('b', 2, 4, 5, 3),
  ('c', 1, 10, 11, 10), ('c', 2, 11, 12, 10), ('c', 3, 12, 13, 10),
  ('d', 1, 2, 2, 2), ('d', 2, 2, 3, 2)),
counts AS (
  SELECT s.flow_name, CAST(s.step AS INTEGER) AS step, CAST(s.from_page_id AS BIGINT) AS from_page_id,
         CAST(s.to_page_id AS BIGINT) AS to_page_id,
         (SELECT count(*) FROM transitions t WHERE t.from_page_id = s.from_page_id AND t.to_page_id = s.to_page_id) AS transition_count,
         (SELECT count(*) FROM clean c WHERE c.page_id = s.first_page) AS view_count
  FROM steps s),
rates AS (
  SELECT *, CASE WHEN step = 1 THEN view_count
                 ELSE lag(transition_count) OVER (PARTITION BY flow_name ORDER BY step) END AS divisor
  FROM counts)
SELECT flow_name, step, from_page_id, to_page_id, transition_count,
       CASE WHEN divisor = 0 THEN NULL ELSE transition_count / divisor END AS rate FROM rates"""
