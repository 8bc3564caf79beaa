"""Reports on what visitors do over several actions, over the stored log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import journeys as J
from shoplens.plans.ad_reports import ACCEPTED_CLICKS_CTE, accepted_ad_clicks
from shoplens.plans.session_reports import CLEAN_ACTIONS_CTE
from shoplens.sources.actions import actions_in_date_range
from shoplens.sources.tables import read_table


def category_funnel(spark: SparkSession, root: str) -> DataFrame:
    return J.category_funnel(actions_in_date_range(spark, root))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return J.products_bought_together(actions_in_date_range(spark, root))


def session_page_paths(spark: SparkSession, root: str) -> DataFrame:
    return J.session_page_paths(actions_in_date_range(spark, root))


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    return J.user_retention(actions_in_date_range(spark, root))


def unpaid_orders(spark: SparkSession, root: str) -> DataFrame:
    return J.unpaid_orders(actions_in_date_range(spark, root))


def search_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return J.search_outcomes(actions_in_date_range(spark, root))


def ad_purchase_report(spark: SparkSession, root: str, threshold: int = 100, days: int = 7) -> DataFrame:
    return J.ad_purchases(accepted_ad_clicks(spark, root, threshold), actions_in_date_range(spark, root), days)


def linked_accounts(spark: SparkSession, root: str) -> DataFrame:
    return J.linked_accounts(spark, actions_in_date_range(spark, root), read_table(spark, root, "ad_blacklist"))


# DuckDB SQL stating what the reports return over the clean actions.
CATEGORY_FUNNEL_SQL = "WITH " + CLEAN_ACTIONS_CTE + r""",
clicks AS (SELECT session_id, click_category_id AS category_id, min(action_time) AS at FROM clean
           WHERE click_category_id IS NOT NULL GROUP BY ALL),
named_orders AS (SELECT session_id, unnest(order_category_ids) AS category_id, action_time FROM clean),
named_payments AS (SELECT session_id, unnest(pay_category_ids) AS category_id, action_time FROM clean),
orders AS (SELECT o.session_id, o.category_id, min(o.action_time) AS at
           FROM named_orders o JOIN clicks c ON o.session_id = c.session_id AND o.category_id = c.category_id AND o.action_time >= c.at
           GROUP BY ALL),
payments AS (SELECT DISTINCT p.session_id, p.category_id
             FROM named_payments p JOIN orders o ON p.session_id = o.session_id AND p.category_id = o.category_id AND p.action_time >= o.at),
c AS (SELECT category_id, count(*) AS n FROM clicks GROUP BY 1), o AS (SELECT category_id, count(*) AS n FROM orders GROUP BY 1),
p AS (SELECT category_id, count(*) AS n FROM payments GROUP BY 1)
SELECT c.category_id, c.n AS click_sessions, coalesce(o.n, 0) AS order_sessions, coalesce(p.n, 0) AS pay_sessions,
       coalesce(o.n, 0) / c.n AS order_rate, CASE WHEN o.n > 0 THEN coalesce(p.n, 0) / o.n END AS pay_rate
FROM c LEFT JOIN o ON c.category_id = o.category_id LEFT JOIN p ON c.category_id = p.category_id"""

PRODUCTS_BOUGHT_TOGETHER_SQL = "WITH " + CLEAN_ACTIONS_CTE + r""",
paid AS (SELECT row_number() OVER () AS payment, pay_product_ids AS ids FROM clean WHERE len(pay_product_ids) > 0),
items AS (SELECT DISTINCT payment, unnest(ids) AS product FROM paid),
counts AS (SELECT product, count(*) AS n FROM items GROUP BY 1),
pairs AS (SELECT a.product AS product_a, b.product AS product_b, count(*) AS pair_count
          FROM items a JOIN items b ON a.payment = b.payment AND a.product < b.product GROUP BY ALL)
SELECT product_a, product_b, pair_count, ca.n AS a_count, cb.n AS b_count,
       pair_count * (SELECT count(*) FROM paid) / (CAST(ca.n AS DOUBLE) * cb.n) AS lift
FROM pairs JOIN counts ca ON ca.product = product_a JOIN counts cb ON cb.product = product_b"""

SESSION_PAGE_PATHS_SQL = "WITH " + CLEAN_ACTIONS_CTE + r""",
sessions AS (SELECT session_id, string_agg(CAST(page_id AS VARCHAR), ',' ORDER BY action_time, page_id) AS page_path,
                    bool_or(coalesce(len(pay_category_ids), 0) > 0) AS paid
             FROM clean GROUP BY 1)
SELECT page_path, count(*) AS session_count, count(*) FILTER (WHERE paid) AS paid_session_count,
       count(*) FILTER (WHERE paid) / count(*) AS paid_share
FROM sessions GROUP BY 1"""

USER_RETENTION_SQL = "WITH " + CLEAN_ACTIONS_CTE + r""",
days AS (SELECT DISTINCT user_id, CAST(action_time AS DATE) AS day FROM clean),
firsts AS (SELECT user_id, min(day) AS first_date FROM days GROUP BY 1),
cohorts AS (SELECT first_date, count(*) AS cohort_users FROM firsts GROUP BY 1)
SELECT f.first_date, CAST(d.day - f.first_date AS INTEGER) AS days_later, any_value(c.cohort_users) AS cohort_users,
       count(*) AS active_users, count(*) / any_value(c.cohort_users) AS retention
FROM days d JOIN firsts f ON d.user_id = f.user_id JOIN cohorts c ON c.first_date = f.first_date GROUP BY 1, 2"""

UNPAID_ORDERS_SQL = "WITH " + CLEAN_ACTIONS_CTE + r""",
numbered AS (SELECT row_number() OVER () AS action, * FROM clean),
orders AS (SELECT DISTINCT action, user_id, action_time, unnest(order_product_ids) AS product_id FROM numbered),
payments AS (SELECT user_id, product_id, max(action_time) AS at
             FROM (SELECT user_id, action_time, unnest(pay_product_ids) AS product_id FROM numbered) GROUP BY ALL)
SELECT o.user_id, o.product_id, count(*) AS unpaid_orders, min(o.action_time) AS first_order_time,
       max(o.action_time) AS last_order_time
FROM orders o LEFT JOIN payments p ON o.user_id = p.user_id AND o.product_id = p.product_id
WHERE p.at IS NULL OR o.action_time > p.at GROUP BY ALL"""

SEARCH_OUTCOMES_SQL = "WITH " + CLEAN_ACTIONS_CTE + r""",
times AS (SELECT session_id, action_time AS at, lead(action_time) OVER (PARTITION BY session_id ORDER BY action_time) AS until
          FROM (SELECT DISTINCT session_id, action_time FROM clean WHERE search_keyword <> '')),
covered AS (SELECT t.session_id, t.at, bool_or(c.click_product_id IS NOT NULL) AS clicked,
                   bool_or(coalesce(len(c.pay_product_ids), 0) > 0) AS paid
            FROM times t JOIN clean c ON c.session_id = t.session_id AND c.action_time >= t.at
                                     AND (t.until IS NULL OR c.action_time < t.until)
            GROUP BY ALL)
SELECT s.search_keyword, count(*) AS search_count, count(*) FILTER (WHERE clicked) AS clicked_searches,
       count(*) FILTER (WHERE paid) AS paid_searches, count(*) FILTER (WHERE clicked) / count(*) AS click_share,
       count(*) FILTER (WHERE paid) / count(*) AS pay_share
FROM clean s JOIN covered v ON s.session_id = v.session_id AND s.action_time = v.at
WHERE s.search_keyword <> '' GROUP BY 1"""

AD_PURCHASE_REPORT_SQL = "WITH " + ACCEPTED_CLICKS_CTE + "," + CLEAN_ACTIONS_CTE + r""",
payments AS (SELECT row_number() OVER () AS payment, user_id, action_time FROM clean WHERE len(pay_product_ids) > 0),
credits AS (SELECT p.payment, p.user_id, arg_min(a.ad_id, (-epoch_us(a.event_time), a.ad_id)) AS ad_id
            FROM payments p JOIN accepted a ON a.user_id = p.user_id AND a.event_time <= p.action_time
                                           AND a.event_time >= p.action_time - INTERVAL 7 DAY
            GROUP BY ALL),
paid AS (SELECT ad_id, count(*) AS n, count(DISTINCT user_id) AS buyers FROM credits GROUP BY 1)
SELECT a.ad_id, a.n AS click_count, coalesce(p.n, 0) AS payment_count, coalesce(p.buyers, 0) AS buyer_count,
       coalesce(p.n, 0) / a.n AS payments_per_click
FROM (SELECT ad_id, count(*) AS n FROM accepted GROUP BY 1) a LEFT JOIN paid p ON a.ad_id = p.ad_id"""
