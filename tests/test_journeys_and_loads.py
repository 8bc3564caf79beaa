"""Funnels, baskets, paths and returns on a few made-up actions, and loading the
log day by day."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from shoplens.operators import journeys as J
from shoplens.plans import loads
from shoplens.plans.loads import CLEAN_ACTIONS_SCHEMA
from shoplens.schemas import USER_VISIT_ACTION
from shoplens.sources.actions import read_raw_actions


def action(user, session, page, time, click=None, orders=None, pays=None):
    """Categories and products share their ids here."""
    at = dt.datetime.fromisoformat(f"2026-03-{time}")
    return (at.date(), user, session, page, at, None, click, click, orders, orders, pays, pays, 1)


@pytest.fixture(scope="module")
def actions(spark):
    return spark.createDataFrame([
        action(1, "a", 1, "01 10:00:00", click=5), action(1, "a", 2, "01 10:00:00", orders=[5, 5]),
        action(1, "a", 2, "01 11:30:00", pays=[5, 7, 5]), action(1, "a", 9, "01 11:30:00", pays=[7, 5]),
        action(2, "b", 1, "01 23:59:59", orders=[5]), action(2, "b", 2, "02 00:00:01", click=5),
        action(2, "b", 2, "02 00:00:02", pays=[5]), action(2, "b", 9, "02 00:00:03", orders=[5], pays=[]),
        action(1, "c", 4, "03 08:00:00", click=6, pays=[8]), action(3, "c", 4, "03 08:00:01"),
    ], CLEAN_ACTIONS_SCHEMA)


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_a_funnel_needs_its_steps_in_order(actions):
    assert rows(J.category_funnel(actions)) == [(5, 2, 2, 1, 1.0, 0.5), (6, 1, 0, 0, 0.0, None)]


def test_pairs_and_their_lift(actions):
    # Four payments: 5 in three of them, 7 in two, 8 in one.
    assert rows(J.products_bought_together(actions)) == [(5, 7, 2, 3, 2, 2 * 4 / 6)]


def test_paths_cross_hours_and_midnight(actions):
    assert rows(J.session_page_paths(actions)) == [("1,2,2,9", 2, 2, 1.0), ("4,4", 1, 1, 1.0)]


def test_users_come_back(actions):
    first, third = dt.date(2026, 3, 1), dt.date(2026, 3, 3)
    assert rows(J.user_retention(actions)) == [(first, 0, 2, 2, 1.0), (first, 1, 2, 1, 0.5), (first, 2, 2, 1, 0.5),
                                               (third, 0, 1, 1, 1.0)]


def test_a_payment_settles_earlier_orders(actions):
    time = dt.datetime(2026, 3, 2, 0, 0, 3)
    assert rows(J.unpaid_orders(actions)) == [(2, 5, 1, time, time)]


def test_searches_lead_to_what_comes_before_the_next(spark):
    def step(session, time, keyword=None, click=None, pays=None):
        row = list(action(1, session, 1, f"01 {time}", click=click, pays=pays))
        row[5] = keyword
        return tuple(row)

    actions = spark.createDataFrame([
        step("a", "10:00:00", click=1), step("a", "10:00:01", "tea"), step("a", "10:00:01", "cup", pays=[1]),
        step("a", "10:00:05", "", click=2), step("a", "10:00:09", "tea"), step("a", "10:00:10", pays=[]),
        step("b", "10:00:00", "tea"), step("b", "11:00:00", click=3)], CLEAN_ACTIONS_SCHEMA)
    assert rows(J.search_outcomes(actions)) == [("cup", 1, 1, 1, 1.0, 1.0), ("tea", 3, 2, 1, 2 / 3, 1 / 3)]


def test_the_last_ad_clicked_gets_the_payment(spark, actions):
    # User 1 pays on March 1 at 11:30:00, twice, and on March 3; user 2 on March 2.
    clicks = [(1, 9, "2026-03-01 11:30:00"), (1, 4, "2026-03-01 11:30:00"), (1, 2, "2026-03-01 11:29:59"),
              (1, 2, "2026-03-01 11:30:01"), (2, 4, "2026-03-02 00:00:03"), (2, 9, "2026-02-23 00:00:01")]
    clicks = spark.createDataFrame(clicks, "user_id long, ad_id long, at string").selectExpr(
        "user_id", "ad_id", "CAST(at AS timestamp) AS event_time")
    assert rows(J.ad_purchases(clicks, actions)) == [(2, 2, 1, 1, 0.5), (4, 2, 2, 1, 1.0), (9, 2, 0, 0, 0.0)]
    assert rows(J.ad_purchases(clicks, actions, days=8))[2] == (9, 2, 1, 1, 0.5)


def test_accounts_are_linked_through_others(spark):
    shared = {"a": [5, 3], "b": [3, 8], "c": [8, 9, 9], "d": [1], "e": [20, 21], "f": [1]}
    actions = spark.createDataFrame([action(user, session, 1, "01 10:00:00") for session, users in shared.items()
                                     for user in users], CLEAN_ACTIONS_SCHEMA)
    blacklist = spark.createDataFrame([(9,), (9,), (5,), (1,)], "user_id long")
    assert rows(J.linked_accounts(spark, actions, blacklist)) == [
        (3, 3, 4, 2), (5, 3, 4, 2), (8, 3, 4, 2), (9, 3, 4, 2), (20, 20, 2, 0), (21, 20, 2, 0)]
    assert rows(J.linked_accounts(spark, actions.where("session_id = 'd'"), blacklist)) == []


def test_days_load_one_by_one_and_again(spark, sf_small):
    work = tempfile.mkdtemp(prefix="shoplens-load-")
    whole = loads.ingest_user_actions(spark, sf_small, f"{work}/whole").count()
    days = sorted(r.date for r in read_raw_actions(spark, sf_small).select("date").distinct().collect())
    for part in (days[::2], days[1::2], days[:3]):
        log = loads.daily_action_load(spark, sf_small, part, f"{work}/typed").collect()
        assert sorted(r.date for r in log) == part
        assert all(r.raw_rows == r.copied_rows + r.rejected_rows + r.loaded_rows for r in log)
    typed, one_go = (loads.read_ingested_actions(spark, f"{work}/{name}") for name in ("typed", "whole"))
    assert typed.count() == whole and typed.exceptAll(one_go).count() == 0
    rejects = spark.read.parquet(f"{work}/typed_rejects").drop("filed_under")
    assert rejects.count() == loads.action_rejects(spark, sf_small).count() > 0


def test_a_day_without_readable_rows_becomes_empty(spark):
    work = tempfile.mkdtemp(prefix="shoplens-load-")
    good = ("2026-03-01", 1, "s", 1, "2026-03-01 9:00:00", None, -1, -1, None, None, None, None, 1)
    for name, rows_of in (("before", [good, good, ("2026-03-02", *good[1:])]), ("after", [(*good[:4], "never", *good[5:])])):
        spark.createDataFrame(rows_of, USER_VISIT_ACTION).write.parquet(f"{work}/{name}/user_visit_action.parquet")
    assert rows(loads.daily_action_load(spark, f"{work}/before", out=f"{work}/typed")) == [
        ("2026-03-01", 2, 1, 0, 1), ("2026-03-02", 1, 0, 0, 1)]
    assert rows(loads.daily_action_load(spark, f"{work}/after", out=f"{work}/typed")) == [("2026-03-01", 1, 0, 1, 0)]
    left = loads.read_ingested_actions(spark, f"{work}/typed").collect()
    assert [str(r.date) for r in left] == ["2026-03-02"]
