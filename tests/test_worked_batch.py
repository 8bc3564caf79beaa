"""A small worked example of the batch reports, on rows built here.

The sessions, users, products and cities below are made up for the test."""

import datetime as dt

import pytest

from shoplens.operators import areas as A
from shoplens.operators import categories as C
from shoplens.operators import pages as P
from shoplens.operators import sampling as M
from shoplens.operators import sessions as S
from shoplens.params import DateRange, SessionFilter
from shoplens.schemas import CITY_INFO, PRODUCT_INFO, USER_INFO, USER_VISIT_ACTION
from shoplens.sources.actions import clean_actions

JUNE = DateRange("2018-06-01", "2018-06-30")
AGES = SessionFilter(start_age=20, end_age=50)

# session_id, user_id, action_time, page_id, keyword, click category, click product,
# order categories, pay categories, city_id
ROWS = [
    ("s1", 1, "2018-06-23 10:00:00", 1, "cake", -1, -1, None, None, 1),
    ("s1", 1, "2018-06-23 10:00:01", 2, None, 1, 10, None, None, 1),
    ("s1", 1, "2018-06-23 10:00:02", 3, None, 11, 10, None, None, 2),
    ("s1", 1, "2018-06-23 10:00:03", 1, None, 1, 11, None, None, 1),
    ("s2", 2, "2018-06-23 10:30:00", 1, None, 11, 10, None, None, 2),
    ("s2", 2, "2018-06-23 10:30:10", 2, None, -1, -1, "11,5", None, 2),
    ("s2", 2, "2018-06-23 10:30:31", 4, None, -1, -1, None, "11", 2),
    ("s3", 1, "2018-06-23 11:00:00", 2, "tea", -1, -1, None, None, 9),
    ("s4", 3, "2018-06-23 11:10:00", 1, None, 7, 12, None, None, 9),
    ("s5", 9, "2018-06-23 12:00:00", 1, None, 7, 99, None, None, 3),
    ("s6", 1, "2018-07-01 09:00:00", 1, None, 1, 10, None, None, 1),
]

# Made-up cities; only the area names matter to the levels.
CITIES = [(1, "Eastport", "华东"), (2, "Eastmoor", "华东"), (3, "Southbay", "华南"), (9, "Farnorth", "东北")]


@pytest.fixture(scope="module")
def actions(spark):
    raw = [(t[2][:10], t[1], t[0], t[3], t[2], t[4], t[5], t[6], t[7], None, t[8], None, t[9])
           for t in ROWS]
    return clean_actions(spark.createDataFrame(raw, USER_VISIT_ACTION), JUNE)


@pytest.fixture(scope="module")
def users(spark):
    return spark.createDataFrame([(1, "u1", "n1", 25, "p", "c", "male"),
                                  (2, "u2", "n2", 50, "p", "c", "female"),
                                  (3, "u3", "n3", 51, "p", "c", "male")], USER_INFO)


@pytest.fixture(scope="module")
def sessions(actions, users):
    return S.sessions_with_users(S.session_summary(actions), users)


def test_filter_sessions(sessions):
    got = {r.session_id: (r.visit_length, r.step_length) for r in S.filter_sessions(sessions, AGES).collect()}
    assert got == {"s1": (3, 4), "s2": (31, 3), "s3": (0, 1)}


def test_session_ratios(sessions):
    r = S.session_ratios(S.filter_sessions(sessions, AGES)).first().asDict()
    assert r["session_count"] == 3
    assert r["visit_length_1s_3s_ratio"] == 0.33 and r["visit_length_30s_60s_ratio"] == 0.33
    assert r["step_length_1_3_ratio"] == 0.67 and r["step_length_4_6_ratio"] == 0.33
    others = [k for k in S.RATIO_COLUMNS if k not in (
        "visit_length_1s_3s_ratio", "visit_length_30s_60s_ratio", "step_length_1_3_ratio",
        "step_length_4_6_ratio")]
    assert all(r[k] == 0.0 for k in others)


def test_top_categories_and_sessions(actions, users):
    fa = S.filter_sessions(S.sessions_with_users(C.session_activity(actions), users), AGES)
    top = C.top_categories(C.category_counts(fa), 10)
    assert [(r.category_id, r.click_count, r.order_count, r.pay_count) for r in top.orderBy("rank").collect()] == [
        (11, 2, 1, 1), (1, 2, 0, 0), (5, 0, 1, 0)]
    tops = C.top_sessions_per_category(C.session_category_clicks(fa, top), 10)
    got = sorted((r.category_id, r.session_id, r.click_count) for r in tops.collect())
    assert got == [(1, "s1", 2), (11, "s1", 1), (11, "s2", 1)]


def test_page_conversion(actions):
    rates = P.flow_conversion(actions, [1, 2, 3]).orderBy("step").collect()
    assert [(r.transition_count, r.rate) for r in rates] == [(2, 0.4), (1, 0.5)]
    views = P.entry_page_views(actions, [1, 2, 3]).first()
    assert views.view_count == 5
    counts = P.page_transition_counts(P.page_transitions(actions), [1, 2, 3])
    summary = P.conversion_summary(counts, P.entry_page_views(actions, [1, 2, 3])).first()
    assert summary.convert_rate == "1_2=0.400000|2_3=0.500000"


def test_area_top_products(spark, actions):
    cities = spark.createDataFrame(CITIES, CITY_INFO)
    products = spark.createDataFrame([(10, "p10", '{"product_status": 0}'),
                                      (11, "p11", '{"product_status": 1}'),
                                      (12, "p12", '{"product_status": 1}')], PRODUCT_INFO)
    rows = A.area_top_products_from_actions(actions, cities, products, 3).collect()
    got = sorted((r.area, r.area_level, r.rank, r.product_id, r.click_count, r.city_infos, r.product_status)
                 for r in rows)
    assert got == sorted([
        ("华东", "A Level", 1, 10, 3, "1:Eastport,2:Eastmoor", "Self"),
        ("华东", "A Level", 2, 11, 1, "1:Eastport", "Third Party"),
        ("东北", "D Level", 1, 12, 1, "9:Farnorth", "Third Party"),
    ])


def test_sample_one_per_stratum(sessions):
    # Hours 10 and 11 hold two sessions each; N = 2 over one day gives a
    # quota of 1 per hour.
    quotas = {(r.hour, r.quota) for r in M.sample_quotas(M.sessions_per_hour(sessions), 2).collect()}
    assert quotas == {(10, 1), (11, 1)}
    drawn = M.session_sample(sessions, 2, seed=7).collect()
    hours = sorted(r.start_time.hour for r in drawn)
    assert hours == [10, 11]
    again = M.session_sample(sessions, 2, seed=7).collect()
    assert sorted(r.session_id for r in drawn) == sorted(r.session_id for r in again)


def test_session_summary_lists(actions):
    rows = {r.session_id: r for r in S.session_summary(actions).collect()}
    assert rows["s1"].search_keywords == ["cake"]
    assert rows["s1"].click_category_ids == [1, 11]
    assert rows["s2"].search_keywords == []
    assert rows["s1"].start_time == dt.datetime(2018, 6, 23, 10, 0, 0)
