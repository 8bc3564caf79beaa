"""Edge cases of buckets, rounding, filters, flows, labels and log parsing,
on rows built here (all values are made up for the test)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.functions.columns import fixed_point, half_up_ratio
from shoplens.functions.labels import area_level, product_status
from shoplens.operators import pages as P
from shoplens.operators import sampling as M
from shoplens.operators import sessions as S
from shoplens.params import ALL_DATES, SessionFilter
from shoplens.schemas import AD_CLICK_LOG, USER_VISIT_ACTION
from shoplens.sources.actions import action_rejects, clean_actions
from shoplens.sources.ad_log import ad_log_rejects, parse_ad_log

SESSION_SCHEMA = ("session_id string, user_id bigint, visit_length bigint, step_length bigint, "
                  "search_keywords array<string>, click_category_ids array<bigint>, age int, "
                  "professional string, city string, sex string, start_time timestamp")


def sessions_of(spark, rows):
    return spark.createDataFrame(rows, SESSION_SCHEMA)


def test_visit_bucket_edges(spark):
    seconds = [0, 1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61, 180, 181, 600, 601, 1800, 1801]
    df = sessions_of(spark, [(f"s{i}", 1, v, 1, [], [], 30, None, None, None, None)
                             for i, v in enumerate(seconds)])
    got = {r.bucket: r.session_count for r in S.visit_length_histogram(df).collect()}
    assert got == {"1s_3s": 2, "4s_6s": 2, "7s_9s": 2, "10s_30s": 2, "30s_60s": 2, "1m_3m": 2,
                   "3m_10m": 2, "10m_30m": 2, "30m": 1}


def test_step_bucket_edges(spark):
    steps = [1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61]
    df = sessions_of(spark, [(f"s{i}", 1, 0, v, [], [], 30, None, None, None, None)
                             for i, v in enumerate(steps)])
    got = {r.bucket: r.session_count for r in S.step_length_histogram(df).collect()}
    assert got == {"1_3": 2, "4_6": 2, "7_9": 2, "10_30": 2, "30_60": 2, "60": 1}
    assert sum(got.values()) == len(steps)


def test_half_up_rounding(spark):
    df = spark.createDataFrame([(29, 200), (1, 8), (1, 3), (0, 0), (2, 3)], "n bigint, t bigint")
    got = [r[0] for r in df.select(half_up_ratio(F.col("n"), F.col("t"))).collect()]
    assert got == [0.15, 0.13, 0.33, 0.0, 0.67]


def test_fixed_point_text(spark):
    df = spark.createDataFrame([(1, 4), (1, 3), (2, 3), (5, 2), (1, 4000000), (0, 5), (3, 0)],
                               "n bigint, d bigint")
    got = [r[0] for r in df.select(fixed_point(F.col("n"), F.col("d"))).collect()]
    assert got == ["0.250000", "0.333333", "0.666667", "2.500000", "0.000000", "0.000000", None]


def test_empty_ratios(spark):
    r = S.session_ratios(sessions_of(spark, [])).first()
    assert r.session_count == 0 and all(r[c] == 0.0 for c in S.RATIO_COLUMNS)


def test_filters(spark):
    composed = "caf\u00e9"
    decomposed = "cafe\u0301"
    df = sessions_of(spark, [
        ("a", 1, 0, 1, ["tea"], [1], 25, "engineer", "x", "female", None),
        ("b", 1, 0, 1, ["tea set", "Tea", "tea "], [11, 144], 60, "Engineer", "x", "Female", None),
        ("c", 1, 0, 1, [composed], [44], None, None, None, None, None),
        ("d", 1, 0, 1, [decomposed], [49], 30, "engineer ", "y", "FEMALE", None),
    ])

    def ids(f):
        return sorted(r.session_id for r in S.filter_sessions(df, f).collect())

    assert ids(SessionFilter(start_age=20)) == ["a", "b", "c", "d"]
    assert ids(SessionFilter(start_age=20, end_age=50)) == ["a", "d"]
    # "d" searched cafe with a decomposed accent, which does not match.
    assert ids(SessionFilter(keywords=("tea", composed))) == ["a", "c"]
    assert ids(SessionFilter(category_ids=(1, 11, 44, 49))) == ["a", "b", "c", "d"]
    assert ids(SessionFilter(category_ids=(1,))) == ["a"]
    assert ids(SessionFilter(professionals=("engineer",), sex="female")) == ["a"]


def test_quota_rules(spark):
    # Day 1: hour 0 holds 1 session, hour 1 holds 3; day 2: one session.
    starts = ["2026-03-01 00:10:00", "2026-03-01 01:00:00", "2026-03-01 01:10:00",
              "2026-03-01 01:59:59", "2026-03-02 23:59:59"]
    df = sessions_of(spark, [(f"s{i}", 1, 0, 1, [], [], 30, None, None, None, dt.datetime.fromisoformat(ts))
                             for i, ts in enumerate(starts)])
    q = {(str(r.date), r.hour): r.quota for r in M.sample_quotas(M.sessions_per_hour(df), 10).collect()}
    # per_day = 10 div 2 = 5; hour 0: least(1, 1*5 div 4) = 1; hour 1: least(3, 15 div 4) = 3.
    assert q == {("2026-03-01", 0): 1, ("2026-03-01", 1): 3, ("2026-03-02", 23): 1}
    q1 = {r.quota for r in M.sample_quotas(M.sessions_per_hour(df), 1).collect()}
    assert q1 == {0}
    drawn = M.session_sample(df, 10, seed=1).collect()
    assert len(drawn) == 5 and len({r.session_id for r in drawn}) == 5


def test_flows(spark):
    rows = [("s", 1, 1), ("s", 2, 9), ("s", 3, 2), ("t", 1, 2), ("t", 2, 2), ("t", 3, 3),
            ("u", 1, 2), ("u", 2, 3)]
    raw = [("2026-03-01", 1, sid, page, f"2026-03-01 10:00:0{i}", None, -1, -1, None, None, None,
            None, 1) for sid, i, page in rows]
    actions = clean_actions(spark.createDataFrame(raw, USER_VISIT_ACTION), ALL_DATES)
    t = P.page_transitions(actions)
    counts = {(r.step, r.from_page_id, r.to_page_id): r.transition_count
              for r in P.page_transition_counts(t, [1, 2, 2, 3, 7]).collect()}
    assert counts == {(1, 1, 2): 0, (2, 2, 2): 1, (3, 2, 3): 2, (4, 3, 7): 0}
    rates = P.flow_conversion(actions, [2, 3, 7]).orderBy("step").collect()
    assert [(r.transition_count, r.rate) for r in rates] == [(2, 0.5), (0, 0.0)]
    rates = P.flow_conversion(actions, [2, 2, 3]).orderBy("step").collect()
    assert rates[1].rate == 2.0
    rates = P.flow_conversion(actions, [4, 5, 6]).orderBy("step").collect()
    assert [r.rate for r in rates] == [None, None]
    with pytest.raises(ValueError):
        P.check_flow([1])


def test_pages_of_a_long_session(spark):
    # Two sessions of several hours, one without an id, with an hour left out,
    # equal times and a missing page.
    steps = [("09:00:00", 4), ("09:59:59", 1), ("10:00:00", 3), ("10:00:00", 2), ("12:20:00", 7),
             ("12:30:00", None), ("12:40:00", 5), ("13:00:00", 5)]
    raw = [("2026-03-01", 1, sid, page, f"2026-03-01 {time}", None, -1, -1, None, None, None, None, 1)
           for sid in ("s", None) for time, page in steps]
    actions = clean_actions(spark.createDataFrame(raw, USER_VISIT_ACTION), ALL_DATES)
    expected = [(1, 4, 1), (2, 1, 2), (3, 2, 3), (4, 3, 7), (6, None, 5), (7, 5, 5)]
    rows = P.page_transitions(actions).collect()
    for sid in ("s", None):
        assert sorted((r.step, r.from_page_id, r.to_page_id) for r in rows if r.session_id == sid) == expected


def test_labels(spark):
    df = spark.createDataFrame(
        [('{"product_status": 0}',), ('{"product_status":"0"}',), ('{"product_status": 1}',),
         ('{"product_status": 0',), ("status=0",), ("{}",), (None,), ('{"product_status": 0, "x": [1]}',)],
        "e string")
    assert [r[0] for r in df.select(product_status(F.col("e"))).collect()] == [
        "Self", "Self", "Third Party", "Third Party", "Third Party", "Third Party", "Third Party", "Self"]
    areas = spark.createDataFrame([("华北",), ("华中",), ("西南",), ("东北",), (None,), ("华北 ",)], "a string")
    assert [r[0] for r in areas.select(area_level(F.col("a"))).collect()] == [
        "A Level", "B Level", "C Level", "D Level", "D Level", "D Level"]


def test_action_time_validity(spark):
    times = ["2026-03-05 7:01:02", "2026-03-05 07:01:02", "2026-02-30 10:00:00", "2026-03-05 25:01:00",
             "2026-03-05 7:1:02", "", "null", "2026-03-05T10:11:12Z", "2026-03-05 07:01:02\r"]
    raw = [("2026-03-05", 1, f"s{i}", 1, t, None, 5, 6, "1, 2,,x9,3,", None, None, None, 1)
           for i, t in enumerate(times)]
    df = spark.createDataFrame(raw, USER_VISIT_ACTION)
    ok = {r.session_id for r in clean_actions(df, ALL_DATES).collect()}
    assert ok == {"s0", "s1"}
    assert {r.session_id for r in action_rejects(df).collect()} == {f"s{i}" for i in range(2, 9)}
    lists = clean_actions(df, ALL_DATES).select("order_category_ids").distinct().collect()
    assert [r[0] for r in lists] == [[1, 2, 3]]


def test_ad_log_lines(spark):
    t0 = dt.datetime(2026, 3, 1, 0, 0, 7)
    lines = ["1772323214724 Brisk Brisk-east 1000039 18", "1772323214724 Brisk Brisk-east 1000039 18\r",
             "1772323214724  Brisk Brisk-east 1 2", "1772323214724\tBrisk\tBrisk-east\t1\t2",
             "1772323214724 Brisk Brisk-east u1 2", "1772323214724 Brisk Brisk-east 1",
             "1772323214724.0 Brisk Brisk-east 1 2", "", "1772323214724 Brisk Brisk-east 1 2 extra",
             "99999999999999999999 Brisk Brisk-east 1 2"]
    log = spark.createDataFrame([(i, 0, t0, v) for i, v in enumerate(lines)] + [(0, 0, t0, lines[0])],
                                AD_CLICK_LOG)
    good = parse_ad_log(log).collect()
    assert [(r.log_offset, r.user_id, r.ad_id, r.batch_id) for r in good] == [
        (0, 1000039, 18, (1772323200 + 7) // 5)]
    assert good[0].event_time == dt.datetime(2026, 3, 1, 0, 0, 14, 724000)
    assert sorted(r.log_offset for r in ad_log_rejects(log).collect()) == list(range(1, 10))
