"""Page-to-page conversion along a target page flow.

Each session's actions are ordered by time (then page id) and every page is
paired with the next one.  A step of the flow counts the pairs equal to it;
the first step's rate divides by the views of the flow's first page and every
later step by the previous step's count.  Steps are counted independently of
earlier steps, so this is not a strict funnel and a rate can exceed 1.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import fixed_point

RATE_COLUMNS = ["step", "from_page_id", "to_page_id", "transition_count", "rate"]


def check_flow(flow: Sequence[int]) -> list[int]:
    """The flow as a list of page ids; a flow of fewer than two pages is rejected."""
    pages = [int(p) for p in flow]
    if len(pages) < 2:
        raise ValueError(f"a target page flow needs at least two pages, got {pages}")
    return pages


def flow_pairs(flow: Sequence[int]) -> list[tuple[int, int, int]]:
    """(step, from_page_id, to_page_id) of each adjacent pair, step 1 first."""
    pages = check_flow(flow)
    return [(i + 1, a, b) for i, (a, b) in enumerate(zip(pages, pages[1:]))]


def _steps_array(pairs: Sequence[tuple], *tags: tuple[str, object]) -> Column:
    return F.array(*[
        F.struct(*[F.lit(v).alias(n) for n, v in tags],
                 F.lit(step).cast("int").alias("step"),
                 F.lit(a).cast("bigint").alias("from_page_id"),
                 F.lit(b).cast("bigint").alias("to_page_id"))
        for step, a, b in pairs])


def page_transitions(actions: DataFrame, *keys: str) -> DataFrame:
    """One row per consecutive pair of pages within a session, in time order.

    ``keys`` are extra partition columns (such as ``date``) that cut sessions
    further.  Sessions are ordered hour by hour, so one that goes on for days is
    spread over tasks.  One row per session and hour, taken from the ordered
    actions, tells the steps before the hour and the page that follows it."""
    part = [*keys, "session_id"]
    columns = [*part, "step", "from_page_id", "to_page_id"]
    # As one column, session and hour are never null, and the windows, the sums
    # and the join below all use the same distribution of rows.
    slot = F.struct(*part, F.date_trunc("hour", "action_time").alias("hour"))
    in_hour = Window.partitionBy("slot").orderBy("action_time", "page_id")
    ordered = actions.select(slot.alias("slot"), "action_time", "page_id").select(
        "slot", F.row_number().over(in_hour).alias("place"), F.col("page_id").alias("from_page_id"),
        F.lead("page_id").over(in_hour).alias("next_in_hour"))
    hours = ordered.groupBy("slot").agg(
        F.max("place").cast("bigint").alias("actions"),
        F.max(F.when(F.col("place") == 1, F.col("from_page_id"))).alias("first_page"))
    by_hour = Window.partitionBy(*[f"slot.{c}" for c in part]).orderBy("slot.hour")
    around = hours.select(
        "slot", "actions", (F.sum("actions").over(by_hour) - F.col("actions")).alias("earlier"),
        F.lead("first_page").over(by_hour).alias("next_hour_page"))
    next_page = F.when(F.col("place") == F.col("actions"), F.col("next_hour_page")).otherwise(F.col("next_in_hour"))
    return (ordered.join(around, "slot")
            .select(*[f"slot.{c}" for c in part], (F.col("earlier") + F.col("place")).cast("int").alias("step"),
                    "from_page_id", next_page.alias("to_page_id"))
            .where(F.col("to_page_id").isNotNull()).select(*columns))


def _pair_filter(pairs: Sequence[tuple]) -> Column:
    cond = None
    for a, b in sorted({(a, b) for _, a, b in pairs}):
        c = (F.col("from_page_id") == F.lit(a)) & (F.col("to_page_id") == F.lit(b))
        cond = c if cond is None else cond | c
    return cond


def _pair_counts(transitions: DataFrame, pairs: Sequence[tuple], *keys: str) -> DataFrame:
    # The flow's pairs are a literal filter (the flow is a parameter of a few
    # pages), evaluated in generated code before a map-side partial count.
    return (transitions.where(_pair_filter(pairs))
            .groupBy(*keys, "from_page_id", "to_page_id")
            .agg(F.count(F.lit(1)).alias("transition_count")))


def _with_zero_steps(frame: DataFrame, counted: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (frame.join(counted, [*keys, "from_page_id", "to_page_id"], "left")
            .select(*keys, "step", "from_page_id", "to_page_id",
                    F.coalesce("transition_count", F.lit(0)).cast("bigint").alias("transition_count")))


def page_transition_counts(transitions: DataFrame, flow: Sequence[int]) -> DataFrame:
    """Transitions equal to each step of the flow, in flow order; a step nobody
    took has count 0, and a pair the flow holds twice has its count twice."""
    pairs = flow_pairs(flow)
    frame = transitions.sparkSession.range(1).select(F.inline(_steps_array(pairs)))
    return _with_zero_steps(frame, _pair_counts(transitions, pairs), [])


def entry_page_views(actions: DataFrame, flow: Sequence[int]) -> DataFrame:
    """One row: the flow's first page and the number of actions on it."""
    first = check_flow(flow)[0]
    return actions.agg(F.count_if(F.col("page_id") == F.lit(first)).alias("view_count")) \
        .select(F.lit(first).cast("bigint").alias("page_id"), "view_count")


def _rates(counts: DataFrame, divisor_first: Column, keys: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("step")
    divisor = F.when(F.col("step") == 1, divisor_first).otherwise(
        F.lag("transition_count").over(w))
    return counts.select(
        *keys, "step", "from_page_id", "to_page_id", "transition_count",
        F.when(divisor == 0, F.lit(None).cast("double"))
         .otherwise(F.col("transition_count") / divisor).alias("rate"),
        divisor.alias("_divisor"),
    )


def page_conversion_rates(counts: DataFrame, views: DataFrame) -> DataFrame:
    """Each step's rate: step 1 over the entry views (a scalar subquery), later
    steps over the previous step's count; null on a zero divisor, unrounded."""
    return _rates(counts, views.select("view_count").scalar(), []).select(*RATE_COLUMNS)


def conversion_summary(counts: DataFrame, views: DataFrame) -> DataFrame:
    """One row: ``from_to=rate`` items in step order joined by ``|``, each rate
    rounded half up to six decimals in plain notation, or ``null``."""
    rated = _rates(counts, views.select("view_count").scalar(), [])
    item = F.concat(
        F.col("from_page_id").cast("string"), F.lit("_"), F.col("to_page_id").cast("string"),
        F.lit("="), F.coalesce(fixed_point(F.col("transition_count"), F.col("_divisor")),
                               F.lit("null")))
    return rated.agg(F.array_join(
        F.transform(F.array_sort(F.collect_list(F.struct("step", item.alias("item")))),
                    lambda x: x["item"]),
        "|").alias("convert_rate"))


def flow_conversion(actions: DataFrame, flow: Sequence[int]) -> DataFrame:
    """``page_conversion_rates`` of one flow over the given clean actions."""
    counts = page_transition_counts(page_transitions(actions), flow)
    return page_conversion_rates(counts, entry_page_views(actions, flow))


def page_conversion_by_day(actions: DataFrame, flow: Sequence[int]) -> DataFrame:
    """Conversion rates of the flow computed separately for each day partition
    (sessions cut at the day's edge).  Every day with an action gets every
    step; the per-day views also give the list of days."""
    pairs = flow_pairs(flow)
    first = pairs[0][1]
    views = actions.groupBy("date").agg(
        F.count_if(F.col("page_id") == F.lit(first)).alias("view_count"))
    frame = views.select("date", "view_count", F.inline(_steps_array(pairs)))
    counted = _pair_counts(page_transitions(actions, "date"), pairs, "date")
    counts = (frame.join(counted, ["date", "from_page_id", "to_page_id"], "left")
              .select("date", "view_count", "step", "from_page_id", "to_page_id",
                      F.coalesce("transition_count", F.lit(0)).cast("bigint").alias("transition_count")))
    return _rates(counts, F.col("view_count"), ["date"]).select("date", *RATE_COLUMNS)


def multi_flow_conversion(actions: DataFrame, flows: Mapping[str, Sequence[int]]) -> DataFrame:
    """Conversion rates of several named flows over the same actions.

    Transitions are computed once and counted once for the union of the
    flows' pairs; entry views of all first pages come from one aggregate."""
    tagged = [(name, step, a, b) for name, flow in flows.items()
              for step, a, b in flow_pairs(flow)]
    all_pairs = [(step, a, b) for _, step, a, b in tagged]
    counted = _pair_counts(page_transitions(actions), all_pairs)
    firsts = sorted({check_flow(f)[0] for f in flows.values()})
    views = actions.agg(*[F.count_if(F.col("page_id") == F.lit(p)).alias(f"v{p}") for p in firsts])
    spark = actions.sparkSession
    steps = F.array(*[
        F.struct(F.lit(n).alias("flow_name"), F.lit(s).cast("int").alias("step"),
                 F.lit(a).cast("bigint").alias("from_page_id"),
                 F.lit(b).cast("bigint").alias("to_page_id"),
                 F.lit(f"v{check_flow(flows[n])[0]}").alias("_first"))
        for n, s, a, b in tagged])
    frame = spark.range(1).select(F.inline(steps))
    view_of = None
    for p in firsts:
        c = F.col("_first") == F.lit(f"v{p}")
        v = views.select(f"v{p}").scalar()
        view_of = F.when(c, v) if view_of is None else view_of.when(c, v)
    counts = (frame.join(counted, ["from_page_id", "to_page_id"], "left")
              .select("flow_name", "step", "from_page_id", "to_page_id",
                      F.coalesce("transition_count", F.lit(0)).cast("bigint").alias("transition_count"),
                      view_of.alias("view_count")))
    return _rates(counts, F.col("view_count"), ["flow_name"]).select("flow_name", *RATE_COLUMNS)
