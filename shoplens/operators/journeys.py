"""What visitors do over several actions: funnels, paths, baskets and returns.

Each report first reduces the log with a map-side step, so that a busy session,
user or product sends few rows to any one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators.categories import category_events
from shoplens.operators.components import connected_components


def category_funnel(actions: DataFrame) -> DataFrame:
    """Per category the sessions that clicked it, then ordered it, then paid.

    A session's first click is matched with its first order at or after it, and
    that with any later payment; an equal second counts as after.  Before the
    matching, events are reduced to one row per session, category, kind and
    second."""
    events = category_events(actions, "session_id", "action_time").distinct()
    whole = Window.partitionBy("session_id", "category_id")
    time, kind = F.col("action_time"), F.col("kind")
    matched = (events.withColumn("clicked", F.min(F.when(kind == "click", time)).over(whole))
               .where(time >= F.col("clicked"))
               .withColumn("ordered", F.min(F.when(kind == "order", time)).over(whole)))
    sessions = matched.groupBy("session_id", "category_id").agg(
        F.max(F.col("ordered").isNotNull()).alias("ordered"),
        F.coalesce(F.max((kind == "pay") & (time >= F.col("ordered"))), F.lit(False)).alias("paid"))
    counts = sessions.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("click_sessions"), F.count_if("ordered").alias("order_sessions"),
        F.count_if("paid").alias("pay_sessions"))
    return counts.select(
        "*", (F.col("order_sessions") / F.col("click_sessions")).alias("order_rate"),
        F.when(F.col("order_sessions") > 0, F.col("pay_sessions") / F.col("order_sessions")).alias("pay_rate"))


def products_bought_together(actions: DataFrame) -> DataFrame:
    """Every pair of products in one payment, how often it occurs, and its lift
    over chance.

    Equal baskets are counted first.  Each basket then gives one row per
    product with the products after it, and these rows are dealt out anew, so
    the pairs of a very large basket are counted by many tasks."""
    baskets = (actions.select(F.array_sort(F.array_distinct("pay_product_ids")).alias("ids"))
               .where(F.size("ids") > 0).groupBy("ids").agg(F.count(F.lit(1)).alias("payments")))
    products = (baskets.select(F.explode("ids").alias("product"), "payments")
                .groupBy("product").agg(F.sum("payments").alias("times")))
    heads = baskets.where(F.size("ids") > 1).select(F.posexplode("ids").alias("place", "product_a"), "ids", "payments")
    rests = heads.select("product_a", "payments", F.slice("ids", F.col("place") + 2, F.size("ids")).alias("rest"))
    pairs = (rests.where(F.size("rest") > 0).repartition("product_a", "rest")
             .select("product_a", F.explode("rest").alias("product_b"), "payments")
             .groupBy("product_a", "product_b").agg(F.sum("payments").alias("pair_count")))
    total = baskets.agg(F.sum("payments").cast("double")).scalar()
    return (pairs.join(products.toDF("product_a", "a_count"), "product_a")
            .join(products.toDF("product_b", "b_count"), "product_b")
            .select("product_a", "product_b", "pair_count", "a_count", "b_count",
                    (F.col("pair_count") * total / (F.col("a_count").cast("double") * F.col("b_count"))).alias("lift")))


def session_page_paths(actions: DataFrame) -> DataFrame:
    """Every full page path, with the sessions that took it and that paid.

    Pages are put in order hour by hour, and a session's hours are then joined
    as text, so no task sorts the actions of a session that goes on for days."""
    hour = F.date_trunc("hour", "action_time").alias("hour")
    paid = F.coalesce(F.size("pay_category_ids") > 0, F.lit(False))
    hours = actions.groupBy("session_id", hour).agg(
        F.array_sort(F.collect_list(F.struct("action_time", "page_id"))).alias("steps"), F.max(paid).alias("paid"))
    hours = hours.select("session_id", "hour", "paid", F.array_join(F.col("steps.page_id").cast("array<string>"), ",")
                         .alias("pages"))
    sessions = hours.groupBy("session_id").agg(
        F.array_sort(F.collect_list(F.struct("hour", "pages"))).alias("hours"), F.max("paid").alias("paid"))
    return (sessions.groupBy(F.array_join("hours.pages", ",").alias("page_path"))
            .agg(F.count(F.lit(1)).alias("session_count"), F.count_if("paid").alias("paid_session_count"))
            .select("*", (F.col("paid_session_count") / F.col("session_count")).alias("paid_share")))


def user_retention(actions: DataFrame) -> DataFrame:
    """How many users first seen on a day are active on each later day.  The log
    is reduced to one row per user and day first."""
    days = actions.select("user_id", F.to_date("action_time").alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("user_id"))
    active = (days.select(first.alias("first_date"), "day")
              .groupBy("first_date", F.datediff("day", "first_date").alias("days_later"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    cohort = F.max(F.when(F.col("days_later") == 0, F.col("active_users"))).over(Window.partitionBy("first_date"))
    return active.select("first_date", "days_later", cohort.alias("cohort_users"), "active_users",
                         (F.col("active_users") / cohort).alias("retention"))


def unpaid_orders(actions: DataFrame) -> DataFrame:
    """Per user and product the orders that no later payment settles; a payment
    in the same second does."""
    def named(ids: str, kind: str) -> DataFrame:
        return actions.select("user_id", F.explode(F.array_distinct(ids)).alias("product_id"), "action_time",
                              F.lit(kind).alias("kind"))

    seconds = named("order_product_ids", "order").union(named("pay_product_ids", "pay")).groupBy(
        "user_id", "product_id", "action_time", "kind").agg(F.count(F.lit(1)).alias("times"))
    paid = F.max(F.when(F.col("kind") == "pay", F.col("action_time"))).over(Window.partitionBy("user_id", "product_id"))
    return (seconds.withColumn("paid", paid).where("kind = 'order' AND (paid IS NULL OR action_time > paid)")
            .groupBy("user_id", "product_id").agg(
                F.sum("times").alias("unpaid_orders"), F.min("action_time").alias("first_order_time"),
                F.max("action_time").alias("last_order_time")))


def search_outcomes(actions: DataFrame) -> DataFrame:
    """Per keyword its searches, and how many of them led to a product click or
    a payment before the session's next search.

    Searches in one second share what follows them.  A session is reduced to
    one row per second and keyword before its searches are put in order."""
    keyword = F.when(F.col("search_keyword") != "", F.col("search_keyword"))
    seconds = actions.groupBy("session_id", "action_time", keyword.alias("search_keyword")).agg(
        F.count(F.lit(1)).alias("times"), F.max(F.col("click_product_id").isNotNull()).alias("clicked"),
        F.coalesce(F.max(F.size("pay_product_ids") > 0), F.lit(False)).alias("paid"))
    # The default frame of an ordered window holds all rows of the same second.
    latest = F.max(F.when(F.col("search_keyword").isNotNull(), F.col("action_time"))).over(
        Window.partitionBy("session_id").orderBy("action_time"))
    covered = Window.partitionBy("session_id", "search_time")
    searches = (seconds.withColumn("search_time", latest)
                .withColumns({"clicked": F.max("clicked").over(covered), "paid": F.max("paid").over(covered)})
                .where("search_keyword IS NOT NULL"))
    counts = searches.groupBy("search_keyword").agg(
        F.sum("times").alias("search_count"),
        F.sum(F.when(F.col("clicked"), F.col("times")).otherwise(0)).alias("clicked_searches"),
        F.sum(F.when(F.col("paid"), F.col("times")).otherwise(0)).alias("paid_searches"))
    return counts.select("*", (F.col("clicked_searches") / F.col("search_count")).alias("click_share"),
                         (F.col("paid_searches") / F.col("search_count")).alias("pay_share"))


def ad_purchases(clicks: DataFrame, actions: DataFrame, days: int = 7) -> DataFrame:
    """Per ad its clicks, and the payments made within ``days`` of a click on it
    with no later ad click of the buyer in between.

    Clicks and payments of a user are put in order together, one row per
    second and ad, so neither table is joined with the other.  Of several ads
    clicked in the same second the smallest id gets the credit."""
    events = clicks.groupBy("user_id", F.col("event_time").alias("at"), "ad_id").agg(
        F.count(F.lit(1)).alias("clicks"), F.lit(0).cast("long").alias("payments"))
    events = events.union(
        actions.where(F.size("pay_product_ids") > 0).groupBy("user_id", "action_time").agg(
            F.count(F.lit(1)).alias("payments")).select(
                "user_id", "action_time", F.lit(None).cast("long"), F.lit(0).cast("long"), "payments"))
    click = F.when(F.col("ad_id").isNotNull(), F.struct("at", (-F.col("ad_id")).alias("minus_ad")))
    last = F.max(click).over(Window.partitionBy("user_id").orderBy("at"))
    in_time = F.col("last.at") >= F.col("at") - F.make_dt_interval(F.lit(days))
    credited = events.withColumn("last", last).select(
        F.coalesce("ad_id", F.when(in_time, -F.col("last.minus_ad"))).alias("ad_id"), "user_id", "clicks", "payments")
    buyers = credited.where("ad_id IS NOT NULL").groupBy("ad_id", "user_id").agg(
        F.sum("clicks").alias("clicks"), F.sum("payments").alias("payments"))
    return buyers.groupBy("ad_id").agg(
        F.sum("clicks").alias("click_count"), F.sum("payments").alias("payment_count"),
        F.count_if(F.col("payments") > 0).alias("buyer_count")).select(
            "*", (F.col("payment_count") / F.col("click_count")).alias("payments_per_click"))


def linked_accounts(spark: SparkSession, actions: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Users who share sessions, directly or through others, by group, with the
    group's size and how many of its users are on the blacklist.

    Each user of a session is linked to its smallest user id only, so a session
    shared by very many users gives one link for each of them."""
    users = actions.where("session_id IS NOT NULL AND user_id IS NOT NULL").select("session_id", "user_id").distinct()
    first = users.groupBy("session_id").agg(F.min("user_id").alias("first_user"))
    links = users.join(first, "session_id").where("user_id != first_user").select(
        F.col("user_id").alias("a"), F.col("first_user").alias("b"))
    members = connected_components(spark, links).toDF("user_id", "group_id")
    banned = blacklist.select("user_id").distinct().withColumn("banned", F.lit(True))
    members = members.join(banned, "user_id", "left")
    groups = members.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("account_count"), F.count("banned").alias("banned_count"))
    return members.join(groups, "group_id").select("user_id", "group_id", "account_count", "banned_count")
