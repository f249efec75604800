"""How likely an order is to ship late, from the record of past orders.

The model is a table of late shares: for each delivery term (days from order to required
date), for each store within a term, and for each staff member within a store.  A group's
share is drawn towards that of the group around it, the more so the fewer orders it has and
the less such groups differ beyond chance, so small groups say little and large ones speak
for themselves.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_literal
from starmart.functions.workdirs import cut_lineage
from starmart.operators.facts import distinct_headers

LEVELS = [["term"], ["term", "store_id"], ["term", "store_id", "staff_id"]]
GROUP_COLUMNS = LEVELS[-1]
LONGEST_TERM = 30
# Without any past order, late and punctual are equally likely.
NO_RECORD = 0.5


def _shipped_late():
    return F.col("shipped_date") > F.col("required_date")


def _term():
    """Days allowed for shipment; terms beyond the longest count as that one."""
    days = F.datediff("required_date", "order_date")
    return F.least(F.greatest(days, F.lit(0)), F.lit(LONGEST_TERM)).alias("term")


def _drawn_to_prior(groups: DataFrame) -> DataFrame:
    """``share`` of each group from its ``orders``, ``late`` and the ``prior`` around it."""
    n, late, prior = F.col("orders"), F.col("late"), F.col("prior")
    by_chance = prior * (1 - prior)
    beyond_chance = F.sum(F.pow(late - n * prior, 2) - n * by_chance) / F.nullif(F.sum(n * (n - 1)), F.lit(0))
    spread = max(groups.agg(beyond_chance).first()[0] or 0.0, 0.0)
    # A share varies by chance with by_chance / n, and from group to group with the spread.
    trust = F.coalesce(spread / F.nullif(spread + by_chance / n, F.lit(0.0)), F.lit(0.0))
    return groups.withColumn("share", prior + trust * (late / n - prior))


def learn_late_shares(orders: DataFrame, before: str | _dt.date) -> DataFrame:
    """The late shares of orders placed and shipped before ``before``.

    One row per group with ``term``, ``store_id``, ``staff_id`` and ``share``; a null column
    stands for all its values, so the row with three nulls is the share of all orders.
    Repeated headers count once.  Orders without a store or staff member count in the groups
    around them only.
    """
    day = date_literal(before)
    past = distinct_headers(orders.where((F.col("order_date") < day) & (F.col("shipped_date") < day)))
    counts = cut_lineage(
        past.groupBy(_term(), "store_id", "staff_id").agg(
            F.count("*").alias("orders"), F.count_if(_shipped_late()).alias("late")
        )
    )
    total = counts.agg(F.sum("late") / F.sum("orders")).first()[0]
    overall = NO_RECORD if total is None else total
    shares = counts.sparkSession.range(1).select(
        *[F.lit(None).cast(counts.schema[name].dataType).alias(name) for name in GROUP_COLUMNS],
        F.lit(overall).alias("share"),
    )
    around = None
    for level in LEVELS:
        groups = counts.dropna(subset=level).groupBy(*level).agg(
            F.sum("orders").alias("orders"), F.sum("late").alias("late")
        )
        if around is None:
            groups = groups.withColumn("prior", F.lit(overall))
        else:
            groups = groups.join(around.withColumnRenamed("share", "prior"), level[:-1])
        around = cut_lineage(_drawn_to_prior(groups).select(*level, "share"))
        shares = shares.unionByName(around, allowMissingColumns=True)
    return shares


def late_risk(orders: DataFrame, shares: DataFrame) -> DataFrame:
    """``order_id``, ``late_risk`` and ``shipped_late`` of every order; repeats count once.

    The risk is the share of the smallest group on record that the order belongs to.  It uses
    the order's dates, store and staff member, never its status or ship date.
    ``shipped_late`` is null until the order ships.
    """
    scored = distinct_headers(orders).select(
        "order_id", _term(), "store_id", "staff_id", _shipped_late().alias("shipped_late")
    )
    found = []
    for depth, level in enumerate(LEVELS, start=1):
        rest = GROUP_COLUMNS[depth:]
        groups = shares.dropna(subset=level)
        for name in rest:
            groups = groups.where(F.col(name).isNull())
        found.insert(0, f"share_{depth}")
        scored = scored.join(groups.select(*level, F.col("share").alias(found[0])), level, "left")
    overall = shares.where(" and ".join(f"{name} is null" for name in GROUP_COLUMNS)).first()["share"]
    return scored.select("order_id", F.coalesce(*found, F.lit(overall)).alias("late_risk"), "shipped_late")
