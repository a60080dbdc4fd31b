"""How many days an order will take, learned from past deliveries.

The model is a small table of effects: the median delivery time, then for each fact
known at purchase how far orders with the same value are from what was forecast so
far.  Medians ignore the few orders that take months.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercantil.functions.timefn import seconds_between
from mercantil.operators import silver as S

#: Facts known at purchase, the strongest first.
FACTS = ("customer_state", "seller_state")
#: A value needs so many past deliveries to have an effect of its own.
MIN_DELIVERIES = 50
MODEL_SCHEMA = "fact string, value string, days double"


def order_facts(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """(order_id, purchase, delivery, actual_days, customer_state, seller_state) per order with a valid purchase time.

    Of several copies the earliest times count, of several sellers the one with the lowest id.
    """
    per_order = S.parse_order_timestamps(orders).groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"), F.min("order_purchase_timestamp").alias("purchase"),
        F.min("order_delivered_customer_date").alias("delivery")).where("purchase IS NOT NULL")
    sold = items.groupBy("order_id").agg(F.min("seller_id").alias("seller_id"))
    return (
        per_order.join(customers.select("customer_id", "customer_state"), "customer_id", "left")
        .join(sold, "order_id", "left").join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
        .select("order_id", "purchase", "delivery", (seconds_between("purchase", "delivery") / 86400).alias("actual_days"), *FACTS)
    )


def _median(column: str) -> Column:
    return F.percentile_approx(column, 0.5, 10_000)


def learn_delivery_days(facts: DataFrame, before: dt.date) -> DataFrame:
    """The model (fact, value, days) from orders bought and delivered before a day; the first row has no fact.

    Its size is bounded by the number of states, so it is held by the driver.
    """
    start = F.lit(before).cast("timestamp_ntz")
    left = facts.where((F.col("purchase") < start) & (F.col("delivery") < start)).withColumn("left", F.col("actual_days"))
    middle = left.agg(_median("left")).first()[0]
    effects = [(None, None, middle)]
    left = left.withColumn("left", F.col("left") - F.lit(middle))
    for fact in FACTS:
        found = left.groupBy(fact).agg(F.count("*").alias("n"), _median("left").alias("days")).where(
            (F.col("n") >= MIN_DELIVERIES) & F.col(fact).isNotNull()).collect()
        effects += [(fact, r[fact], r.days) for r in found]
        left = left.withColumn("left", F.col("left") - _effect(fact, {r[fact]: r.days for r in found}))
    return facts.sparkSession.createDataFrame(effects, MODEL_SCHEMA)


def _effect(fact: str, days: dict[str, float]) -> Column:
    known = F.create_map(*[F.lit(x) for pair in days.items() for x in pair]) if days else F.lit(None).cast("map<string,double>")
    return F.coalesce(F.try_element_at(known, F.col(fact)), F.lit(0.0))


def forecast_delivery_days(facts: DataFrame, model: DataFrame) -> DataFrame:
    """``facts`` with ``predicted_days``, never null nor negative; 0 if the model saw no delivery."""
    effects: dict[str | None, dict] = {}
    for r in model.collect():
        effects.setdefault(r.fact, {})[r.value] = r.days
    days = reduce(Column.__add__, [_effect(f, effects.get(f, {})) for f in FACTS], F.lit(effects[None][None]).cast("double"))
    return facts.withColumn("predicted_days", F.greatest(F.coalesce(days, F.lit(0.0)), F.lit(0.0)))
