"""Orders that sellers have yet to hand over, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercantil.functions.parse import parse_timestamp
from mercantil.operators import silver as S
from mercantil.operators.bronze import valid_date


def seller_dispatch_backlog(items: DataFrame, orders: DataFrame) -> DataFrame:
    """(seller_id, fecha, n_waiting, n_overdue) for every day on which an order of the seller waited.

    An order waits from its approval until it is handed over or delivered, else until
    the last purchase day; it is overdue from the seller's earliest shipping deadline on.
    Orders with a canceled or unavailable copy are left out, as nothing dates their end.

    Only the days on which a count changes are summed up; the days between repeat it.
    """
    typed = S.parse_order_timestamps(orders)
    bounds = typed.agg(F.struct(
        F.to_date(F.min("order_purchase_timestamp")).alias("first"),
        F.date_add(F.to_date(F.max("order_purchase_timestamp")), 1).alias("end"))).scalar()
    first, end = bounds.getField("first"), bounds.getField("end")
    open_days = (
        typed.groupBy("order_id").agg(
            F.to_date(F.min("order_approved_at")).alias("approved"),
            F.to_date(F.least(F.min("order_delivered_carrier_date"), F.min("order_delivered_customer_date"))).alias("gone"),
            F.coalesce(F.max(F.col("order_status").isin("canceled", "unavailable")), F.lit(False)).alias("dropped"))
        .where("NOT dropped")
        .select("order_id", F.greatest("approved", first).alias("start"), F.least(F.coalesce("gone", end), end).alias("stop"),
                F.col("approved").isNotNull().alias("was_approved"))
        .where("was_approved AND start < stop")
    )
    pairs = items.groupBy("seller_id", "order_id").agg(F.min(valid_date("shipping_limit_date")).alias("limit"))
    waits = pairs.join(open_days, "order_id").withColumn("late", F.when(
        F.col("limit").isNotNull() & (F.greatest("start", "limit") < F.col("stop")), F.greatest("start", "limit")))
    steps = F.array_compact(F.array(
        F.struct(F.col("start").alias("fecha"), F.lit(1).alias("waiting"), F.lit(0).alias("overdue")),
        F.when(F.col("late").isNotNull(), F.struct(F.col("late").alias("fecha"), F.lit(0).alias("waiting"), F.lit(1).alias("overdue"))),
        F.struct(F.col("stop").alias("fecha"), F.lit(-1).alias("waiting"),
                 F.when(F.col("late").isNotNull(), -1).otherwise(0).alias("overdue")),
    ))
    in_time = Window.partitionBy("seller_id").orderBy("fecha")
    changes = (
        waits.select("seller_id", F.inline(steps))
        .groupBy("seller_id", "fecha").agg(F.sum("waiting").alias("waiting"), F.sum("overdue").alias("overdue"))
        .select("seller_id", "fecha", F.sum("waiting").over(in_time).alias("n_waiting"),
                F.sum("overdue").over(in_time).alias("n_overdue"), F.lead("fecha").over(in_time).alias("next"))
    )
    return changes.where("n_waiting > 0").select(
        "seller_id", F.explode(F.sequence("fecha", F.date_sub("next", 1))).alias("fecha"), "n_waiting", "n_overdue")


# ---------------------------------------------------------------- reference SQL
# The same result in DuckDB, counting the orders of each day one by one.

def _valid(column: str) -> str:
    return (f"CASE WHEN regexp_full_match({column}, '\\d{{4}}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d') "
            f"THEN try_strptime({column}, '%Y-%m-%d %H:%M:%S') END")


SELLER_DISPATCH_BACKLOG_SQL = f"""
WITH o AS (
  SELECT order_id, CAST(min({_valid('order_approved_at')}) AS DATE) AS approved,
         CAST(least(min({_valid('order_delivered_carrier_date')}), min({_valid('order_delivered_customer_date')})) AS DATE) AS gone
  FROM src_orders GROUP BY order_id HAVING coalesce(bool_or(order_status IN ('canceled', 'unavailable')), false) = false),
days AS (
  SELECT CAST(unnest(generate_series(CAST(min(p) AS DATE), CAST(max(p) AS DATE), INTERVAL 1 DAY)) AS DATE) AS fecha
  FROM (SELECT {_valid('order_purchase_timestamp')} AS p FROM src_orders)),
pairs AS (
  SELECT seller_id, order_id, CAST(min({_valid('shipping_limit_date')}) AS DATE) AS due FROM src_order_items GROUP BY ALL)
SELECT seller_id, fecha, count(*) AS n_waiting, count(*) FILTER (due <= fecha) AS n_overdue
FROM pairs JOIN o USING (order_id) JOIN days ON approved <= fecha AND (gone IS NULL OR gone > fecha)
GROUP BY seller_id, fecha
"""
