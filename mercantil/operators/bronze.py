"""Bronze layer: route raw rows to their arrival days and fingerprint batches.

An order row arrives on every distinct calendar date on which one of its
four milestones happened (the estimated delivery date is a promise, not an
event); a review on the date it was created; a line or payment on the
earliest purchase date of its order.  A row with no valid date arrives on
the null day.  Routing copies every source value as text, unchanged, and
never merges repeats: the raw layer keeps the feed as delivered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercantil.contracts import MILESTONES
from mercantil.functions.fingerprint import fingerprint_aggs, fingerprint_hex
from mercantil.functions.parse import parse_timestamp

DAY = "dia_simulado"

# Bronze table fed by each source table.
BRONZE_NAME = {
    "src_orders": "bronze_orders",
    "src_order_items": "bronze_order_items",
    "src_order_payments": "bronze_order_payments",
    "src_order_reviews": "bronze_order_reviews",
    "src_customers": "bronze_customers",
    "src_products": "bronze_products",
    "src_sellers": "bronze_sellers",
    "src_geolocation": "bronze_geolocation",
    "src_category_translation": "bronze_category_translation",
}
SOURCE_OF = {b: s for s, b in BRONZE_NAME.items()}

# Lineage columns every stored raw row carries beside its source values.
LINEAGE_COLUMNS = ["dia_simulado", "ingested_at", "source_file", "batch_hash"]


def valid_date(c: str | Column) -> Column:
    """Calendar date of a strictly valid ``yyyy-MM-dd HH:mm:ss`` text, else null."""
    return F.to_date(parse_timestamp(c))


def data_columns(df: DataFrame) -> list[str]:
    """The columns that came from the feed: all but the lineage."""
    return [c for c in df.columns if c not in LINEAGE_COLUMNS]


def bronze_orders(orders: DataFrame) -> DataFrame:
    """Each raw order row once per distinct date of its valid milestones.

    ``explode_outer`` of the (possibly empty) array of distinct dates gives
    one row per date and one null-day row when there is none; the rows
    stay in their input partitions, so this is a narrow, shuffle-free step.
    """
    dates = F.array_distinct(
        F.filter(F.array(*[valid_date(ts) for _, ts in MILESTONES]), lambda d: d.isNotNull())
    )
    return orders.select("*", F.explode_outer(dates).alias(DAY))


def bronze_order_reviews(reviews: DataFrame) -> DataFrame:
    """Each raw review row, repeats kept, on the date of its creation."""
    return reviews.select("*", valid_date("review_creation_date").alias(DAY))


def order_purchase_day(orders: DataFrame) -> DataFrame:
    """(order_id, dia_simulado): the earliest valid purchase date per order id.

    One aggregation on order_id; ids compare as exact text.  An order whose
    copies all lack a valid purchase time keeps a null day.
    """
    return orders.groupBy("order_id").agg(
        F.min(valid_date("order_purchase_timestamp")).alias(DAY)
    )


def _route_by_order(child: DataFrame, orders: DataFrame) -> DataFrame:
    # Left join against one row per order id: exactly one output row per child row.
    routed = child.join(order_purchase_day(orders), "order_id", "left")
    return routed.select(*[F.col(f"`{c}`") for c in child.columns], DAY)


def bronze_order_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each raw order line, once, on the purchase date of its order."""
    return _route_by_order(items, orders)


def bronze_order_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Each raw payment, once, on the purchase date of its order."""
    return _route_by_order(payments, orders)


def route_dated(sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four dated Bronze tables, each with its arrival-day column."""
    o = sources["src_orders"]
    return {
        "bronze_orders": bronze_orders(o),
        "bronze_order_items": bronze_order_items(sources["src_order_items"], o),
        "bronze_order_payments": bronze_order_payments(sources["src_order_payments"], o),
        "bronze_order_reviews": bronze_order_reviews(sources["src_order_reviews"]),
    }


def first_arrivals(sources: dict[str, DataFrame], orders: DataFrame | None = None) -> dict[str, DataFrame]:
    """The four dated source tables, each row once, with the first day it arrived on.

    Lines and payments take theirs from ``orders``, if given, else from the orders in ``sources``.
    """
    orders = sources["src_orders"] if orders is None else orders
    return {
        "src_orders": sources["src_orders"].withColumn(DAY, F.least(*[valid_date(ts) for _, ts in MILESTONES])),
        "src_order_items": bronze_order_items(sources["src_order_items"], orders),
        "src_order_payments": bronze_order_payments(sources["src_order_payments"], orders),
        "src_order_reviews": bronze_order_reviews(sources["src_order_reviews"]),
    }


def batch_hash(routed: DataFrame) -> DataFrame:
    """(dia_simulado, n_rows, batch_hash) per arrival day present, null day included.

    The hash covers only the source values of the table (not the day or
    any lineage), so equal batches on different days hash alike.
    """
    return routed.groupBy(DAY).agg(*fingerprint_aggs(data_columns(routed))).select(
        DAY, F.col("n_rows").cast("bigint").alias("n_rows"), fingerprint_hex().alias("batch_hash")
    )


def table_hash(df: DataFrame) -> DataFrame:
    """(n_rows, batch_hash) of a whole table: one row even when it is empty."""
    return df.agg(*fingerprint_aggs(data_columns(df))).select(
        F.col("n_rows").cast("bigint").alias("n_rows"), fingerprint_hex().alias("batch_hash")
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the routing, over the source tables registered as
# views under their names; the tests compare each routing with its statement.
# A valid timestamp is the text shape yyyy-MM-dd HH:mm:ss that also names a
# real calendar instant.

BRONZE_ORDERS_SQL = """
WITH d AS (
  SELECT *, list_distinct([
    CAST(CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS DATE),
    CAST(CASE WHEN regexp_full_match(order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') END AS DATE),
    CAST(CASE WHEN regexp_full_match(order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END AS DATE),
    CAST(CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS DATE)
  ]) AS days
  FROM src_orders
)
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       unnest(CASE WHEN len(days) = 0 THEN [NULL::DATE] ELSE days END) AS dia_simulado
FROM d
"""

BRONZE_ORDER_REVIEWS_SQL = """
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
       review_creation_date, review_answer_timestamp,
       CAST(CASE WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') END AS DATE) AS dia_simulado
FROM src_order_reviews
"""

_PURCHASE_DAY_SQL = """
WITH purchase AS (
  SELECT order_id, min(CAST(CASE WHEN regexp_full_match(order_purchase_timestamp,
             '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS DATE)) AS dia_simulado
  FROM src_orders GROUP BY order_id
)
"""

BRONZE_ORDER_ITEMS_SQL = _PURCHASE_DAY_SQL + """
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price,
       i.freight_value, p.dia_simulado
FROM src_order_items i LEFT JOIN purchase p ON i.order_id = p.order_id
"""

BRONZE_ORDER_PAYMENTS_SQL = _PURCHASE_DAY_SQL + """
SELECT x.order_id, x.payment_sequential, x.payment_type, x.payment_installments, x.payment_value,
       p.dia_simulado
FROM src_order_payments x LEFT JOIN purchase p ON x.order_id = p.order_id
"""
