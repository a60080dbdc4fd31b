"""Silver layer: typed, deduplicated tables and the order status history.

Every function takes raw (all-text) DataFrames and returns a typed
DataFrame.  Parsing is strict and null-on-failure (see
``mercantil.functions.parse``), so the quality gate, not a crashed task,
reports bad values.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercantil.contracts import (
    DEFAULT_CATEGORY,
    MILESTONES,
    MILESTONE_LABELS,
    ORDER_TIMESTAMPS,
    SILVER_TYPES,
)
from mercantil.functions.parse import parse_decimal, parse_int, parse_timestamp

_PARSERS = {
    "timestamp": parse_timestamp,
    "int": parse_int,
    "double": parse_decimal,
}


def typed_column(name: str, kind: str, source: str | None = None) -> Column:
    """Column ``name`` converted to contract type ``kind`` (string passes through)."""
    src = F.col(source or name)
    if kind == "string":
        return src.alias(name)
    return _PARSERS[kind](src).alias(name)


def cast_to_contract(df: DataFrame, contract: dict[str, str]) -> DataFrame:
    """Type the raw columns named by ``contract``; other columns (lineage) are dropped."""
    return df.select([typed_column(c, k) for c, k in contract.items()])


# ---------------------------------------------------------------- orders

def parse_order_timestamps(orders: DataFrame) -> DataFrame:
    """Every raw order row with its five timestamps parsed; repeats kept."""
    return cast_to_contract(orders, SILVER_TYPES["silver_orders"])


def silver_orders(orders: DataFrame) -> DataFrame:
    """Typed orders, exact repeats (and re-emissions) collapsed by ``distinct``.

    Conflicting copies of one order_id all stay, so the primary-key check
    can reject them instead of an arbitrary copy silently winning.
    """
    return parse_order_timestamps(orders).distinct()


def canonical_orders(orders: DataFrame) -> DataFrame:
    """One typed row per order_id: its first distinct copy in status order.

    Copies are ordered by order_status ascending (null last) and then by
    the remaining columns, so the choice is deterministic.  This is a
    single aggregation on order_id (partial aggregation before the shuffle
    collapses the many exact repeats map-side), not a sort of the table.
    """
    typed = parse_order_timestamps(orders)
    rest = [c for c in typed.columns if c not in ("order_id", "order_status")]
    # Each column sorts ascending with nulls last: its null flag, then its value.
    key = F.struct(
        typed.order_status.isNull().alias("_null_status"),
        F.col("order_status"),
        *[p for c in rest for p in (F.col(c).isNull().alias(f"_null_{c}"), F.col(c))],
    )
    best = typed.groupBy("order_id").agg(F.min(key).alias("_k"))
    return best.select("order_id", "_k.order_status", *[f"_k.{c}" for c in rest]).select(
        typed.columns
    )


# ---------------------------------------------------------------- dated feeds

def silver_order_items(items: DataFrame) -> DataFrame:
    """Order lines typed to their contract; one row per raw row."""
    return cast_to_contract(items, SILVER_TYPES["silver_order_items"])


def silver_order_payments(payments: DataFrame) -> DataFrame:
    """Payments typed to their contract; one row per raw row."""
    return cast_to_contract(payments, SILVER_TYPES["silver_order_payments"])


def _first_per_review(typed: DataFrame, *tie_breaks: str) -> DataFrame:
    # The answer given last; nulls sort last at every step.
    w = Window.partitionBy("review_id").orderBy(
        F.col("review_answer_timestamp").desc_nulls_last(),
        F.col("review_creation_date").desc_nulls_last(),
        F.col("order_id").asc_nulls_last(),
        F.col("review_score").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in tie_breaks],
    )
    return typed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def silver_order_reviews(reviews: DataFrame) -> DataFrame:
    """One typed review per review_id: the answer given last.

    Ties on the answer time break by creation time descending, then
    order_id, score descending, title and message; nulls sort last at every
    step, so exact repeats collapse and the winner is deterministic.
    """
    typed = cast_to_contract(reviews, SILVER_TYPES["silver_order_reviews"])
    return _first_per_review(typed, "review_comment_title", "review_comment_message")


def latest_review_scores(reviews: DataFrame) -> DataFrame:
    """(review_id, order_id, review_score) of the answer given last.

    The same answers as ``silver_order_reviews``; the comments only break ties
    between equal orders and scores, so their long texts stay unread.
    """
    texts = ("review_comment_title", "review_comment_message")
    contract = {c: k for c, k in SILVER_TYPES["silver_order_reviews"].items() if c not in texts}
    return _first_per_review(cast_to_contract(reviews, contract)).select(
        "review_id", "order_id", "review_score")


# ---------------------------------------------------------------- snapshots

def silver_customers(customers: DataFrame) -> DataFrame:
    """Per-order customers typed; the person id stays an ordinary column."""
    return cast_to_contract(customers, SILVER_TYPES["silver_customers"])


def silver_sellers(sellers: DataFrame) -> DataFrame:
    """Sellers typed; city and state text unchanged."""
    return cast_to_contract(sellers, SILVER_TYPES["silver_sellers"])


def silver_category_translation(translation: DataFrame) -> DataFrame:
    """The category lookup passed through, header cleaned by the reader."""
    return translation.select("product_category_name", "product_category_name_english")


def silver_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Typed products with a default category and the English category name.

    The match is exact text, case and blanks included.  A null
    category becomes ``sem_categoria``; an untranslated one (or one whose
    English name is null) repeats its own name.  If the lookup repeats a
    category, its lowest English name counts.
    """
    typed = cast_to_contract(products, SILVER_TYPES["silver_products"]).withColumn(
        "product_category_name",
        F.coalesce(F.col("product_category_name"), F.lit(DEFAULT_CATEGORY)),
    )
    lookup = (
        silver_category_translation(translation)
        .where(F.col("product_category_name").isNotNull())
        .groupBy("product_category_name").agg(F.min("product_category_name_english").alias("_english"))
    )
    out = typed.join(lookup, "product_category_name", "left").withColumn(
        "product_category_name_english",
        F.coalesce(F.col("_english"), F.col("product_category_name")),
    )
    return out.select(
        "product_id", "product_category_name", "product_category_name_english",
        *[c for c in SILVER_TYPES["silver_products"] if c not in ("product_id", "product_category_name")],
    )


def silver_geolocation_agg(geolocation: DataFrame) -> DataFrame:
    """Mean latitude and longitude of every point of each valid zip prefix.

    A plain grouped average: partial aggregation runs map-side, so a prefix
    that holds a large share of all points costs one partial row per input
    partition rather than a hot task.
    """
    typed = cast_to_contract(geolocation, SILVER_TYPES["silver_geolocation"])
    return (
        typed.where(F.col("geolocation_zip_code_prefix").isNotNull())
        .groupBy("geolocation_zip_code_prefix")
        .agg(
            F.avg("geolocation_lat").alias("geolocation_lat"),
            F.avg("geolocation_lng").alias("geolocation_lng"),
        )
    )


def _geo_enrich(df: DataFrame, key: str, zip_col: str, geo_agg: DataFrame) -> DataFrame:
    g = geo_agg.withColumnRenamed("geolocation_zip_code_prefix", zip_col)
    return df.select(key, zip_col).join(g, zip_col, "left").select(
        key, zip_col, "geolocation_lat", "geolocation_lng"
    )


def geo_enrich_customers(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Typed customers with their zip prefix's mean coordinates.

    The centroids are unique per prefix, so the left join never multiplies
    rows.
    """
    return _geo_enrich(
        silver_customers(customers), "customer_id", "customer_zip_code_prefix",
        silver_geolocation_agg(geolocation),
    )


def geo_enrich_sellers(sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Typed sellers with their zip prefix's mean coordinates."""
    return _geo_enrich(
        silver_sellers(sellers), "seller_id", "seller_zip_code_prefix",
        silver_geolocation_agg(geolocation),
    )


# ---------------------------------------------------------------- status history

def _stage(c: Column) -> Column:
    # Stage number of a milestone label: creado 0 ... entregado 3.
    return F.array_position(F.array(*[F.lit(m) for m in MILESTONE_LABELS]), c) - 1


def order_status_events(typed_orders: DataFrame) -> DataFrame:
    """Unfold each typed order row's milestone times into status events.

    One row per order row and milestone whose time is valid; a null time
    gives no event (``unpivot`` keeps nulls, so they are filtered).
    """
    ev = typed_orders.select(
        "order_id",
        F.col("order_status").alias("order_status_raw"),
        F.explode(
            F.array(*[
                F.struct(F.lit(label).alias("status_event"), F.col(ts).alias("valid_from"))
                for label, ts in MILESTONES
            ])
        ).alias("_e"),
    )
    return ev.select(
        "order_id", "_e.status_event", "order_status_raw", "_e.valid_from"
    ).where(F.col("valid_from").isNotNull())


def silver_order_status_history(typed_orders: DataFrame) -> DataFrame:
    """Validity-interval history of each order's milestones (one to four rows).

    Events are ordered by time, then stage; each lasts until the next one
    (``[valid_from, valid_to)``), the last is open and current.  The window
    partitions by order_id, which is also the join key of the facts, so the
    shuffle it needs is shared with later joins on order_id.
    """
    ev = order_status_events(typed_orders).withColumn("_stage", _stage(F.col("status_event")))
    w = Window.partitionBy("order_id").orderBy("valid_from", "_stage")
    return (
        ev.withColumn("valid_to", F.lead("valid_from").over(w))
        .withColumn("is_current", F.col("valid_to").isNull())
        .select(
            "order_id", "status_event", "order_status_raw", "valid_from", "valid_to",
            "is_current",
        )
    )


def current_order_status(typed_orders: DataFrame) -> DataFrame:
    """Each order's last milestone: latest time, then latest stage.

    Equivalent to the history's open row, computed as one grouped ``max``
    over (time, stage, label) instead of a window, so it aggregates
    map-side.
    """
    ev = order_status_events(typed_orders)
    k = F.struct(F.col("valid_from"), _stage(F.col("status_event")).alias("s"), F.col("status_event"))
    return ev.groupBy("order_id").agg(F.max(k).alias("_k")).select(
        "order_id", F.col("_k.status_event").alias("status_event")
    )


def as_of_instant(as_of: str | _dt.date | _dt.datetime) -> _dt.datetime:
    """A probe instant; a bare date means the last second of that day."""
    if isinstance(as_of, _dt.datetime):
        return as_of
    if isinstance(as_of, _dt.date):
        return _dt.datetime(as_of.year, as_of.month, as_of.day, 23, 59, 59)
    s = as_of.strip()
    if len(s) == 10:
        d = _dt.date.fromisoformat(s)
        return _dt.datetime(d.year, d.month, d.day, 23, 59, 59)
    return _dt.datetime.fromisoformat(s)


def order_status_as_of(history: DataFrame, as_of) -> DataFrame:
    """Every order's milestone at one instant, from the validity intervals.

    A pure filter on the history: ``valid_from <= X < valid_to`` (open end
    for the current row).  Empty intervals from tied times never match.
    """
    x = F.lit(as_of_instant(as_of)).cast("timestamp_ntz")
    return history.where(
        (F.col("valid_from") <= x) & (F.col("valid_to").isNull() | (x < F.col("valid_to")))
    ).select("order_id", x.alias("as_of"), "status_event")


# ---------------------------------------------------------------- reference SQL
# DuckDB statement of the zip centroids, over src_geolocation registered as a
# view: integers are sign and digits; decimals a plain or exponent number,
# NaN or Infinity.

SILVER_GEOLOCATION_AGG_SQL = r"""
WITH t AS (
  SELECT
    CASE WHEN regexp_full_match(geolocation_zip_code_prefix, '[+-]?[0-9]+')
         THEN TRY_CAST(geolocation_zip_code_prefix AS INTEGER) END AS geolocation_zip_code_prefix,
    CASE WHEN regexp_full_match(geolocation_lat, '[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)|NaN')
         THEN TRY_CAST(geolocation_lat AS DOUBLE) END AS geolocation_lat,
    CASE WHEN regexp_full_match(geolocation_lng, '[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)|NaN')
         THEN TRY_CAST(geolocation_lng AS DOUBLE) END AS geolocation_lng
  FROM src_geolocation
)
SELECT geolocation_zip_code_prefix, avg(geolocation_lat) AS geolocation_lat, avg(geolocation_lng) AS geolocation_lng
FROM t WHERE geolocation_zip_code_prefix IS NOT NULL
GROUP BY geolocation_zip_code_prefix
"""


def _ts_sql(col: str) -> str:
    # DuckDB form of a valid timestamp: the text shape, then a real instant.
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END")


# The typed reviews and the last answer per review_id, as DuckDB CTEs.
LAST_REVIEW_SQL_PREFIX = f"""
WITH typed_reviews AS (
  SELECT review_id, order_id,
         CASE WHEN regexp_full_match(review_score, '[+-]?[0-9]+') THEN TRY_CAST(review_score AS INTEGER) END AS review_score,
         review_comment_title, review_comment_message,
         {_ts_sql('review_creation_date')} AS review_creation_date,
         {_ts_sql('review_answer_timestamp')} AS review_answer_timestamp
  FROM src_order_reviews
),
last_reviews AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY review_answer_timestamp DESC NULLS LAST,
      review_creation_date DESC NULLS LAST, order_id ASC NULLS LAST, review_score DESC NULLS LAST,
      review_comment_title ASC NULLS LAST, review_comment_message ASC NULLS LAST) AS rn
    FROM typed_reviews) WHERE rn = 1
)
"""

SILVER_ORDER_REVIEWS_SQL = LAST_REVIEW_SQL_PREFIX + """
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
       review_creation_date, review_answer_timestamp
FROM last_reviews
"""



def _int_sql(col: str) -> str:
    # DuckDB form of a valid integer: optional sign and digits.
    return f"CASE WHEN regexp_full_match({col}, '[+-]?[0-9]+') THEN TRY_CAST({col} AS INTEGER) END"


SILVER_PRODUCTS_SQL = f"""
WITH lookup AS (
  SELECT product_category_name, min(product_category_name_english) AS english
  FROM src_category_translation WHERE product_category_name IS NOT NULL GROUP BY 1
)
SELECT p.product_id, coalesce(p.product_category_name, 'sem_categoria') AS product_category_name,
       coalesce(l.english, coalesce(p.product_category_name, 'sem_categoria')) AS product_category_name_english,
       {_int_sql('p.product_name_length')} AS product_name_length,
       {_int_sql('p.product_description_length')} AS product_description_length,
       {_int_sql('p.product_photos_qty')} AS product_photos_qty,
       {_int_sql('p.product_weight_g')} AS product_weight_g,
       {_int_sql('p.product_length_cm')} AS product_length_cm,
       {_int_sql('p.product_height_cm')} AS product_height_cm,
       {_int_sql('p.product_width_cm')} AS product_width_cm
FROM src_products p
LEFT JOIN lookup l ON coalesce(p.product_category_name, 'sem_categoria') = l.product_category_name
"""


def _double_sql(col: str) -> str:
    # DuckDB form of a valid decimal: a plain or exponent number, NaN or Infinity.
    return (f"CASE WHEN regexp_full_match({col}, "
            f"'[+-]?(([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)|NaN') "
            f"THEN TRY_CAST({col} AS DOUBLE) END")


SILVER_ORDERS_SQL = f"""
SELECT DISTINCT order_id, customer_id, order_status,
       {_ts_sql('order_purchase_timestamp')} AS order_purchase_timestamp,
       {_ts_sql('order_approved_at')} AS order_approved_at,
       {_ts_sql('order_delivered_carrier_date')} AS order_delivered_carrier_date,
       {_ts_sql('order_delivered_customer_date')} AS order_delivered_customer_date,
       {_ts_sql('order_estimated_delivery_date')} AS order_estimated_delivery_date
FROM src_orders
"""

SILVER_ORDER_ITEMS_SQL = f"""
SELECT order_id, {_int_sql('order_item_id')} AS order_item_id, product_id, seller_id,
       {_ts_sql('shipping_limit_date')} AS shipping_limit_date,
       {_double_sql('price')} AS price, {_double_sql('freight_value')} AS freight_value
FROM src_order_items
"""

SILVER_ORDER_PAYMENTS_SQL = f"""
SELECT order_id, {_int_sql('payment_sequential')} AS payment_sequential, payment_type,
       {_int_sql('payment_installments')} AS payment_installments,
       {_double_sql('payment_value')} AS payment_value
FROM src_order_payments
"""

SILVER_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_unique_id, {_int_sql('customer_zip_code_prefix')} AS customer_zip_code_prefix,
       customer_city, customer_state
FROM src_customers
"""

SILVER_SELLERS_SQL = f"""
SELECT seller_id, {_int_sql('seller_zip_code_prefix')} AS seller_zip_code_prefix, seller_city, seller_state
FROM src_sellers
"""
