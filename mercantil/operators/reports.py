"""Business reports over the typed orders, lines, payments and reviews.

All reports share one reading of the order feed: the distinct typed rows,
with an order_id that has conflicting copies taken once, by its first copy
in status order (``silver.canonical_orders``).  Facts of different grain
(lines, payments) are reduced per order before they meet, so no grain
multiplies another, and money is summed as per-value cent-rounded decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercantil.contracts import MILESTONE_LABELS
from mercantil.functions.calendar import month_parts
from mercantil.functions.money import MONEY_TYPE, cents, money_sum
from mercantil.functions.parse import is_finite, parse_timestamp
from mercantil.functions.timefn import seconds_between
from mercantil.operators import silver as S

EARTH_RADIUS_KM = 6371.0


def _late(delivered, estimated):
    # Delivered on a later calendar date than the estimated one.
    return F.to_date(delivered) > F.to_date(estimated)


def _orders_with_purchase(orders: DataFrame) -> DataFrame:
    return S.canonical_orders(orders).where(F.col("order_purchase_timestamp").isNotNull())


def revenue_by_state_month(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Order-line revenue and buyers per customer state and purchase month."""
    per_order = (
        S.silver_order_items(items)
        .groupBy("order_id")
        .agg(money_sum("price").alias("revenue"))
    )
    cust = S.silver_customers(customers).select("customer_id", "customer_state", "customer_unique_id")
    o = (
        _orders_with_purchase(orders)
        .select("order_id", "customer_id", *[v.alias(k) for k, v in month_parts(F.col("order_purchase_timestamp")).items()])
        .join(cust, "customer_id", "left")
    )
    return (
        per_order.join(o, "order_id")
        .groupBy("customer_state", "anio", "mes")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.count_distinct("customer_unique_id").alias("n_buyers"),
            F.sum("revenue").cast(MONEY_TYPE).alias("revenue"),
        )
    )


def seller_monthly_sales(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller and purchase month: orders, lines, revenue, freight, late orders.

    Lines are reduced per (seller, order) first: a hot seller's lines are
    combined map-side, and the join to orders carries one row per pair.
    """
    per_pair = (
        S.silver_order_items(items)
        .groupBy("seller_id", "order_id")
        .agg(
            F.count(F.lit(1)).alias("n_items"),
            money_sum("price").alias("revenue"),
            money_sum("freight_value").alias("freight"),
        )
    )
    o = _orders_with_purchase(orders).select(
        "order_id",
        *[v.alias(k) for k, v in month_parts(F.col("order_purchase_timestamp")).items()],
        F.coalesce(
            _late(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")),
            F.lit(False),
        ).alias("_late"),
    )
    return (
        per_pair.join(o, "order_id")
        .groupBy("seller_id", "anio", "mes")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.sum("n_items").cast("bigint").alias("n_items"),
            F.sum("revenue").cast(MONEY_TYPE).alias("revenue"),
            F.sum("freight").cast(MONEY_TYPE).alias("freight"),
            F.count_if(F.col("_late")).alias("n_late_orders"),
        )
    )


def late_delivery_by_seller_state(items: DataFrame, orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """Delivered orders and their lateness per seller state and purchase month.

    The seller-side view of delivery delays: an order counts once for every
    state from which one of its lines was sold (a missing seller gives a
    null state).  Only orders with a valid purchase and delivery time count;
    late means delivered on a later calendar date than the estimated one.
    Lines are first reduced to distinct (seller, order) pairs, so hot
    sellers and products collapse map-side before any join.
    """
    pairs = S.silver_order_items(items).select("seller_id", "order_id").distinct()
    states = S.silver_sellers(sellers).select("seller_id", "seller_state")
    per_state = pairs.join(states, "seller_id", "left").select("seller_state", "order_id").distinct()
    o = (
        _orders_with_purchase(orders)
        .where(F.col("order_delivered_customer_date").isNotNull())
        .select(
            "order_id",
            *[v.alias(k) for k, v in month_parts(F.col("order_purchase_timestamp")).items()],
            _late(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")).alias("_late"),
            (seconds_between("order_purchase_timestamp", "order_delivered_customer_date") / 86400.0).alias("_days"),
        )
    )
    return (
        per_state.join(o, "order_id")
        .groupBy("seller_state", "anio", "mes")
        .agg(
            F.count(F.lit(1)).alias("n_delivered"),
            F.count_if("_late").alias("n_late"),
            F.avg("_days").alias("avg_days_to_deliver"),
        )
        .withColumn("late_share", F.col("n_late") / F.col("n_delivered"))
        .select("seller_state", "anio", "mes", "n_delivered", "n_late", "late_share", "avg_days_to_deliver")
    )


def payment_type_mix(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments per purchase month and type: count, orders, value, mean installments."""
    o = _orders_with_purchase(orders).select(
        "order_id", *[v.alias(k) for k, v in month_parts(F.col("order_purchase_timestamp")).items()]
    )
    p = S.silver_order_payments(payments).groupBy("order_id", "payment_type").agg(
        F.count(F.lit(1)).alias("n"),
        money_sum("payment_value").alias("value"),
        F.sum("payment_installments").cast("bigint").alias("inst_sum"),
        F.count("payment_installments").alias("inst_n"),
    )
    return (
        p.join(o, "order_id")
        .groupBy("anio", "mes", "payment_type")
        .agg(
            F.sum("n").cast("bigint").alias("n_payments"),
            F.count(F.lit(1)).alias("n_orders"),
            F.coalesce(F.sum("value"), F.lit(0)).cast(MONEY_TYPE).alias("total_value"),
            (F.sum("inst_sum") / F.sum("inst_n")).cast("double").alias("avg_installments"),
        )
    )


def order_value_reconciliation(items: DataFrame, payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Per order: lines plus freight against payments, and their difference.

    The three inputs are each reduced to one row per order and stacked;
    one more aggregation on order_id merges them.  That is a single shuffle
    on the key instead of two full outer joins.
    """
    zero = F.lit(0).cast(MONEY_TYPE)
    lines = S.silver_order_items(items).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.lit(0).cast("bigint").alias("n_payments"),
        money_sum("price").alias("items_value"),
        money_sum("freight_value").alias("freight_value"),
        zero.alias("paid_value"),
    )
    pays = S.silver_order_payments(payments).groupBy("order_id").agg(
        F.lit(0).cast("bigint").alias("n_items"),
        F.count(F.lit(1)).alias("n_payments"),
        zero.alias("items_value"),
        zero.alias("freight_value"),
        money_sum("payment_value").alias("paid_value"),
    )
    known = orders.select("order_id").distinct().select(
        "order_id",
        F.lit(0).cast("bigint").alias("n_items"),
        F.lit(0).cast("bigint").alias("n_payments"),
        zero.alias("items_value"), zero.alias("freight_value"), zero.alias("paid_value"),
    )
    merged = lines.unionByName(pays).unionByName(known).groupBy("order_id").agg(
        F.sum("n_items").cast("bigint").alias("n_items"),
        F.sum("n_payments").cast("bigint").alias("n_payments"),
        F.sum("items_value").cast(MONEY_TYPE).alias("items_value"),
        F.sum("freight_value").cast(MONEY_TYPE).alias("freight_value"),
        F.sum("paid_value").cast(MONEY_TYPE).alias("paid_value"),
    )
    return merged.withColumn(
        "difference",
        (F.col("paid_value") - F.col("items_value") - F.col("freight_value")).cast(MONEY_TYPE),
    )


def delivery_delay_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivery time and lateness of delivered orders per customer state."""
    o = S.canonical_orders(orders).where(
        F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_purchase_timestamp").isNotNull()
    )
    cust = S.silver_customers(customers).select("customer_id", "customer_state")
    d = o.join(cust, "customer_id", "left").select(
        "customer_state",
        (seconds_between("order_purchase_timestamp", "order_delivered_customer_date") / 86400.0).alias("_days"),
        F.coalesce(
            _late(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")),
            F.lit(False),
        ).alias("_late"),
    )
    return d.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("n_delivered"),
        F.avg("_days").alias("avg_days_to_deliver"),
        F.count_if("_late").alias("n_late"),
    ).withColumn("late_share", F.col("n_late") / F.col("n_delivered"))


def review_score_by_delivery(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Review score distribution for orders delivered on time, late or not at all."""
    r = S.latest_review_scores(reviews).where(F.col("review_score").between(1, 5))
    o = S.canonical_orders(orders).select(
        "order_id",
        F.when(F.col("order_delivered_customer_date").isNull(), "not_delivered")
        .when(
            F.coalesce(
                _late(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")),
                F.lit(False),
            ),
            "late",
        )
        .otherwise("on_time")
        .alias("_class"),
    )
    counts = (
        r.select("order_id", "review_score")
        .join(o, "order_id", "left")
        .select(F.coalesce("_class", F.lit("unknown")).alias("delivery_class"), "review_score")
        .groupBy("delivery_class", "review_score")
        .agg(F.count(F.lit(1)).alias("n_reviews"))
    )
    # At most four classes times five scores: the share window runs over a
    # handful of already aggregated rows.
    w = Window.partitionBy("delivery_class")
    return counts.withColumn("share", F.col("n_reviews") / F.sum("n_reviews").over(w))


def _order_people(orders: DataFrame, customers: DataFrame) -> DataFrame:
    cust = S.silver_customers(customers).select("customer_id", "customer_unique_id")
    return _orders_with_purchase(orders).select(
        "order_id", "customer_id", "order_purchase_timestamp"
    ).join(cust, "customer_id")


def customer_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly cohorts of first-time buyers and their purchases in later months.

    Each person is reduced to the distinct months they bought in; the
    cohort is the earliest of them, found by a window partitioned by
    person (a person's few months fit in one task).
    """
    pm = (
        _order_people(orders, customers)
        .select(
            "customer_unique_id",
            F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("_m"),
        )
        .distinct()
    )
    w = Window.partitionBy("customer_unique_id")
    c = pm.withColumn("_cohort", F.min("_m").over(w))
    return (
        c.select(
            F.year("_cohort").cast("int").alias("cohort_anio"),
            F.month("_cohort").cast("int").alias("cohort_mes"),
            F.months_between("_m", "_cohort").cast("int").alias("months_since"),
        )
        .groupBy("cohort_anio", "cohort_mes", "months_since")
        .agg(F.count(F.lit(1)).alias("n_buyers"))
    )


def approx_distinct_buyers_by_month(
    orders: DataFrame, customers: DataFrame, rsd: float = 0.005
) -> DataFrame:
    """Approximate distinct people per purchase month (HyperLogLog++).

    The sketch is merged map-side, so a month's buyers are never gathered
    in one place.  ``rsd`` 0.005 keeps the estimate well inside a 2% error
    band; it is capped by the exact order count, which it can never exceed.
    """
    d = _order_people(orders, customers).withColumns(month_parts(F.col("order_purchase_timestamp")))
    g = d.groupBy("anio", "mes").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.approx_count_distinct("customer_unique_id", rsd).alias("_approx"),
    )
    return g.select("anio", "mes", "n_orders", F.least("_approx", "n_orders").alias("n_buyers_approx"))


def milestone_lag_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 95th percentile of the three milestone lags.

    ``percentile_approx`` keeps a mergeable sketch per group, so hot months
    are combined map-side; with accuracy 10000 the rank error is 0.01% of n.
    """
    o = S.canonical_orders(orders)
    pairs = [
        ("approval", "order_purchase_timestamp", "order_approved_at"),
        ("handover", "order_approved_at", "order_delivered_carrier_date"),
        ("delivery", "order_delivered_carrier_date", "order_delivered_customer_date"),
    ]
    lags = o.select(
        *[v.alias(k) for k, v in month_parts(F.col("order_purchase_timestamp")).items()],
        F.explode(
            F.array(*[
                F.struct(
                    F.lit(name).alias("lag"),
                    (seconds_between(a, b) / 3600.0).alias("hours"),
                )
                for name, a, b in pairs
            ])
        ).alias("_l"),
    ).select("anio", "mes", "_l.lag", "_l.hours").where(
        F.col("hours").isNotNull() & F.col("anio").isNotNull()
    )
    q = F.percentile_approx("hours", [0.25, 0.5, 0.75, 0.95], accuracy)
    return lags.groupBy("anio", "mes", "lag").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select(
        "anio", "mes", "lag", "n",
        *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p95"])],
    )


def grid_schema_empty(orders: DataFrame) -> DataFrame:
    """The empty snapshot (no order has a valid purchase time)."""
    return orders.sparkSession.createDataFrame([], "fecha date, status_event string, n_orders bigint")


def daily_status_snapshot(orders: DataFrame) -> DataFrame:
    """For every calendar day, how many orders stood at each milestone at its end.

    An interval ``[valid_from, valid_to)`` contains the end of day D exactly
    when ``date(valid_from) <= D < date(valid_to)``.  Each interval therefore
    adds +1 on the day it starts and -1 on the day it ends; a running sum of
    the daily deltas per milestone gives the counts.  No order is ever
    paired with a day: the work is one aggregation of the deltas and a
    window over (milestone, day), whose size is fixed by the calendar, not
    by the data.
    """
    hist = S.silver_order_status_history(S.canonical_orders(orders))
    purchase = parse_timestamp("order_purchase_timestamp")
    rng = orders.agg(
        F.trunc(F.to_date(F.min(purchase)), "month").alias("lo"),
        F.last_day(F.to_date(F.max(purchase))).alias("hi"),
    )
    starts = hist.select("status_event", F.to_date("valid_from").alias("fecha"), F.lit(1).alias("d"))
    ends = hist.where(F.col("valid_to").isNotNull()).select(
        "status_event", F.to_date("valid_to").alias("fecha"), F.lit(-1).alias("d")
    )
    deltas = (
        starts.unionByName(ends)
        .groupBy("status_event", "fecha")
        .agg(F.sum("d").alias("d"))
    )
    # The calendar bounds are one global aggregate: two dates, read once and
    # used as literals, so no order row is ever paired with a day.  Deltas
    # before the calendar start fold into its first day; those after its
    # end never matter.
    lo, hi = rng.first()
    if lo is None:
        return grid_schema_empty(orders)
    deltas = (
        deltas.where(F.col("fecha") <= F.lit(hi))
        .select("status_event", F.greatest("fecha", F.lit(lo)).alias("fecha"), "d")
        .groupBy("status_event", "fecha")
        .agg(F.sum("d").alias("d"))
    )
    grid = orders.sparkSession.createDataFrame(
        [(m,) for m in MILESTONE_LABELS], "status_event string"
    ).select("status_event", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("fecha"))
    w = Window.partitionBy("status_event").orderBy("fecha").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        grid.join(deltas, ["status_event", "fecha"], "left")
        .withColumn("n_orders", F.sum(F.coalesce("d", F.lit(0))).over(w).cast("bigint"))
        .where(F.col("n_orders") > 0)
        .select("fecha", "status_event", "n_orders")
    )


def top_products_by_category(items: DataFrame, products: DataFrame, translation: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products of each English category by revenue.

    Lines are reduced per product before the join (hot products collapse
    map-side); the per-category rank filter lets Spark insert a partial
    group limit before the shuffle, so each task forwards at most ``k``
    rows per category.
    """
    per_product = S.silver_order_items(items).groupBy("product_id").agg(
        money_sum("price").alias("revenue"),
        F.count(F.lit(1)).alias("n_items"),
    )
    prod = S.silver_products(products, translation).select("product_id", "product_category_name_english")
    w = Window.partitionBy("product_category_name_english").orderBy(
        F.col("revenue").desc(), F.col("n_items").desc(), F.col("product_id").asc()
    )
    return (
        per_product.join(prod, "product_id")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("product_category_name_english", "rank", "product_id", "revenue", "n_items")
    )


def _haversine_km(lat1, lng1, lat2, lng2):
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    # Rounding can push ``a`` a hair above 1.  A missing coordinate must stay
    # null and a NaN one NaN; Spark orders NaN above every number.
    a = F.when((a > 1) & ~F.isnan(a), F.lit(1.0)).otherwise(a)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(a))


def seller_customer_distance(
    items: DataFrame, orders: DataFrame, customers: DataFrame,
    sellers: DataFrame, geolocation: DataFrame,
) -> DataFrame:
    """Great-circle distance between customer and seller zip centroids per line.

    The zip centroids are computed once; customer and seller sides are each
    enriched at their own grain (one row per customer, per seller) before
    the lines meet them.  Hot sellers make the seller join skewed; adaptive
    execution either broadcasts the small enriched seller side (its size is
    measured at run time) or splits the hot partition.
    """
    cust_geo = S.geo_enrich_customers(customers, geolocation).select(
        "customer_id", F.col("geolocation_lat").alias("c_lat"), F.col("geolocation_lng").alias("c_lng")
    )
    sell_geo = S.geo_enrich_sellers(sellers, geolocation).select(
        "seller_id", F.col("geolocation_lat").alias("s_lat"), F.col("geolocation_lng").alias("s_lng")
    )
    order_cust = orders.groupBy("order_id").agg(F.min("customer_id").alias("customer_id"))
    order_geo = order_cust.join(cust_geo, "customer_id", "left").select("order_id", "c_lat", "c_lng")
    lines = S.silver_order_items(items).select("order_id", "order_item_id", "seller_id", "freight_value")
    return (
        lines.join(order_geo, "order_id", "left")
        .join(sell_geo, "seller_id", "left")
        .select(
            "order_id", "order_item_id", "freight_value",
            _haversine_km("c_lat", "c_lng", "s_lat", "s_lng").alias("distance_km"),
        )
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the reports, over the source tables registered as
# views under their names.  An order is its first distinct typed copy in
# status order (nulls last); money rounds each finite value half up to
# cents before summing.

_CANONICAL_ORDERS_SQL = r"""
WITH typed AS (
  SELECT DISTINCT order_id, customer_id, order_status,
    CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS purchase,
    CASE WHEN regexp_full_match(order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') END AS approved,
    CASE WHEN regexp_full_match(order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END AS carrier,
    CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS delivered,
    CASE WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS estimated
  FROM src_orders
),
orders AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_status NULLS LAST,
      customer_id NULLS LAST, purchase NULLS LAST, approved NULLS LAST, carrier NULLS LAST,
      delivered NULLS LAST, estimated NULLS LAST) AS rn
    FROM typed) WHERE rn = 1 AND purchase IS NOT NULL
)
"""

# A decimal text: a plain or exponent number, NaN or Infinity.
_DECIMAL_PATTERN = r"[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)|NaN"


def _cents_sql(col: str) -> str:
    v = (f"CASE WHEN regexp_full_match({col}, '{_DECIMAL_PATTERN}') "
         f"THEN TRY_CAST({col} AS DOUBLE) END")
    return (f"CASE WHEN isfinite({v}) THEN round(CAST(CAST({v} AS VARCHAR) AS DECIMAL(38,10)), 2) END")


REVENUE_BY_STATE_MONTH_SQL = _CANONICAL_ORDERS_SQL + f"""
SELECT c.customer_state, CAST(year(o.purchase) AS INTEGER) AS anio, CAST(month(o.purchase) AS INTEGER) AS mes,
       count(DISTINCT o.order_id) AS n_orders, count(DISTINCT c.customer_unique_id) AS n_buyers,
       CAST(coalesce(sum({_cents_sql('i.price')}), 0) AS DECIMAL(18,2)) AS revenue
FROM src_order_items i
JOIN orders o ON i.order_id = o.order_id
LEFT JOIN src_customers c ON o.customer_id = c.customer_id
GROUP BY 1, 2, 3
"""

# Brute force: every calendar day against every validity interval.
DAILY_STATUS_SNAPSHOT_SQL = _CANONICAL_ORDERS_SQL.replace("AND purchase IS NOT NULL", "") + """,
events AS (
  SELECT order_id, e.label, e.stage, e.ts FROM orders,
    unnest([{'label': 'creado', 'stage': 0, 'ts': purchase},
            {'label': 'aprobado', 'stage': 1, 'ts': approved},
            {'label': 'despachado', 'stage': 2, 'ts': carrier},
            {'label': 'entregado', 'stage': 3, 'ts': delivered}]) AS u(e)
  WHERE e.ts IS NOT NULL
),
history AS (
  SELECT order_id, label, ts AS valid_from,
         lead(ts) OVER (PARTITION BY order_id ORDER BY ts, stage) AS valid_to
  FROM events
),
bounds AS (
  SELECT date_trunc('month', min(purchase))::DATE AS lo, last_day(max(purchase)::DATE) AS hi
  FROM orders WHERE purchase IS NOT NULL
),
days AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS fecha FROM bounds)
SELECT d.fecha, h.label AS status_event, count(*) AS n_orders
FROM days d JOIN history h
  ON CAST(h.valid_from AS DATE) <= d.fecha
 AND (h.valid_to IS NULL OR d.fecha < CAST(h.valid_to AS DATE))
GROUP BY 1, 2
"""

PAYMENT_TYPE_MIX_SQL = _CANONICAL_ORDERS_SQL + f"""
SELECT CAST(year(o.purchase) AS INTEGER) AS anio, CAST(month(o.purchase) AS INTEGER) AS mes, p.payment_type,
       count(*) AS n_payments, count(DISTINCT o.order_id) AS n_orders,
       CAST(coalesce(sum({_cents_sql('p.payment_value')}), 0) AS DECIMAL(18,2)) AS total_value,
       avg(CASE WHEN regexp_full_match(p.payment_installments, '[+-]?[0-9]+')
                THEN TRY_CAST(p.payment_installments AS INTEGER) END) AS avg_installments
FROM src_order_payments p
JOIN orders o ON p.order_id = o.order_id
GROUP BY 1, 2, 3
"""


def _ts_sql(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END")


def _double_sql(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '{_DECIMAL_PATTERN}') THEN TRY_CAST({col} AS DOUBLE) END"


SELLER_MONTHLY_SALES_SQL = _CANONICAL_ORDERS_SQL + f"""
SELECT i.seller_id, CAST(year(o.purchase) AS INTEGER) AS anio, CAST(month(o.purchase) AS INTEGER) AS mes,
       count(DISTINCT o.order_id) AS n_orders, count(*) AS n_items,
       CAST(coalesce(sum({_cents_sql('i.price')}), 0) AS DECIMAL(18,2)) AS revenue,
       CAST(coalesce(sum({_cents_sql('i.freight_value')}), 0) AS DECIMAL(18,2)) AS freight,
       count(DISTINCT CASE WHEN CAST(o.delivered AS DATE) > CAST(o.estimated AS DATE) THEN o.order_id END)
         AS n_late_orders
FROM src_order_items i JOIN orders o ON i.order_id = o.order_id
GROUP BY 1, 2, 3
"""

DELIVERY_DELAY_BY_STATE_SQL = _CANONICAL_ORDERS_SQL + """
SELECT c.customer_state, count(*) AS n_delivered,
       avg(epoch(o.delivered - o.purchase) / 86400.0) AS avg_days_to_deliver,
       count(*) FILTER (WHERE CAST(o.delivered AS DATE) > CAST(o.estimated AS DATE)) AS n_late,
       (count(*) FILTER (WHERE CAST(o.delivered AS DATE) > CAST(o.estimated AS DATE)))::DOUBLE / count(*) AS late_share
FROM orders o LEFT JOIN src_customers c ON o.customer_id = c.customer_id
WHERE o.delivered IS NOT NULL
GROUP BY 1
"""

MONTHLY_CATEGORY_REVENUE_SQL = f"""
WITH purchase AS (
  SELECT order_id, min({_ts_sql('order_purchase_timestamp')}) AS purchase FROM src_orders GROUP BY order_id
),
lookup AS (
  SELECT product_category_name, min(product_category_name_english) AS english
  FROM src_category_translation WHERE product_category_name IS NOT NULL GROUP BY 1
),
products AS (
  SELECT p.product_id,
         coalesce(l.english, coalesce(p.product_category_name, 'sem_categoria')) AS category
  FROM src_products p LEFT JOIN lookup l ON coalesce(p.product_category_name, 'sem_categoria') = l.product_category_name
)
SELECT CAST(year(o.purchase) AS INTEGER) AS anio, CAST(month(o.purchase) AS INTEGER) AS mes,
       p.category AS product_category_name_english,
       count(DISTINCT i.order_id) AS n_orders, count(*) AS n_items,
       CAST(coalesce(sum({_cents_sql('i.price')}), 0) AS DECIMAL(18,2)) AS revenue,
       CAST(coalesce(sum({_cents_sql('i.freight_value')}), 0) AS DECIMAL(18,2)) AS freight
FROM src_order_items i
JOIN purchase o ON i.order_id = o.order_id AND o.purchase IS NOT NULL
JOIN products p ON i.product_id = p.product_id
GROUP BY 1, 2, 3
"""

_HISTORY_SQL = f"""
WITH typed AS (
  SELECT DISTINCT order_id, order_status,
    {_ts_sql('order_purchase_timestamp')} AS purchase, {_ts_sql('order_approved_at')} AS approved,
    {_ts_sql('order_delivered_carrier_date')} AS carrier, {_ts_sql('order_delivered_customer_date')} AS delivered
  FROM src_orders
),
events AS (
  SELECT order_id, e.label, e.stage, e.ts FROM typed,
    unnest([{{'label': 'creado', 'stage': 0, 'ts': purchase}},
            {{'label': 'aprobado', 'stage': 1, 'ts': approved}},
            {{'label': 'despachado', 'stage': 2, 'ts': carrier}},
            {{'label': 'entregado', 'stage': 3, 'ts': delivered}}]) AS u(e)
  WHERE e.ts IS NOT NULL
),
history AS (
  SELECT order_id, label, stage, ts AS valid_from,
         lead(ts) OVER (PARTITION BY order_id ORDER BY ts, stage) AS valid_to
  FROM events
)
"""

# Orders without conflicting copies only: for those the result is fixed.
CURRENT_ORDER_STATUS_SQL = _HISTORY_SQL + """
SELECT order_id, label AS status_event FROM history
WHERE valid_to IS NULL
  AND order_id IN (SELECT order_id FROM typed GROUP BY order_id HAVING count(*) = 1)
"""

ORDER_STATUS_AS_OF_SQL = _HISTORY_SQL + """
SELECT order_id, TIMESTAMP '2020-06-30 23:59:59' AS as_of, label AS status_event FROM history
WHERE valid_from <= TIMESTAMP '2020-06-30 23:59:59'
  AND (valid_to IS NULL OR TIMESTAMP '2020-06-30 23:59:59' < valid_to)
  AND order_id IN (SELECT order_id FROM typed GROUP BY order_id HAVING count(*) = 1)
"""


REVIEW_SCORE_BY_DELIVERY_SQL = _CANONICAL_ORDERS_SQL.replace("AND purchase IS NOT NULL", "") + ", " + \
    S.LAST_REVIEW_SQL_PREFIX.strip().removeprefix("WITH") + """,
classed AS (
  SELECT CASE WHEN o.order_id IS NULL THEN 'unknown'
              WHEN o.delivered IS NULL THEN 'not_delivered'
              WHEN CAST(o.delivered AS DATE) > CAST(o.estimated AS DATE) THEN 'late'
              ELSE 'on_time' END AS delivery_class,
         r.review_score
  FROM last_reviews r LEFT JOIN orders o ON r.order_id = o.order_id
  WHERE r.review_score BETWEEN 1 AND 5
)
SELECT delivery_class, review_score, count(*) AS n_reviews,
       count(*) / sum(count(*)) OVER (PARTITION BY delivery_class) AS share
FROM classed GROUP BY 1, 2
"""

TOP_PRODUCTS_BY_CATEGORY_SQL = f"""
WITH lookup AS (
  SELECT product_category_name, min(product_category_name_english) AS english
  FROM src_category_translation WHERE product_category_name IS NOT NULL GROUP BY 1
),
products AS (
  SELECT p.product_id,
         coalesce(l.english, coalesce(p.product_category_name, 'sem_categoria')) AS category
  FROM src_products p LEFT JOIN lookup l ON coalesce(p.product_category_name, 'sem_categoria') = l.product_category_name
),
per_product AS (
  SELECT p.category, i.product_id, CAST(coalesce(sum({_cents_sql('i.price')}), 0) AS DECIMAL(18,2)) AS revenue,
         count(*) AS n_items
  FROM src_order_items i JOIN products p ON i.product_id = p.product_id
  GROUP BY 1, 2
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC, n_items DESC, product_id) AS rank
  FROM per_product
)
SELECT category AS product_category_name_english, CAST(rank AS INTEGER) AS rank, product_id, revenue, n_items
FROM ranked WHERE rank <= 5
"""

CUSTOMER_COHORT_RETENTION_SQL = _CANONICAL_ORDERS_SQL + """,
buys AS (
  SELECT c.customer_unique_id AS person, date_trunc('month', o.purchase)::DATE AS m
  FROM orders o JOIN src_customers c ON o.customer_id = c.customer_id
  WHERE c.customer_unique_id IS NOT NULL
),
cohorts AS (SELECT person, min(m) AS cohort FROM buys GROUP BY 1)
SELECT CAST(year(k.cohort) AS INTEGER) AS cohort_anio, CAST(month(k.cohort) AS INTEGER) AS cohort_mes,
       CAST(datediff('month', k.cohort, b.m) AS INTEGER) AS months_since,
       count(DISTINCT b.person) AS n_buyers
FROM buys b JOIN cohorts k ON b.person = k.person
GROUP BY 1, 2, 3
"""

LATE_DELIVERY_BY_SELLER_STATE_SQL = _CANONICAL_ORDERS_SQL + """,
per_state AS (
  SELECT DISTINCT s.seller_state, i.order_id
  FROM src_order_items i LEFT JOIN src_sellers s ON i.seller_id = s.seller_id
)
SELECT p.seller_state, CAST(year(o.purchase) AS INTEGER) AS anio, CAST(month(o.purchase) AS INTEGER) AS mes,
       count(*) AS n_delivered,
       count(*) FILTER (WHERE CAST(o.delivered AS DATE) > CAST(o.estimated AS DATE)) AS n_late,
       (count(*) FILTER (WHERE CAST(o.delivered AS DATE) > CAST(o.estimated AS DATE)))::DOUBLE / count(*) AS late_share,
       avg(epoch(o.delivered - o.purchase) / 86400.0) AS avg_days_to_deliver
FROM per_state p JOIN orders o ON p.order_id = o.order_id
WHERE o.delivered IS NOT NULL
GROUP BY 1, 2, 3
"""

ORDER_VALUE_RECONCILIATION_SQL = f"""
WITH ids AS (
  SELECT order_id FROM src_orders UNION SELECT order_id FROM src_order_items
  UNION SELECT order_id FROM src_order_payments
),
l AS (
  SELECT order_id, count(*) AS n, coalesce(sum({_cents_sql('price')}), 0) AS iv,
         coalesce(sum({_cents_sql('freight_value')}), 0) AS fv
  FROM src_order_items GROUP BY order_id
),
p AS (
  SELECT order_id, count(*) AS n, coalesce(sum({_cents_sql('payment_value')}), 0) AS pv
  FROM src_order_payments GROUP BY order_id
)
SELECT ids.order_id, coalesce(l.n, 0) AS n_items, coalesce(p.n, 0) AS n_payments,
       CAST(coalesce(l.iv, 0) AS DECIMAL(18,2)) AS items_value,
       CAST(coalesce(l.fv, 0) AS DECIMAL(18,2)) AS freight_value,
       CAST(coalesce(p.pv, 0) AS DECIMAL(18,2)) AS paid_value,
       CAST(coalesce(p.pv, 0) - coalesce(l.iv, 0) - coalesce(l.fv, 0) AS DECIMAL(18,2)) AS difference
FROM ids
LEFT JOIN l ON ids.order_id IS NOT DISTINCT FROM l.order_id
LEFT JOIN p ON ids.order_id IS NOT DISTINCT FROM p.order_id
"""
