"""Reports on people, sellers, baskets and places.

An order counts once, by its copy with the earliest valid purchase time.
Lines, payments and reviews are reduced per order (or per order and product)
before they meet, so hot products and sellers travel as partial sums.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from mercantil.contracts import MILESTONES
from mercantil.functions.calendar import month_parts
from mercantil.functions.money import MONEY_TYPE, money_sum
from mercantil.functions.parse import parse_int, parse_timestamp
from mercantil.operators import silver as S
from mercantil.operators.orders import last_milestone_key, milestone_label


def _months(ts: str) -> list:
    return [v.alias(k) for k, v in month_parts(F.col(ts)).items()]


def orders_of_people(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """(order_id, purchase, customer_unique_id, zip_prefix) per order with a person.

    Of an order's copies the earliest valid purchase counts, ties going to the
    lowest customer_id.  Orders without a valid purchase or customer are left out.
    """
    first = (
        orders.select("order_id", parse_timestamp("order_purchase_timestamp").alias("purchase"), "customer_id")
        .where(F.col("purchase").isNotNull())
        .groupBy("order_id")
        .agg(F.min(F.struct("purchase", "customer_id")).alias("_first"))
        .select("order_id", "_first.*")
    )
    people = customers.select(
        "customer_id", "customer_unique_id", parse_int("customer_zip_code_prefix").alias("zip_prefix"))
    return first.join(people, "customer_id").drop("customer_id")


def customer_value(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Recency, frequency and money spent per person.

    Recency counts from the latest purchase of anyone, so it doesn't depend on
    the day the report runs.
    """
    bought = orders_of_people(orders, customers)
    paid = S.silver_order_payments(payments).groupBy("order_id").agg(money_sum("payment_value").alias("paid"))
    latest = bought.agg(F.to_date(F.max("purchase"))).scalar()
    return (
        bought.join(paid, "order_id", "left")
        .groupBy("customer_unique_id")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.to_date(F.min("purchase")).alias("first_purchase"),
            F.to_date(F.max("purchase")).alias("last_purchase"),
            F.coalesce(F.sum("paid"), F.lit(0)).cast(MONEY_TYPE).alias("total_paid"),
        )
        .select(
            "customer_unique_id", "n_orders", "first_purchase", "last_purchase",
            F.date_diff(latest, "last_purchase").alias("days_since_last"), "total_paid",
        )
    )


def repeat_buyer_zip_moves(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """People who bought again per month, and those of them who had moved.

    A move is a repeat purchase from another zip prefix than the last known one.
    """
    in_time = Window.partitionBy("customer_unique_id").orderBy("purchase", "order_id")
    earlier = in_time.rowsBetween(Window.unboundedPreceding, -1)
    repeats = (
        orders_of_people(orders, customers)
        .select(
            "customer_unique_id", *_months("purchase"),
            F.row_number().over(in_time).alias("_nth"),
            F.coalesce(F.col("zip_prefix") != F.last("zip_prefix", ignorenulls=True).over(earlier),
                       F.lit(False)).alias("_moved"),
        )
        .where("_nth > 1")
    )
    return (
        repeats.groupBy("anio", "mes", "customer_unique_id").agg(F.max("_moved").alias("_moved"))
        .groupBy("anio", "mes")
        .agg(F.count(F.lit(1)).alias("n_repeat_buyers"), F.count_if("_moved").alias("n_moved_buyers"))
    )


def category_freight_share(items: DataFrame, orders: DataFrame, products: DataFrame,
                           translation: DataFrame) -> DataFrame:
    """Freight as a share of line value per English category and purchase month.

    Amounts are summed per product and month before products are joined, so a
    hot product reaches that join as one row a month.
    """
    month = (
        orders.groupBy("order_id")
        .agg(F.min(parse_timestamp("order_purchase_timestamp")).alias("purchase"))
        .where(F.col("purchase").isNotNull())
        .select("order_id", *_months("purchase"))
    )
    per_product = (
        S.silver_order_items(items).join(month, "order_id")
        .groupBy("product_id", "anio", "mes")
        .agg(money_sum("price").alias("items_value"),
             money_sum("freight_value").alias("freight"))
    )
    category = S.silver_products(products, translation).select("product_id", "product_category_name_english")
    return (
        per_product.join(category, "product_id")
        .groupBy("anio", "mes", "product_category_name_english")
        .agg(F.sum("items_value").cast(MONEY_TYPE).alias("items_value"),
             F.sum("freight").cast(MONEY_TYPE).alias("freight"))
        .withColumn("freight_share", F.when(
            F.col("items_value") != 0, F.col("freight").cast("double") / F.col("items_value").cast("double")))
    )


def order_status_at_shipping_limit(items: DataFrame, orders: DataFrame) -> DataFrame:
    """The milestone each line's order had reached at the seller's shipping deadline.

    An order is one row of its four earliest milestone times, so the as-of
    lookup is one join on order_id and a comparison, without a range join.
    """
    times = S.parse_order_timestamps(orders).groupBy("order_id").agg(*[F.min(ts).alias(ts) for _, ts in MILESTONES])
    lines = items.select("order_id", "order_item_id", parse_timestamp("shipping_limit_date").alias("shipping_limit_date"))
    reached = lines.join(times, "order_id", "left").select(
        "order_id", "order_item_id", "shipping_limit_date",
        *[F.when(F.col(ts) <= F.col("shipping_limit_date"), F.col(ts)).alias(ts) for _, ts in MILESTONES],
    )
    return reached.select("order_id", "order_item_id", "shipping_limit_date",
                          milestone_label(last_milestone_key(reached)).alias("status_event"))


def seller_review_scores(reviews: DataFrame, items: DataFrame) -> DataFrame:
    """Number and mean score of the reviews of each seller's orders.

    A review counts once for every seller of its order; ``n_shared`` tells how
    many of them may concern another seller of the same order.
    """
    scores = (
        S.latest_review_scores(reviews).where(F.col("review_score").between(1, 5))
        .groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("review_score").alias("_sum"))
    )
    sold = items.select("order_id", "seller_id").distinct()
    sellers = sold.groupBy("order_id").agg(F.count(F.lit(1)).alias("_sellers"))
    return (
        sold.join(scores.join(sellers, "order_id"), "order_id")
        .groupBy("seller_id")
        .agg(
            F.sum("_n").alias("n_reviews"),
            (F.sum("_sum") / F.sum("_n")).alias("avg_score"),
            F.sum(F.when(F.col("_sellers") > 1, F.col("_n")).otherwise(0)).alias("n_shared"),
        )
    )


def products_bought_together(items: DataFrame) -> DataFrame:
    """Every pair of products sharing an order, with its lift over chance.

    Only orders with several products enter the pairing; most have one.  Lines
    without an order belong to no basket.
    """
    items = items.where("order_id IS NOT NULL")
    baskets = items.select("order_id", "product_id").distinct()
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    n_baskets = items.agg(F.count_distinct("order_id")).scalar()
    several = baskets.groupBy("order_id").count().where("count > 1").select("order_id")
    mixed = baskets.join(several, "order_id", "left_semi")
    a = mixed.withColumnRenamed("product_id", "product_a")
    b = mixed.withColumnRenamed("product_id", "product_b")
    pairs = (
        a.join(b, "order_id").where("product_a < product_b")
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_orders"))
    )
    return (
        pairs.join(sold.toDF("product_a", "n_orders_a"), "product_a")
        .join(sold.toDF("product_b", "n_orders_b"), "product_b")
        .select(
            "product_a", "product_b", "n_orders", "n_orders_a", "n_orders_b",
            (F.col("n_orders").cast("double") * n_baskets
             / (F.col("n_orders_a").cast("double") * F.col("n_orders_b"))).alias("lift"),
        )
    )


def city_key(name: str) -> str:
    """``name`` in lower case, without accents, each run of white space one blank."""
    plain = unicodedata.normalize("NFD", name.lower())
    return " ".join("".join(c for c in plain if not unicodedata.category(c).startswith("M")).split())


@F.pandas_udf(StructType().add("city_key", StringType()).add("name", StringType()))
def _city(names: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    # Spark has no function for canonical decomposition.
    for batch in names:
        keys = {n: city_key(n) for n in batch.dropna().unique()}
        yield pd.DataFrame({"city_key": batch.map(keys), "name": batch.str.strip()})


def city_directory(customers: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """One row per state and city, merging spellings, with its buyers and sellers.

    The tables are first counted per spelling, so names are normalised once
    per spelling, not per geolocation point.  People are counted apart, as one
    person may appear under several spellings.
    """
    def spellings(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(F.col(f"{prefix}_state").alias("state"), F.col(f"{prefix}_city").alias("city"),
                         F.lit(prefix).alias("_table"))

    rows = spellings(customers, "customer").unionByName(spellings(sellers, "seller")).unionByName(
        spellings(geolocation, "geolocation"))
    names = (
        rows.where(F.col("city").isNotNull())
        .groupBy("state", "city")
        .agg(F.count(F.lit(1)).alias("_n"),
             F.count_if(F.col("_table") == "seller").alias("n_sellers"),
             F.count_if(F.col("_table") == "geolocation").alias("n_points"))
        .select("state", _city("city").alias("_c"), "_n", "n_sellers", "n_points")
        .groupBy("state", "_c.city_key", "_c.name")
        .agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("n_spellings"),
             F.sum("n_sellers").alias("n_sellers"), F.sum("n_points").alias("n_points"))
        .withColumn("_best", F.struct((-F.col("_n")).alias("n"), F.col("name")))
        .drop("name", "_n")
    )
    buyers = (
        customers.where(F.col("customer_city").isNotNull())
        .select(F.col("customer_state").alias("state"), _city("customer_city").alias("_c"), "customer_unique_id")
        .select("state", "_c.city_key", "customer_unique_id").distinct()
        .groupBy("state", "city_key").agg(F.count("customer_unique_id").alias("n_buyers"))
    )
    return (
        names.unionByName(buyers, allowMissingColumns=True)
        .where("city_key != ''")
        .groupBy("state", "city_key")
        .agg(
            F.min("_best").getField("name").alias("city_name"),
            *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
              for c in ("n_spellings", "n_buyers", "n_sellers", "n_points")],
        )
    )


# ---------------------------------------------------------------- reference SQL

_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _time_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_TIME}') THEN TRY_CAST({c} AS TIMESTAMP) END"


def _money_sql(c: str) -> str:
    return (f"coalesce(sum(CASE WHEN regexp_full_match({c}, '{_NUMBER}') "
            f"THEN CAST(round(TRY_CAST({c} AS DECIMAL(30,8)), 2) AS DECIMAL(18,2)) END), 0)")


_BOUGHT_SQL = f"""
WITH first AS (
  SELECT order_id, purchase, customer_id FROM (
    SELECT order_id, customer_id, {_time_sql('order_purchase_timestamp')} AS purchase FROM src_orders)
  WHERE purchase IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY purchase, customer_id) = 1
), bought AS (
  SELECT order_id, purchase, customer_unique_id AS person,
    CASE WHEN regexp_full_match(customer_zip_code_prefix, '[+-]?[0-9]+')
         THEN TRY_CAST(customer_zip_code_prefix AS INTEGER) END AS zip
  FROM first JOIN src_customers USING (customer_id)
)"""

CUSTOMER_VALUE_SQL = _BOUGHT_SQL + f""",
paid AS (SELECT order_id, {_money_sql('payment_value')} AS paid FROM src_order_payments GROUP BY order_id)
SELECT person, count(*), CAST(min(purchase) AS DATE), CAST(max(purchase) AS DATE),
  date_diff('day', CAST(max(purchase) AS DATE), (SELECT CAST(max(purchase) AS DATE) FROM bought)),
  coalesce(sum(paid), 0)
FROM bought LEFT JOIN paid USING (order_id) GROUP BY person
"""

REPEAT_BUYER_ZIP_MOVES_SQL = _BOUGHT_SQL + """,
later AS (
  SELECT b.person, b.purchase, b.zip, (
    SELECT arg_max(e.zip, (e.purchase, e.order_id)) FROM bought e
    WHERE e.person = b.person AND e.zip IS NOT NULL AND (e.purchase, e.order_id) < (b.purchase, b.order_id)) AS before
  FROM bought b
  WHERE EXISTS (SELECT 1 FROM bought e WHERE e.person = b.person AND (e.purchase, e.order_id) < (b.purchase, b.order_id))
)
SELECT year(purchase), month(purchase), count(DISTINCT person), count(DISTINCT person) FILTER (zip <> before)
FROM later GROUP BY ALL
"""

CATEGORY_FREIGHT_SHARE_SQL = f"""
WITH bought AS (
  SELECT order_id, min({_time_sql('order_purchase_timestamp')}) AS purchase FROM src_orders GROUP BY order_id
), sums AS (
  SELECT year(purchase) AS anio, month(purchase) AS mes,
    coalesce(t.product_category_name_english, p.product_category_name, 'sem_categoria') AS category,
    {_money_sql('price')} AS items_value, {_money_sql('freight_value')} AS freight
  FROM src_order_items JOIN bought USING (order_id) JOIN src_products p USING (product_id)
  LEFT JOIN src_category_translation t ON p.product_category_name = t.product_category_name
  WHERE purchase IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN items_value <> 0 THEN CAST(freight AS DOUBLE) / CAST(items_value AS DOUBLE) END FROM sums
"""

ORDER_STATUS_AT_SHIPPING_LIMIT_SQL = f"""
WITH events AS (
  SELECT order_id, 0 AS stage, 'creado' AS label, min({_time_sql('order_purchase_timestamp')}) AS ts
  FROM src_orders GROUP BY order_id
  UNION ALL SELECT order_id, 1, 'aprobado', min({_time_sql('order_approved_at')}) FROM src_orders GROUP BY order_id
  UNION ALL SELECT order_id, 2, 'despachado', min({_time_sql('order_delivered_carrier_date')})
  FROM src_orders GROUP BY order_id
  UNION ALL SELECT order_id, 3, 'entregado', min({_time_sql('order_delivered_customer_date')})
  FROM src_orders GROUP BY order_id
), lines AS (
  SELECT row_number() OVER () AS line, order_id, order_item_id, {_time_sql('shipping_limit_date')} AS due
  FROM src_order_items
)
SELECT l.order_id, order_item_id, due, arg_max(label, (ts, stage))
FROM lines l LEFT JOIN events e ON l.order_id = e.order_id AND ts <= due
GROUP BY line, l.order_id, order_item_id, due
"""

SELLER_REVIEW_SCORES_SQL = f"""
WITH answers AS (
  SELECT review_id, order_id, {_time_sql('review_answer_timestamp')} AS answered,
    {_time_sql('review_creation_date')} AS created,
    CASE WHEN regexp_full_match(review_score, '[+-]?[0-9]+') THEN TRY_CAST(review_score AS INTEGER) END AS score
  FROM src_order_reviews
), latest AS (
  SELECT * FROM answers QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY answered DESC NULLS LAST,
    created DESC NULLS LAST, order_id NULLS LAST, score DESC NULLS LAST) = 1
), sold AS (SELECT DISTINCT order_id, seller_id FROM src_order_items)
SELECT seller_id, count(*), avg(score),
  count(*) FILTER ((SELECT count(*) FROM sold o WHERE o.order_id = latest.order_id) > 1)
FROM latest JOIN sold USING (order_id) WHERE score BETWEEN 1 AND 5 GROUP BY seller_id
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT order_id, product_id FROM src_order_items WHERE order_id IS NOT NULL),
sold AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS a, b.product_id AS b, count(*) AS n
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT a, b, pairs.n, x.n, y.n,
  CAST(pairs.n AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM baskets) / (CAST(x.n AS DOUBLE) * y.n)
FROM pairs JOIN sold x ON a = x.product_id JOIN sold y ON b = y.product_id
"""

CITY_DIRECTORY_SQL = r"""
WITH named AS (
  SELECT customer_state AS state, customer_city AS city, customer_unique_id AS person, 'c' AS t FROM src_customers
  UNION ALL SELECT seller_state, seller_city, NULL, 's' FROM src_sellers
  UNION ALL SELECT geolocation_state, geolocation_city, NULL, 'g' FROM src_geolocation
), keyed AS (
  SELECT *, regexp_replace(city, '^\s+|\s+$', '', 'g') AS name,
    lower(strip_accents(regexp_replace(regexp_replace(city, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) AS city_key
  FROM named WHERE city IS NOT NULL
), best AS (
  SELECT state, city_key, name FROM keyed GROUP BY state, city_key, name
  QUALIFY row_number() OVER (PARTITION BY state, city_key ORDER BY count(*) DESC, name) = 1
)
SELECT k.state, k.city_key, any_value(b.name), count(DISTINCT city), count(DISTINCT person),
  count(*) FILTER (t = 's'), count(*) FILTER (t = 'g')
FROM keyed k JOIN best b ON k.state IS NOT DISTINCT FROM b.state AND k.city_key = b.city_key
WHERE k.city_key <> '' GROUP BY k.state, k.city_key
"""
