"""Gold layer: the star schema (five dimensions, two facts) and star queries.

Facts keep the natural keys of the sources.  Every fact join is a left
join from the fact side, so a line or payment whose order, customer or
milestone is missing keeps its row with a null key, where the fact
foreign-key check can see it, rather than vanishing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercantil.contracts import MILESTONE_LABELS
from mercantil.functions.calendar import calendar_columns, month_parts
from mercantil.functions.money import money_sum
from mercantil.functions.parse import parse_timestamp
from mercantil.operators import silver as S
from mercantil.operators.orders import order_attributes


def dim_cliente(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per person with the address of their latest purchase (raw input)."""
    return dim_cliente_from_silver(S.silver_customers(customers), S.silver_orders(orders))


def dim_cliente_from_silver(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per person with the address of their latest purchase.

    Each per-order customer row takes its order's valid purchase time;
    per person the row with the latest time wins (missing or invalid times
    last), then the lowest customer_id.  People whose orders have not
    arrived are kept.  The window partitions by person; repeat buyers are a
    small share, so partitions stay tiny.
    """
    purchase = orders.groupBy("customer_id").agg(
        F.max("order_purchase_timestamp").alias("_purchase")
    )
    w = Window.partitionBy("customer_unique_id").orderBy(
        F.col("_purchase").desc_nulls_last(), F.col("customer_id").asc_nulls_last()
    )
    return (
        customers.join(purchase, "customer_id", "left")
        .withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .select("customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state")
    )


DIM_PRODUCTO_COLUMNS = [
    "product_id", "product_category_name", "product_category_name_english",
    "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
    "product_photos_qty",
]


def dim_producto(products: DataFrame, translation: DataFrame) -> DataFrame:
    """The normalised products projected into the product dimension (raw input)."""
    return dim_producto_from_silver(S.silver_products(products, translation))


def dim_producto_from_silver(products: DataFrame) -> DataFrame:
    """The normalised products projected into the product dimension."""
    return products.select(*DIM_PRODUCTO_COLUMNS)


def dim_vendedor(sellers: DataFrame) -> DataFrame:
    """The typed sellers projected into the seller dimension (raw input)."""
    return dim_vendedor_from_silver(S.silver_sellers(sellers))


def dim_vendedor_from_silver(sellers: DataFrame) -> DataFrame:
    """The typed sellers projected into the seller dimension."""
    return sellers.select(
        "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"
    )


def dim_tiempo(
    orders: DataFrame,
    first_day: _dt.date | str | None = None,
    last_day: _dt.date | str | None = None,
) -> DataFrame:
    """Gap-free daily calendar over whole months of the purchase range.

    The range is one global min/max aggregate (a single small row); the
    days are generated from it with ``sequence``, so no table is scanned
    twice and no day depends on an order having been placed on it.
    """
    return dim_tiempo_from_silver(S.silver_orders(orders), first_day, last_day)


def dim_tiempo_from_silver(
    orders: DataFrame,
    first_day: _dt.date | str | None = None,
    last_day: _dt.date | str | None = None,
) -> DataFrame:
    """Gap-free daily calendar over whole months of the typed orders' purchases."""
    rng = orders.agg(
        F.trunc(F.to_date(F.min("order_purchase_timestamp")), "month").alias("lo"),
        F.last_day(F.to_date(F.max("order_purchase_timestamp"))).alias("hi"),
    )
    if first_day is not None:
        rng = rng.withColumn("lo", F.lit(str(first_day)).cast("date"))
    if last_day is not None:
        rng = rng.withColumn("hi", F.lit(str(last_day)).cast("date"))
    days = rng.select(F.explode(F.sequence("lo", "hi")).alias("fecha"))
    cal = calendar_columns(F.col("fecha"))
    return days.select("fecha", *[v.alias(k) for k, v in cal.items()])


def dim_estado_pedido(spark) -> DataFrame:
    """The four milestones and their descriptions."""
    rows = [(m, f"Pedido {m}") for m in MILESTONE_LABELS]
    return spark.createDataFrame(rows, "status_event string, descripcion string")


def order_side(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per order: person, purchase date and current milestone.

    Order attributes are reduced to one row per order before the join, so
    a fact row never multiplies; a missing customer row gives a null person.
    """
    cust = customers.select("customer_id", "customer_unique_id")
    return order_attributes(orders).join(cust, "customer_id", "left").select(
        "order_id", "customer_unique_id", "fecha_compra", "status_event"
    )


def fct_pedidos(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One fact row per order line (raw input)."""
    return fct_pedidos_from_silver(
        S.silver_order_items(items), S.silver_orders(orders), S.silver_customers(customers)
    )


def fct_pedidos_from_silver(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One fact row per order line with its person, purchase date and milestone.

    Missing parents give nulls, never a dropped row.
    """
    return _lines_with(items, order_side(orders, customers))


def _lines_with(items: DataFrame, side: DataFrame) -> DataFrame:
    return items.join(side, "order_id", "left").select(
        "order_id", "order_item_id", "customer_unique_id", "product_id", "seller_id",
        "fecha_compra", "status_event", "price", "freight_value",
    )


def fct_pagos(payments: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One fact row per payment (raw input)."""
    return fct_pagos_from_silver(
        S.silver_order_payments(payments), S.silver_orders(orders), S.silver_customers(customers)
    )


def fct_pagos_from_silver(payments: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One fact row per payment with the paying person and the purchase date."""
    return _payments_with(payments, order_side(orders, customers))


def _payments_with(payments: DataFrame, side: DataFrame) -> DataFrame:
    return payments.join(side.drop("status_event"), "order_id", "left").select(
        "order_id", "payment_sequential", "customer_unique_id", "fecha_compra",
        "payment_type", "payment_value", "payment_installments",
    )


GOLD_TABLES = [
    "dim_cliente", "dim_producto", "dim_vendedor", "dim_tiempo", "dim_estado_pedido",
    "fct_pedidos", "fct_pagos",
]


def gold_tables(spark, silver: dict[str, DataFrame], side: DataFrame | None = None) -> dict[str, DataFrame]:
    """The five dimensions and two facts built from Silver tables.

    ``side`` is their ``order_side``, if it is already stored.
    """
    orders, cust = silver["silver_orders"], silver["silver_customers"]
    if side is None:
        side = order_side(orders, cust)
    return {
        "dim_cliente": dim_cliente_from_silver(cust, orders),
        "dim_producto": dim_producto_from_silver(silver["silver_products"]),
        "dim_vendedor": dim_vendedor_from_silver(silver["silver_sellers"]),
        "dim_tiempo": dim_tiempo_from_silver(orders),
        "dim_estado_pedido": dim_estado_pedido(spark),
        "fct_pedidos": _lines_with(silver["silver_order_items"], side),
        "fct_pagos": _payments_with(silver["silver_order_payments"], side),
    }


def monthly_category_revenue_from_star(fct: DataFrame, dim_prod: DataFrame) -> DataFrame:
    """Revenue, freight, lines and orders per purchase month and English category.

    Lines with no purchase date or no product are left out.  Lines are
    first reduced per (order, product) so the join to the product dimension
    carries partial sums; hot products then cost one partial row per input
    partition, and the category join stays one-to-one.
    """
    per_product = (
        fct.where(F.col("fecha_compra").isNotNull())
        .withColumns(month_parts(F.col("fecha_compra")))
        .groupBy("anio", "mes", "product_id", "order_id")
        .agg(
            F.count(F.lit(1)).alias("n_items"),
            money_sum("price").alias("revenue"),
            money_sum("freight_value").alias("freight"),
        )
    )
    joined = per_product.join(
        dim_prod.select("product_id", "product_category_name_english"), "product_id"
    )
    return joined.groupBy("anio", "mes", "product_category_name_english").agg(
        F.count_distinct("order_id").alias("n_orders"),
        F.sum("n_items").cast("bigint").alias("n_items"),
        F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
        F.sum("freight").cast("decimal(18,2)").alias("freight"),
    )


def monthly_category_revenue(
    items: DataFrame, orders: DataFrame, products: DataFrame, translation: DataFrame,
) -> DataFrame:
    """The star query from raw input, building only the fact columns it reads."""
    bought = orders.groupBy("order_id").agg(
        F.to_date(F.min(parse_timestamp("order_purchase_timestamp"))).alias("fecha_compra"))
    return monthly_category_revenue_from_star(
        S.silver_order_items(items).join(bought, "order_id"), dim_producto(products, translation)
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the dimensions, over the source tables registered as
# views under their names.

DIM_CLIENTE_SQL = """
WITH purchase AS (
  SELECT customer_id,
         max(CASE WHEN regexp_full_match(order_purchase_timestamp,
                  '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END) AS purchase
  FROM src_orders GROUP BY customer_id
),
ranked AS (
  SELECT c.*, row_number() OVER (PARTITION BY c.customer_unique_id
                                 ORDER BY p.purchase DESC NULLS LAST, c.customer_id ASC NULLS LAST) AS rn
  FROM src_customers c LEFT JOIN purchase p ON c.customer_id = p.customer_id
)
SELECT customer_unique_id,
       CASE WHEN regexp_full_match(customer_zip_code_prefix, '[+-]?[0-9]+')
            THEN TRY_CAST(customer_zip_code_prefix AS INTEGER) END AS customer_zip_code_prefix,
       customer_city, customer_state
FROM ranked WHERE rn = 1
"""

_ORDER_SIDE_SQL = """
WITH order_side AS (
  SELECT o.order_id, c.customer_unique_id, CAST(o.purchase AS DATE) AS fecha_compra
  FROM (SELECT order_id, min(customer_id) AS customer_id,
               min(CASE WHEN regexp_full_match(order_purchase_timestamp,
                        '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END) AS purchase
        FROM src_orders GROUP BY order_id) o
  LEFT JOIN src_customers c ON o.customer_id = c.customer_id
)
"""

FCT_PAGOS_SQL = _ORDER_SIDE_SQL + r"""
SELECT p.order_id,
       CASE WHEN regexp_full_match(p.payment_sequential, '[+-]?[0-9]+')
            THEN TRY_CAST(p.payment_sequential AS INTEGER) END AS payment_sequential,
       s.customer_unique_id, s.fecha_compra, p.payment_type,
       CASE WHEN regexp_full_match(p.payment_value,
                 '[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)|NaN')
            THEN TRY_CAST(p.payment_value AS DOUBLE) END AS payment_value,
       CASE WHEN regexp_full_match(p.payment_installments, '[+-]?[0-9]+')
            THEN TRY_CAST(p.payment_installments AS INTEGER) END AS payment_installments
FROM src_order_payments p LEFT JOIN order_side s ON p.order_id = s.order_id
"""

DIM_PRODUCTO_SQL = "SELECT " + ", ".join(DIM_PRODUCTO_COLUMNS) + " FROM (" + S.SILVER_PRODUCTS_SQL + ")"

DIM_VENDEDOR_SQL = S.SILVER_SELLERS_SQL
