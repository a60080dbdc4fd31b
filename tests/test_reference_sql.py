"""Each query against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from mercantil import jobs
from mercantil.operators import bronze, buyers, gold, profiling, reports, silver

from tests.conftest import assert_same_rows, duck, rows

CASES = [
    (jobs.revenue_by_state_month, reports.REVENUE_BY_STATE_MONTH_SQL),
    (jobs.payment_type_mix, reports.PAYMENT_TYPE_MIX_SQL),
    (jobs.order_value_reconciliation, reports.ORDER_VALUE_RECONCILIATION_SQL),
    (jobs.daily_status_snapshot, reports.DAILY_STATUS_SNAPSHOT_SQL),
    (jobs.seller_monthly_sales, reports.SELLER_MONTHLY_SALES_SQL),
    (jobs.delivery_delay_by_state, reports.DELIVERY_DELAY_BY_STATE_SQL),
    (jobs.late_delivery_by_seller_state, reports.LATE_DELIVERY_BY_SELLER_STATE_SQL),
    (jobs.monthly_category_revenue, reports.MONTHLY_CATEGORY_REVENUE_SQL),
    (jobs.silver_order_reviews, silver.SILVER_ORDER_REVIEWS_SQL),
    (jobs.review_score_by_delivery, reports.REVIEW_SCORE_BY_DELIVERY_SQL),
    (jobs.top_products_by_category, reports.TOP_PRODUCTS_BY_CATEGORY_SQL),
    (jobs.customer_cohort_retention, reports.CUSTOMER_COHORT_RETENTION_SQL),
    (jobs.status_counts, profiling.STATUS_COUNTS_SQL),
    (jobs.zip_fanout, profiling.ZIP_FANOUT_SQL),
    (jobs.top_zip_prefixes, profiling.TOP_ZIP_PREFIXES_SQL),
    (jobs.missing_category_count, profiling.MISSING_CATEGORY_COUNT_SQL),
    (jobs.untranslated_categories, profiling.UNTRANSLATED_CATEGORIES_SQL),
    (jobs.key_uniqueness, profiling.KEY_UNIQUENESS_SQL),
    (jobs.fk_orphan_counts, profiling.FK_ORPHAN_COUNTS_SQL),
    (jobs.bronze_orders, bronze.BRONZE_ORDERS_SQL),
    (jobs.bronze_order_reviews, bronze.BRONZE_ORDER_REVIEWS_SQL),
    (jobs.bronze_order_items, bronze.BRONZE_ORDER_ITEMS_SQL),
    (jobs.bronze_order_payments, bronze.BRONZE_ORDER_PAYMENTS_SQL),
    (jobs.silver_geolocation_agg, silver.SILVER_GEOLOCATION_AGG_SQL),
    (jobs.silver_products, silver.SILVER_PRODUCTS_SQL),
    (jobs.silver_orders, silver.SILVER_ORDERS_SQL),
    (jobs.silver_order_items, silver.SILVER_ORDER_ITEMS_SQL),
    (jobs.silver_order_payments, silver.SILVER_ORDER_PAYMENTS_SQL),
    (jobs.silver_customers, silver.SILVER_CUSTOMERS_SQL),
    (jobs.silver_sellers, silver.SILVER_SELLERS_SQL),
    (jobs.dim_cliente, gold.DIM_CLIENTE_SQL),
    (jobs.fct_pagos, gold.FCT_PAGOS_SQL),
    (jobs.dim_producto, gold.DIM_PRODUCTO_SQL),
    (jobs.dim_vendedor, gold.DIM_VENDEDOR_SQL),
    (jobs.customer_value, buyers.CUSTOMER_VALUE_SQL),
    (jobs.repeat_buyer_zip_moves, buyers.REPEAT_BUYER_ZIP_MOVES_SQL),
    (jobs.category_freight_share, buyers.CATEGORY_FREIGHT_SHARE_SQL),
    (jobs.order_status_at_shipping_limit, buyers.ORDER_STATUS_AT_SHIPPING_LIMIT_SQL),
    (jobs.seller_review_scores, buyers.SELLER_REVIEW_SCORES_SQL),
    (jobs.products_bought_together, buyers.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (jobs.city_directory, buyers.CITY_DIRECTORY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_reference_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(rows(query(spark, path)), duck(path, sql))


def test_top_zip_prefixes_is_ordered(spark, sf001):
    got = rows(jobs.top_zip_prefixes(spark, sf001).orderBy("rank"))
    assert [r[0] for r in got] == list(range(1, len(got) + 1))
    assert len(got) == 10


def _single_copy_orders(spark, folder):
    from mercantil.operators import silver as S
    from mercantil.sources.tables import read_source

    typed = S.silver_orders(read_source(spark, folder, "src_orders"))
    return typed.groupBy("order_id").count().where("count = 1").select("order_id")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", [
    (jobs.current_order_status, reports.CURRENT_ORDER_STATUS_SQL),
    (jobs.order_status_as_of, reports.ORDER_STATUS_AS_OF_SQL),
], ids=["current_order_status", "order_status_as_of"])
def test_status_queries_on_orders_without_conflicts(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    got = query(spark, path).join(_single_copy_orders(spark, path), "order_id", "left_semi")
    assert_same_rows(rows(got), duck(path, sql))


# Order lines of orders without conflicting copies; for those the milestone is fixed.
FCT_PEDIDOS_SINGLE_COPY_SQL = reports._CANONICAL_ORDERS_SQL.replace("AND purchase IS NOT NULL", "") + """,
single AS (SELECT order_id FROM typed GROUP BY order_id HAVING count(*) = 1),
events AS (
  SELECT order_id, e.label, e.stage, e.ts FROM orders,
    unnest([{'label': 'creado', 'stage': 0, 'ts': purchase},
            {'label': 'aprobado', 'stage': 1, 'ts': approved},
            {'label': 'despachado', 'stage': 2, 'ts': carrier},
            {'label': 'entregado', 'stage': 3, 'ts': delivered}]) AS u(e)
  WHERE e.ts IS NOT NULL
),
last_event AS (SELECT order_id, arg_max(label, (ts, stage)) AS status_event FROM events GROUP BY order_id)
SELECT i.order_id,
       CASE WHEN regexp_full_match(i.order_item_id, '[+-]?[0-9]+') THEN TRY_CAST(i.order_item_id AS INTEGER) END,
       c.customer_unique_id, i.product_id, i.seller_id, CAST(o.purchase AS DATE), l.status_event,
       TRY_CAST(i.price AS DOUBLE), TRY_CAST(i.freight_value AS DOUBLE)
FROM src_order_items i
JOIN single s ON i.order_id = s.order_id
JOIN orders o ON i.order_id = o.order_id
LEFT JOIN src_customers c ON o.customer_id = c.customer_id
LEFT JOIN last_event l ON i.order_id = l.order_id
"""


def test_order_line_fact_on_orders_without_conflicts(spark, sf001):
    got = jobs.fct_pedidos(spark, sf001).join(_single_copy_orders(spark, sf001), "order_id", "left_semi")
    want = duck(sf001, FCT_PEDIDOS_SINGLE_COPY_SQL)
    # Price and freight typing is compared by the Silver order-line test; here the
    # keys, person, purchase date and milestone are.
    assert_same_rows(
        [r[:7] for r in rows(got)], [r[:7] for r in want]
    )
