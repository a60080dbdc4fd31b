"""Facts, the calendar and the fact checks on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from mercantil.contracts import SOURCE_COLUMNS
from mercantil.operators import gold as G
from mercantil.operators import quality as Q

from tests.conftest import rows


def table(spark, name: str, data: list[tuple]):
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in SOURCE_COLUMNS[name]))


# An order with two milestones, and one whose only time is impossible.
ORDERS = [
    ("o1", "c1", "approved", "2020-01-31 23:59:59", "2020-02-01 00:00:00", None, None, "2020-02-09 00:00:00"),
    ("o2", "c2", "created", "2020-02-30 10:11:12", None, None, None, "2020-03-09 00:00:00"),
]
CUSTOMERS = [("c1", "ana", "1001", "rio", "RJ"), ("c2", "bia", "1002", "rio", "RJ")]
ITEMS = [
    ("o1", "1", "p1", "s1", "2020-02-03 00:00:00", "10.00", "1.00"),
    ("o1", "1", "p1", "s1", "2020-02-03 00:00:00", "-1.00", "1.00"),
    ("o2", "1", "p9", "s1", "2020-02-03 00:00:00", "NaN", "1.00"),
    ("zz", "1", None, "s1", "2020-02-03 00:00:00", "5.00", "1.00"),
]


def facts(spark):
    return G.fct_pedidos(table(spark, "src_order_items", ITEMS), table(spark, "src_orders", ORDERS),
                         table(spark, "src_customers", CUSTOMERS))


def test_order_without_any_valid_time_has_no_milestone(spark):
    got = {r.order_id: (r.customer_unique_id, r.fecha_compra, r.status_event) for r in facts(spark).collect()}
    assert got == {
        "o1": ("ana", dt.date(2020, 1, 31), "aprobado"),
        "o2": ("bia", None, None),
        "zz": (None, None, None),
    }


def test_calendar_covers_whole_months(spark):
    days = {r.fecha: r for r in G.dim_tiempo(table(spark, "src_orders", ORDERS)).collect()}
    assert sorted(days) == [dt.date(2020, 1, d) for d in range(1, 32)]
    assert tuple(days[dt.date(2020, 1, 4)]) == (dt.date(2020, 1, 4), 2020, 1, 4, "sábado", "enero", True)
    assert not days[dt.date(2020, 1, 6)].es_fin_de_semana


def test_fact_checks_count_missing_keys_repeats_and_bad_measures(spark):
    payments = table(spark, "src_order_payments", [("o1", "1", "voucher", "0", "5.00"), ("o1", "2", "voucher", "1", "1")])
    orders, customers = table(spark, "src_orders", ORDERS), table(spark, "src_customers", CUSTOMERS)
    gold = {
        "fct_pedidos": facts(spark),
        "fct_pagos": G.fct_pagos(payments, orders, customers),
        "dim_cliente": G.dim_cliente(customers, orders),
        "dim_producto": spark.createDataFrame([("p1",)], "product_id string"),
        "dim_vendedor": spark.createDataFrame([("s1",)], "seller_id string"),
        "dim_tiempo": G.dim_tiempo(orders),
        "dim_estado_pedido": G.dim_estado_pedido(spark),
    }
    assert sorted(rows(Q.check_fact_foreign_keys(gold))) == [
        ("fct_pagos", "fact_foreign_key", "customer_unique_id->dim_cliente", 0),
        ("fct_pagos", "fact_foreign_key", "fecha_compra->dim_tiempo", 0),
        ("fct_pedidos", "fact_foreign_key", "customer_unique_id->dim_cliente", 1),
        ("fct_pedidos", "fact_foreign_key", "fecha_compra->dim_tiempo", 2),
        ("fct_pedidos", "fact_foreign_key", "product_id->dim_producto", 2),
        ("fct_pedidos", "fact_foreign_key", "seller_id->dim_vendedor", 0),
        ("fct_pedidos", "fact_foreign_key", "status_event->dim_estado_pedido", 2),
    ]
    assert sorted(rows(Q.check_fact_grain(gold))) == [
        ("fct_pagos", "fact_grain", "order_id,payment_sequential", 0),
        ("fct_pedidos", "fact_grain", "order_id,order_item_id", 1),
    ]
    assert {r[2]: r[3] for r in rows(Q.check_fact_measures(gold))} == {
        "price": 2, "freight_value": 0, "payment_value": 0, "payment_installments": 1}
