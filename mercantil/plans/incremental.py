"""Keeping Silver and Gold up to date by redoing only what new records touch.

New records are traced to their orders, and from those to the reviews and people
concerned.  Their records are judged and typed again from the raw layer, compared
with the stored rows, and only rows that differ are written.  The result equals a
refresh of everything with invalid records set aside.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercantil.contracts import DATED_TABLES, JUDGED_TABLE, PRIMARY_KEYS, SNAPSHOT_TABLES
from mercantil.operators import gold as G
from mercantil.operators import quality as Q
from mercantil.operators import silver as S
from mercantil.operators.faults import judge, set_aside, split
from mercantil.plans import versions as V
from mercantil.plans.layers import SILVER_TABLES, gate_silver
from mercantil.plans.workspace import computed, concurrently

REJECTED = "rejected_rows"
#: Months hold what new days touch together; tables without a date are cut by key.
LAYOUTS = {
    "silver_orders": V.month_of("order_purchase_timestamp"),
    "silver_order_items": V.month_of("shipping_limit_date"),
    "silver_order_payments": V.bucket_of("order_id"),
    "silver_order_reviews": V.month_of("review_creation_date"),
    "silver_order_status_history": V.month_of("valid_from"),
    "silver_customers": V.WHOLE, "silver_products": V.WHOLE, "silver_sellers": V.WHOLE,
    "silver_geolocation_agg": V.WHOLE, "silver_category_translation": V.WHOLE,
    "dim_cliente": V.bucket_of("customer_unique_id"), "dim_producto": V.bucket_of("product_id"),
    "dim_vendedor": V.bucket_of("seller_id"), "dim_tiempo": V.WHOLE, "dim_estado_pedido": V.WHOLE,
    "fct_pedidos": V.month_of("fecha_compra"), "fct_pagos": V.month_of("fecha_compra"),
    REJECTED: "source_table",
}
KEYS = {
    **PRIMARY_KEYS, "silver_order_status_history": ["order_id", "status_event"],
    **{table: [key] for table, key in Q.DIM_KEY.items()}, **Q.FACT_GRAIN,
    REJECTED: ["source_table", "record", "copy"],
}
LAYOUTS = {table: V.Layout(KEYS[table], part) for table, part in LAYOUTS.items()}
CHANGE_SCHEMA = "table_name string, n_rows bigint, n_added bigint, n_changed bigint, n_removed bigint"


def _numbered(rejected: DataFrame) -> DataFrame:
    """Rejected records with ``copy``, which tells equal ones apart."""
    equal = Window.partitionBy("source_table", "record").orderBy("source_table")
    return rejected.select("source_table", "reasons", "record", F.row_number().over(equal).alias("copy"))


def publish_whole(spark: SparkSession, sources: dict[str, DataFrame], root: str) -> V.Version:
    """The first version: both layers from the valid records of ``sources``, and the rejected ones."""
    Q.fail_fast_gate(Q.check_required_columns(spark, sources))
    kept, rejected = set_aside(sources)
    _, silver = gate_silver(spark, kept)
    side = computed({"side": G.order_side(silver["silver_orders"], silver["silver_customers"])})["side"]
    gold = computed(G.gold_tables(spark, silver, side))
    Q.fail_fast_gate(Q.gold_checks(gold))
    return V.publish(spark, root, {**silver, **gold, REJECTED: _numbered(rejected)}, LAYOUTS)


def among(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose value of the only column of ``keys`` is one of them; null counts as a value."""
    column = keys.columns[0]
    return rows.join(keys.toDF("_key"), F.col(column).eqNullSafe(F.col("_key")), "left_semi")


def without(rows: DataFrame, keys: DataFrame) -> DataFrame:
    column = keys.columns[0]
    return rows.join(keys.toDF("_key"), F.col(column).eqNullSafe(F.col("_key")), "left_anti")


def touched(sources: dict[str, DataFrame], arrived: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """(order_id) of all records that arrived, and (review_id) of every review with an answer on these orders."""
    orders = reduce(DataFrame.unionByName, [arrived[t].select("order_id") for t in DATED_TABLES]).distinct()
    orders = computed({"orders": orders})["orders"]
    reviews = among(sources["src_order_reviews"], orders).select("review_id").distinct()
    return orders, computed({"reviews": reviews})["reviews"]


def _changed_silver(sources: dict[str, DataFrame], stored: dict[str, DataFrame], orders: DataFrame,
                    reviews: DataFrame) -> dict[str, DataFrame]:
    """The Silver rows and rejected records of the touched orders and reviews, once they pass all checks."""
    parents = {t: stored[JUDGED_TABLE[t]] for t in SNAPSHOT_TABLES}
    judged = computed({"src_orders": judge("src_orders", among(sources["src_orders"], orders), parents)})
    answers = among(sources["src_order_reviews"], reviews)
    # A touched review may also have answers on orders that are not touched.
    elsewhere = among(stored["silver_orders"], without(answers.select("order_id").distinct(), orders))
    valid = judged["src_orders"].where(F.size("_reasons") == 0)
    parents["src_orders"] = valid.select("order_id").unionByName(elsewhere.select("order_id"))
    rows = {t: among(sources[t], orders) for t in ("src_order_items", "src_order_payments")}
    rows["src_order_reviews"] = answers
    kept, rejected = split(judged | computed({t: judge(t, df, parents) for t, df in rows.items()}))

    silver = {
        "silver_orders": S.silver_orders(kept["src_orders"]),
        "silver_order_items": S.silver_order_items(kept["src_order_items"]),
        "silver_order_payments": S.silver_order_payments(kept["src_order_payments"]),
        "silver_order_reviews": S.silver_order_reviews(kept["src_order_reviews"]),
    }
    silver["silver_order_status_history"] = S.silver_order_status_history(silver["silver_orders"])
    silver = computed({**silver, REJECTED: _numbered(rejected)})
    linked = {**stored, **silver, "silver_orders": silver["silver_orders"].unionByName(elsewhere)}
    Q.fail_fast_gate(reduce(DataFrame.unionByName, [
        Q.check_not_null(kept), Q.check_parseable(kept), Q.check_foreign_keys(linked),
        Q.check_primary_key(Q.with_exact_keys(silver, kept), [JUDGED_TABLE[t] for t in DATED_TABLES]),
        Q.check_measure_ranges(silver), Q.check_status_nulls(silver["silver_orders"]),
        Q.check_history(silver["silver_order_status_history"]),
    ]))
    return silver


def _stored_rejects(rejected: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    ids = rejected.withColumn("_ids", F.from_json("record", "order_id string, review_id string"))
    answers = F.col("source_table") == "src_order_reviews"
    of_orders = ids.where(F.col("source_table").isin(DATED_TABLES) & ~answers).withColumn("order_id", F.col("_ids.order_id"))
    of_reviews = ids.where(answers).withColumn("review_id", F.col("_ids.review_id"))
    return among(of_orders, orders).select(rejected.columns).unionByName(among(of_reviews, reviews).select(rejected.columns))


def _changed_gold(stored: dict[str, DataFrame], orders: DataFrame, before: DataFrame,
                  silver: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """The Gold rows of the touched orders and their buyers, once they pass all checks, and these people.

    ``stored`` has the new Silver tables; ``before`` are the touched orders as they were.
    """
    customers, now = stored["silver_customers"], silver["silver_orders"]
    buying = among(customers, now.select("customer_id").unionByName(before.select("customer_id")).distinct())
    people = computed({"people": buying.select("customer_unique_id").distinct()})["people"]
    known = among(customers, people)
    gold = computed({
        "dim_cliente": G.dim_cliente_from_silver(known, among(stored["silver_orders"], known.select("customer_id"))),
        "dim_tiempo": G.dim_tiempo_from_silver(stored["silver_orders"]),
        "fct_pedidos": G.fct_pedidos_from_silver(silver["silver_order_items"], now, buying),
        "fct_pagos": G.fct_pagos_from_silver(silver["silver_order_payments"], now, buying),
    })
    Q.fail_fast_gate(Q.gold_checks({**stored, **gold}))
    return gold, people


def _apply(spark: SparkSession, root: str, version: V.Version, old: dict[str, DataFrame],
           new: dict[str, DataFrame]) -> tuple[V.Version, dict[str, tuple[int, int, int]]]:
    """Commits the rows that differ; per table, how many keys are new, changed and gone."""
    changes = computed({t: V.differences(old[t], new[t], LAYOUTS[t].key) for t in new})

    def count(table: str) -> tuple[int, int, int]:
        return tuple(changes[table].selectExpr(
            "count_if(old IS NULL)", "count_if(old IS NOT NULL AND new IS NOT NULL)", "count_if(new IS NULL)").first())

    counts = dict(zip(new, concurrently(count, list(new))))
    busy = [t for t in new if any(counts[t])]
    if busy:
        tables = concurrently(
            lambda t: V.with_changes(spark, root, t, version.tables[t], changes[t], LAYOUTS[t]), busy)
        version = V.commit(spark, root, version, dict(zip(busy, tables)))
    return version, counts


def refresh_touched(spark: SparkSession, root: str, sources: dict[str, DataFrame],
                    arrived: dict[str, DataFrame]) -> DataFrame:
    """Brings the tables under ``root`` up to date with records that have arrived.

    ``sources`` is the raw feed as it now stands, ``arrived`` the new records of the
    four dated tables, which it includes.  The five snapshots must be those that the
    stored version was made from.  Silver and the rejected records are committed
    first, then all Gold tables at once; nothing is written if a check fails or if no
    row differs.  Returns (table_name, n_rows, n_added, n_changed, n_removed), the
    last three counting keys.
    """
    version = V.current_version(spark, root)
    stored = V.read_version(spark, version)
    orders, reviews = touched(sources, arrived)
    silver = _changed_silver(sources, stored, orders, reviews)
    old = {t: among(stored[t], reviews if t == "silver_order_reviews" else orders) for t in silver if t != REJECTED}
    old[REJECTED] = _stored_rejects(stored[REJECTED], orders, reviews)
    version, counts = _apply(spark, root, version, old, silver)

    gold, people = _changed_gold(V.read_version(spark, version), orders, old["silver_orders"], silver)
    old = {t: among(stored[t], orders) for t in Q.FACT_GRAIN}
    old |= {"dim_cliente": among(stored["dim_cliente"], people), "dim_tiempo": stored["dim_tiempo"]}
    version, more = _apply(spark, root, version, old, gold)
    counts |= more

    names = [*SILVER_TABLES, *G.GOLD_TABLES]
    sizes = concurrently(lambda t: V.read_table(spark, version.tables[t]).count(), names)
    return spark.createDataFrame([(t, n, *counts.get(t, (0, 0, 0))) for t, n in zip(names, sizes)], CHANGE_SCHEMA)
