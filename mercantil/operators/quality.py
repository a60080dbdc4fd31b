"""Quality checks and the fail-fast gate between layers.

Every check returns a report ``(table_name, rule, subject, n_violations)``
with one row per rule and subject, zero counts included, so reports of all
checks can be unioned and compared.  Row-level checks on one table are a
single aggregation pass (one ``count_if`` per subject), reshaped into report
rows with ``inline``; key and link checks are one aggregation or anti-join
each.  Only the gate raises.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercantil.contracts import (
    CONTRACT_COLUMNS,
    FOREIGN_KEYS,
    JUDGED_TABLE,
    MEASURE_RANGES,
    MILESTONE_LABELS,
    PARSED_COLUMNS,
    PRIMARY_KEYS,
    REQUIRED_COLUMNS,
    SILVER_TYPES,
    STATUS_REQUIRES,
)
from mercantil.functions.parse import is_finite
from mercantil.operators import silver as S
from mercantil.operators.silver import _PARSERS

REPORT_SCHEMA = "table_name string, rule string, subject string, n_violations bigint"


class QualityGateError(RuntimeError):
    """Raised by the gate when any check reports a violation.

    ``report`` holds the rows (table_name, rule, subject, n_violations)
    with a non-zero count.
    """

    def __init__(self, report: list[tuple]):
        self.report = report
        lines = ", ".join(f"{t}.{r}[{s}]={n}" for t, r, s, n in report)
        super().__init__(f"quality gate rejected the batch: {lines}")


def _report(df: DataFrame, table: str, rule: str, counts: dict[str, Column]) -> DataFrame:
    """One aggregation pass computing ``counts``; one report row per subject."""
    agg = df.agg(*[c.alias(f"_c{i}") for i, c in enumerate(counts.values())])
    mapped = {s: F.col(f"_c{i}") for i, s in enumerate(counts)}
    rows = F.array(*[
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(rule).alias("rule"),
            F.lit(s).alias("subject"),
            F.coalesce(c, F.lit(0)).cast("bigint").alias("n_violations"),
        )
        for s, c in mapped.items()
    ])
    return agg.select(F.inline(rows))


def _union(reports: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, reports)


def _static(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, REPORT_SCHEMA)


# ---------------------------------------------------------------- Bronze -> Silver

def check_required_columns(spark: SparkSession, sources: dict[str, DataFrame]) -> DataFrame:
    """Flag contract columns missing from each incoming table (schema only, no scan)."""
    rows = []
    for table, cols in CONTRACT_COLUMNS.items():
        present = set(sources[table].columns) if table in sources else set()
        rows += [(JUDGED_TABLE[table], "required_column", c, 0 if c in present else 1) for c in cols]
    return _static(spark, rows)


def null_faults(table: str) -> dict[str, Column]:
    """Per required column of source ``table``, whether a row lacks it."""
    return {c: F.col(c).isNull() for c in REQUIRED_COLUMNS[table]}


def parse_faults(table: str) -> dict[str, Column]:
    """Per typed column of source ``table``, whether its text is present but doesn't convert."""
    return {c: F.col(c).isNotNull() & _PARSERS[k](F.col(c)).isNull()
            for c, k in PARSED_COLUMNS.get(table, {}).items()}


def _counted(faults: dict[str, Column]) -> dict[str, Column]:
    return {subject: F.count_if(fault) for subject, fault in faults.items()}


def check_not_null(sources: dict[str, DataFrame]) -> DataFrame:
    """Raw nulls in required columns; empty or blank text is not null."""
    return _union([
        _report(sources[t], JUDGED_TABLE[t], "not_null", _counted(null_faults(t))) for t in REQUIRED_COLUMNS if t in sources
    ])


def check_parseable(sources: dict[str, DataFrame]) -> DataFrame:
    """Raw values that are present but do not convert to their declared type."""
    return _union([
        _report(sources[t], JUDGED_TABLE[t], "parseable", _counted(parse_faults(t))) for t in PARSED_COLUMNS if t in sources
    ])


def silver_tables(sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The typed, deduplicated Silver tables built from raw sources."""
    return {
        "silver_orders": S.silver_orders(sources["src_orders"]),
        "silver_order_items": S.silver_order_items(sources["src_order_items"]),
        "silver_order_payments": S.silver_order_payments(sources["src_order_payments"]),
        "silver_order_reviews": S.silver_order_reviews(sources["src_order_reviews"]),
        "silver_customers": S.silver_customers(sources["src_customers"]),
        "silver_products": S.silver_products(sources["src_products"], sources["src_category_translation"]),
        "silver_sellers": S.silver_sellers(sources["src_sellers"]),
        "silver_geolocation_agg": S.silver_geolocation_agg(sources["src_geolocation"]),
        "silver_category_translation": S.silver_category_translation(sources["src_category_translation"]),
    }


def with_exact_keys(silver: dict[str, DataFrame], sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """``silver`` with lines and payments as delivered, whose numbered keys compare as text.

    Typed, two different numbers that don't parse would both be null and look alike.
    """
    return {**silver, "silver_order_items": sources["src_order_items"],
            "silver_order_payments": sources["src_order_payments"]}


def check_primary_key(silver: dict[str, DataFrame], tables: list[str] | None = None) -> DataFrame:
    """Distinct key values still on more than one row after the documented dedup.

    A null key part counts as a value (grouping keeps nulls together).
    """
    out = []
    for t in tables or [x for x in PRIMARY_KEYS if x != "silver_geolocation_agg"]:
        key = PRIMARY_KEYS[t]
        dup = silver[t].groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
        out.append(_report(dup, t, "primary_key", {",".join(key): F.count_if(F.col("_n") > 1)}))
    return _union(out)


def orphan_keys(child: DataFrame, col: str, parent: DataFrame, pcol: str) -> DataFrame:
    """(col, _n): non-null keys of ``child`` that ``parent`` lacks, with their rows.

    Rows are counted per key before the anti-join, so a hot key joins as one row.
    """
    used = child.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    return used.join(parent.select(F.col(pcol).alias(col)), col, "left_anti")


def check_foreign_keys(silver: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-null key matches no parent key."""
    out = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        orphans = orphan_keys(silver[child], col, silver[parent], pcol)
        out.append(_report(orphans, child, "foreign_key", {f"{col}->{parent}": F.sum("_n")}))
    return _union(out)


def _range_violation(c: Column, lo, hi, finite: bool) -> Column:
    bad = F.lit(False)
    if lo is not None:
        bad = bad | (c < lo)
    if hi is not None:
        bad = bad | (c > hi)
    if finite:
        bad = bad | ~is_finite(c)
    return c.isNotNull() & bad


RANGED_TABLES = list(dict.fromkeys(t for t, *_ in MEASURE_RANGES))


def range_faults(table: str, raw: bool = False) -> dict[str, Column]:
    """Per measure of Silver ``table``, whether it is out of range; ``raw`` rows are typed first."""
    return {
        c: _range_violation(_PARSERS[SILVER_TYPES[t][c]](F.col(c)) if raw else F.col(c), lo, hi, finite)
        for t, c, lo, hi, finite in MEASURE_RANGES if t == table
    }


def check_measure_ranges(silver: dict[str, DataFrame]) -> DataFrame:
    """Measures outside their allowed ranges; NaN and infinite amounts fail."""
    return _union([_report(silver[t], t, "measure_range", _counted(range_faults(t))) for t in RANGED_TABLES])


def status_faults(raw: bool = False) -> dict[str, Column]:
    """Per later milestone, whether it is null though the order's status implies it."""
    faults = {}
    for c in ["order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"]:
        needing = [s for s, req in STATUS_REQUIRES.items() if c in req]
        time = _PARSERS["timestamp"](F.col(c)) if raw else F.col(c)
        faults[c] = F.col("order_status").isin(needing) & time.isNull()
    return faults


def check_status_nulls(silver_orders: DataFrame) -> DataFrame:
    """Milestones that are null although the order's status says they happened."""
    return _report(silver_orders, "silver_orders", "status_null", _counted(status_faults()))


def check_history(history: DataFrame) -> DataFrame:
    """Invariants of the status history: labels, row count, current flag."""
    t = "silver_order_status_history"
    per_order = history.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if("is_current").alias("_current"),
        F.count_if(~F.col("status_event").isin(MILESTONE_LABELS)).alias("_bad_label"),
        F.count_if(F.col("is_current") != F.col("valid_to").isNull()).alias("_bad_open"),
    )
    counts = {
        "known_label": F.sum("_bad_label"),
        "max_rows": F.count_if(F.col("_rows") > 4),
        "current_when_open": F.sum("_bad_open"),
        "one_current": F.count_if(F.col("_current") != 1),
    }
    agg = per_order.agg(*[c.alias(k) for k, c in counts.items()])
    return agg.select(F.inline(F.array(*[
        F.struct(
            F.lit(t).alias("table_name"), F.lit(k).alias("rule"), F.lit("order_id").alias("subject"),
            F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias("n_violations"),
        )
        for k in counts
    ])))


def silver_checks(spark: SparkSession, sources: dict[str, DataFrame], silver: dict[str, DataFrame] | None = None) -> DataFrame:
    """Every Bronze-to-Silver check, unioned into one report.

    The checks name the contract's columns: judge ``check_required_columns`` first.
    """
    silver = silver or silver_tables(sources)
    history = silver.get("silver_order_status_history")
    if history is None:
        history = S.silver_order_status_history(silver["silver_orders"])
    return _union([
        check_required_columns(spark, sources),
        check_not_null(sources),
        check_primary_key(with_exact_keys(silver, sources)),
        check_foreign_keys(silver),
        check_parseable(sources),
        check_measure_ranges(silver),
        check_status_nulls(silver["silver_orders"]),
        check_history(history),
    ])


# ---------------------------------------------------------------- Silver -> Gold

FACT_LINKS = [
    ("fct_pedidos", "customer_unique_id", "dim_cliente"),
    ("fct_pedidos", "product_id", "dim_producto"),
    ("fct_pedidos", "seller_id", "dim_vendedor"),
    ("fct_pedidos", "fecha_compra", "dim_tiempo"),
    ("fct_pedidos", "status_event", "dim_estado_pedido"),
    ("fct_pagos", "customer_unique_id", "dim_cliente"),
    ("fct_pagos", "fecha_compra", "dim_tiempo"),
]
FACT_GRAIN = {
    "fct_pedidos": ["order_id", "order_item_id"],
    "fct_pagos": ["order_id", "payment_sequential"],
}
DIM_KEY = {
    "dim_cliente": "customer_unique_id",
    "dim_producto": "product_id",
    "dim_vendedor": "seller_id",
    "dim_tiempo": "fecha",
    "dim_estado_pedido": "status_event",
}
FACT_MEASURES = [
    ("fct_pedidos", "price", 0, None, True),
    ("fct_pedidos", "freight_value", 0, None, True),
    ("fct_pagos", "payment_value", 0, None, True),
    ("fct_pagos", "payment_installments", 1, None, False),
]


def check_fact_foreign_keys(gold: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose dimension key is null or matches no dimension row, counted per key first."""
    out = []
    for fact, col, dim in FACT_LINKS:
        used = gold[fact].groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
        miss = used.join(gold[dim].select(F.col(DIM_KEY[dim]).alias(col)), col, "left_anti")
        out.append(_report(miss, fact, "fact_foreign_key", {f"{col}->{dim}": F.sum("_n")}))
    return _union(out)


def check_fact_grain(gold: dict[str, DataFrame]) -> DataFrame:
    """Grain values repeated in either fact; null parts count as values."""
    out = []
    for fact, key in FACT_GRAIN.items():
        dup = gold[fact].groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
        out.append(_report(dup, fact, "fact_grain", {",".join(key): F.count_if(F.col("_n") > 1)}))
    return _union(out)


def check_fact_measures(gold: dict[str, DataFrame]) -> DataFrame:
    """The measure ranges applied again to the facts."""
    by_table: dict[str, dict[str, Column]] = {}
    for t, c, lo, hi, finite in FACT_MEASURES:
        by_table.setdefault(t, {})[c] = F.count_if(_range_violation(F.col(c), lo, hi, finite))
    return _union([_report(gold[t], t, "fact_measure", counts) for t, counts in by_table.items()])


def gold_checks(gold: dict[str, DataFrame]) -> DataFrame:
    """Every Silver-to-Gold check, unioned into one report."""
    return _union([check_fact_foreign_keys(gold), check_fact_grain(gold), check_fact_measures(gold)])


# ---------------------------------------------------------------- gate

def fail_fast_gate(report: DataFrame) -> DataFrame:
    """Return the report if every count is zero; otherwise raise.

    The report is a few dozen rows, so collecting it is the one small
    action that decides the layer; it runs before anything is written.
    """
    rows = [tuple(r) for r in report.collect()]
    bad = [r for r in rows if (r[3] or 0) > 0]
    if bad:
        raise QualityGateError(sorted(bad, key=lambda r: (r[0], r[1], r[2])))
    return report.sparkSession.createDataFrame(rows, REPORT_SCHEMA)
