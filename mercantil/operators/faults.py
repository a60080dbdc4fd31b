"""The records behind the quality checks: listing them, and setting them aside.

Both use the conditions that the checks count, so a listed or rejected record is
one that a check would have reported.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercantil.contracts import (
    DATED_TABLES,
    FOREIGN_KEYS,
    JUDGED_TABLE,
    PARSED_COLUMNS,
    PRIMARY_KEYS,
    REQUIRED_COLUMNS,
    SNAPSHOT_TABLES,
)
from mercantil.operators import quality as Q
from mercantil.operators import silver as S
from mercantil.operators.bronze import DAY, first_arrivals
from mercantil.plans.workspace import computed, concurrently

SOURCE_OF_SILVER = {judged: source for source, judged in JUDGED_TABLE.items()}


def _record_key(table: str) -> Column:
    # A null part leaves its place empty, so later parts keep theirs.
    return F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in PRIMARY_KEYS[table]])


def _listed(df: DataFrame, table: str, rule: str, faults: dict[str, Column]) -> DataFrame:
    """One row per record of ``df`` and fault it has."""
    rows = F.array_compact(F.array(*[
        F.when(fault, F.struct(
            F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(subject).alias("subject"),
            _record_key(table).alias("record_key"), F.col(subject).cast("string").alias("value")))
        for subject, fault in faults.items()
    ]))
    return df.select(F.inline(rows))


def gate_violation_rows(sources: dict[str, DataFrame], silver: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rule, subject, record_key, value) per violation the Silver gate counts.

    A repeated key is one row, with the number of its records as value.
    """
    exact = Q.with_exact_keys(silver, sources)
    out = [_listed(sources[t], JUDGED_TABLE[t], "not_null", Q.null_faults(t)) for t in REQUIRED_COLUMNS]
    out += [_listed(sources[t], JUDGED_TABLE[t], "parseable", Q.parse_faults(t)) for t in PARSED_COLUMNS]
    for t in Q.RANGED_TABLES:
        as_delivered = exact[t] is not silver[t]
        out.append(_listed(exact[t], t, "measure_range", Q.range_faults(t, raw=as_delivered)))
    out.append(_listed(silver["silver_orders"], "silver_orders", "status_null", Q.status_faults()))
    for t, key in PRIMARY_KEYS.items():
        if t != "silver_geolocation_agg":
            repeated = exact[t].groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
            out.append(repeated.select(
                F.lit(t).alias("table_name"), F.lit("primary_key").alias("rule"), F.lit(",".join(key)).alias("subject"),
                _record_key(t).alias("record_key"), F.col("_n").cast("string").alias("value")))
    for child, col, parent, pcol in FOREIGN_KEYS:
        orphans = Q.orphan_keys(exact[child], col, silver[parent], pcol).select(col)
        out.append(exact[child].join(orphans, col, "left_semi").select(
            F.lit(child).alias("table_name"), F.lit("foreign_key").alias("rule"),
            F.lit(f"{col}->{parent}").alias("subject"), _record_key(child).alias("record_key"),
            F.col(col).alias("value")))
    return reduce(DataFrame.unionByName, out)


def _row_reasons(table: str) -> Column:
    """The names of the row rules that a record of source ``table`` fails."""
    judged = JUDGED_TABLE[table]
    rules = {
        "not_null": Q.null_faults(table), "parseable": Q.parse_faults(table),
        "measure_range": Q.range_faults(judged, raw=True),
        "status_null": Q.status_faults(raw=True) if table == "src_orders" else {},
    }
    return F.array_compact(F.array(*[
        F.when(fault, F.lit(f"{rule}[{subject}]")) for rule, faults in rules.items() for subject, fault in faults.items()
    ]))


def _repeated(rows: DataFrame, key: list[str]) -> DataFrame:
    return rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(*key)


def judge(table: str, rows: DataFrame, kept: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with ``_reasons``, the rules and links each fails, and the repeated keys of the rest.

    Links and keys are compared on their own columns, and the few at fault are stored
    before whole records are marked with them, so that those need no shuffle.
    """
    judged = rows.withColumn("_reasons", _row_reasons(table))
    links = {col: (parent, pcol) for child, col, parent, pcol in FOREIGN_KEYS if child == JUDGED_TABLE[table]}
    orphans = computed({
        col: Q.orphan_keys(rows, col, kept[SOURCE_OF_SILVER[parent]], pcol).select(F.col(col).alias("_orphan"))
        for col, (parent, pcol) in links.items()})
    for col, (parent, _) in links.items():
        judged = judged.join(orphans[col], F.col(col) == F.col("_orphan"), "left").withColumn(
            "_reasons", F.when(F.col("_orphan").isNotNull(),
                               F.array_append("_reasons", F.lit(f"foreign_key[{col}->{parent}]")))
            .otherwise(F.col("_reasons"))).drop("_orphan")
    if table in ("src_geolocation", "src_order_reviews"):
        return judged  # reduced to one row per key later
    key = PRIMARY_KEYS[JUDGED_TABLE[table]]
    good = judged.where(F.size("_reasons") == 0)
    if table == "src_orders":  # equal copies are no fault, so those of repeated orders are compared in full
        copied = computed({"copied": _repeated(good, key)})["copied"]
        good = S.silver_orders(good.join(copied, key, "left_semi"))
    repeated = computed({"repeated": _repeated(good, key)})["repeated"].select(
        *[F.col(c).alias(f"_key_{c}") for c in key])
    same = reduce(Column.__and__, [F.col(c) == F.col(f"_key_{c}") for c in key])
    return judged.join(repeated, same, "left").withColumn(
        "_reasons", F.when((F.size("_reasons") == 0) & F.col(f"_key_{key[0]}").isNotNull(),
                           F.array(F.lit(f"primary_key[{','.join(key)}]")))
        .otherwise(F.col("_reasons"))).drop(*repeated.columns)


def _rejected(table: str, judged: DataFrame) -> DataFrame:
    record = [F.col(f"`{c}`") for c in judged.columns if c != "_reasons"]
    return judged.where(F.size("_reasons") > 0).select(
        F.lit(table).alias("source_table"), F.col("_reasons").alias("reasons"), F.to_json(F.struct(*record)).alias("record"))


def split(judged: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """The records of judged tables without any fault, and a table of the others."""
    kept = {t: rows.where(F.size("_reasons") == 0).drop("_reasons") for t, rows in judged.items()}
    return kept, reduce(DataFrame.unionByName, [_rejected(t, rows) for t, rows in judged.items()])


def judged_sources(sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All source tables with ``_reasons``, why each record is rejected (empty for a good one).

    Parents are judged first, since a record whose parent is rejected has none:
    snapshots, then orders, then lines, payments and reviews.
    """
    judged: dict[str, DataFrame] = {}
    for wave in (SNAPSHOT_TABLES, DATED_TABLES[:1], DATED_TABLES[1:]):
        kept = {t: rows.where(F.size("_reasons") == 0) for t, rows in judged.items()}
        judged |= computed(dict(zip(wave, concurrently(lambda t: judge(t, sources[t], kept), wave))))
    return judged


def set_aside(sources: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """The records that pass every Silver rule, and a table of those that don't.

    Rejected records are (source_table, reasons, record), the record as JSON, repeats included.
    """
    return split(judged_sources(sources))


def rejects_by_arrival_day(sources: dict[str, DataFrame]) -> DataFrame:
    """(table_name, reason, dia_simulado, n_rejected): rejected records per rule they break and day they first arrived.

    A record counts once under each of its rules, however many columns break it; the
    day is null for undated tables and for records without a valid date.  Only rejected
    records are dated, and only their orders are read for it.
    """
    rejected = computed({t: rows.where(F.size("_reasons") > 0) for t, rows in judged_sources(sources).items()})
    of_orders = rejected["src_order_items"].select("order_id").unionByName(rejected["src_order_payments"].select("order_id"))
    orders = sources["src_orders"].join(of_orders, "order_id", "left_semi")
    undated = {t: rejected[t].withColumn(DAY, F.lit(None).cast("date")) for t in SNAPSHOT_TABLES}
    rule = F.array_distinct(F.transform("_reasons", lambda reason: F.substring_index(reason, "[", 1)))
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(t).alias("table_name"), F.explode(rule).alias("reason"), DAY)
        for t, rows in (undated | first_arrivals(rejected, orders)).items()
    ]).groupBy("table_name", "reason", DAY).agg(F.count("*").alias("n_rejected"))
