"""Keys and links judged batch by batch, with an index of the ids seen so far.

Whether a key repeats, or a line has its order, depends only on the records of the
same orders and reviews.  So a batch changes the counts of the full checks by what
its own orders and reviews add to them: they are judged without the batch and with
it, and the difference is added to the stored counts.  The feed is never read again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercantil.contracts import DATED_TABLES, JUDGED_TABLE, PRIMARY_KEYS, SNAPSHOT_TABLES
from mercantil.operators import quality as Q
from mercantil.operators import silver as S
from mercantil.plans import versions as V
from mercantil.plans.incremental import among, without
from mercantil.plans.workspace import computed, concurrently

COUNTS = "key_counts"
SUBJECT = ["table_name", "rule", "subject"]
#: What the index keeps of each record; of orders it keeps the typed row, as equal copies count once.
ID_COLUMNS = {
    "src_order_items": ["order_id", "order_item_id", "product_id", "seller_id"],
    "src_order_payments": ["order_id", "payment_sequential"],
    "src_order_reviews": ["review_id", "order_id", "review_score", "review_answer_timestamp", "review_creation_date"],
}
LAYOUTS = {t: V.Layout(PRIMARY_KEYS[JUDGED_TABLE[t]], "'all'") for t in DATED_TABLES} | {COUNTS: V.Layout(SUBJECT, "'all'")}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _counts(ids: dict[str, DataFrame], elsewhere: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """The key and link checks over some records; ``elsewhere`` are other orders that their reviews name."""
    rows = {JUDGED_TABLE[t]: df for t, df in ids.items()}
    rows["silver_orders"] = rows["silver_orders"].distinct()
    rows["silver_order_reviews"] = S.latest_review_scores(ids["src_order_reviews"])
    linked = rows | {"silver_orders": rows["silver_orders"].unionByName(elsewhere)}
    return Q.check_primary_key(rows, list(rows)).unionByName(Q.check_foreign_keys(linked | parents))


def check_arrivals(spark: SparkSession, root: str, arrived: dict[str, DataFrame],
                   snapshots: dict[str, DataFrame]) -> DataFrame:
    """The report of all key and link checks once ``arrived`` has joined the records seen before.

    ``arrived`` holds new records of the four dated tables; the index under ``root``
    begins with the first batch.  ``snapshots`` are the undated tables, which come whole
    and are judged whole; customers, products and sellers must be the same each time.
    A batch takes effect once: a run that fails leaves index and counts as they were.
    """
    version = V.current_version(spark, root)
    new = computed({"src_orders": S.silver_orders(arrived["src_orders"]),
                    **{t: arrived[t].select(columns) for t, columns in ID_COLUMNS.items()}})
    seen = V.read_version(spark, version) or {t: df.limit(0) for t, df in new.items()}
    both = {t: seen[t].unionByName(new[t]) for t in new}

    orders = computed({"ids": _union([df.select("order_id") for df in new.values()]).distinct()})["ids"]
    reviews = computed({"ids": among(both["src_order_reviews"], orders).select("review_id").distinct()})["ids"]
    groups = {t: reviews if t == "src_order_reviews" else orders for t in new}
    before = computed({t: among(seen[t], ids) for t, ids in groups.items()})
    after = {t: before[t].unionByName(new[t]) for t in new}
    named = without(after["src_order_reviews"].select("order_id").distinct(), orders)
    elsewhere = computed({"orders": among(seen["src_orders"], named).distinct()})["orders"]

    parents = Q.silver_tables(arrived | snapshots)
    parents = {JUDGED_TABLE[t]: parents[JUDGED_TABLE[t]] for t in SNAPSHOT_TABLES}
    changes = [_counts(after, elsewhere, parents),
               _counts(before, elsewhere, parents).withColumn("n_violations", -F.col("n_violations"))]
    if COUNTS in seen:
        changes.append(seen[COUNTS])
    counts = _union(changes).groupBy(SUBJECT).agg(F.sum("n_violations").alias("n_violations"))
    counts = computed({COUNTS: counts})[COUNTS]

    def stored(table: str) -> V.Table:
        known = version.tables.get(table, V.Table(new[table].schema.json(), {}))
        return V.with_rows(root, table, known, new[table], LAYOUTS[table])

    tables = dict(zip(new, concurrently(stored, list(new))))
    V.commit(spark, root, version, tables | {COUNTS: V.write_table(counts, root, COUNTS, LAYOUTS[COUNTS])})
    whole = [t for t in parents if t != "silver_geolocation_agg"]
    return counts.unionByName(Q.check_primary_key(parents, whole))
