"""Mixing sources to target weights by repeating documents.

Each source gets a target number of words and a rate, the target over its size.
A document is taken ``floor(rate)`` times, and once more with a probability
equal to the fraction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import broadcast_if_small, checkpointed, corpus_table

WORD = r"[^\\x20\\x09-\\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
DRAWS = 32


def document_sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size, rows): words of each document, 0 for a null text; equal rows are counted."""
    size = F.expr(f"coalesce(regexp_count(text, '{WORD}'), 0)").cast("long")
    return docs.select("doc_id", "source", size.alias("size")).groupBy("doc_id", "source", "size").agg(
        F.count("*").alias("rows"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """(source, source_size, target): the sizes of all sources shared out by weight.

    Sources in code-point order, a null one last, take the weights in turn.
    No target exceeds ``MOST_REPEATS`` times its source; what is beyond goes to the
    others by weight.  Sources are filled in the order in which they reach that
    limit, so one pass over the few rows of this table settles all targets.
    """
    listed = ", ".join(map(str, weights))
    sources = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    return sizes.sparkSession.sql(f"""
        WITH weighted AS (
            SELECT *, element_at(array({listed}),
                                 cast((row_number() OVER (ORDER BY source NULLS LAST) - 1) % {len(weights)} + 1 AS int)) AS weight
            FROM {{sources}}),
        shares AS (
            SELECT *, (sum(source_size) OVER () - {MOST_REPEATS} * (sum(source_size) OVER (upto) - source_size))
                      / (sum(weight) OVER () - (sum(weight) OVER (upto) - weight)) AS share,
                   row_number() OVER (upto) AS place
            FROM weighted
            WINDOW upto AS (ORDER BY source_size / weight, source NULLS LAST ROWS UNBOUNDED PRECEDING)),
        settled AS (
            SELECT *, min_by(share, if({MOST_REPEATS} * source_size >= share * weight, place, NULL)) OVER () AS level
            FROM shares)
        SELECT source, source_size, cast(least(coalesce(level * weight, {MOST_REPEATS} * source_size), {MOST_REPEATS} * source_size) AS double) AS target
        FROM settled""", sources=sources)


def mixing_plan(docs: DataFrame, seed: int = 0) -> DataFrame:
    """(doc_id, source, size, rows, source_size, target, copies) for each distinct document row.

    A few long documents can carry a small source far from its target by mere
    chance.  So the chance copies of a source are drawn with ``DRAWS`` different
    hash seeds, and the draw whose words come closest to the target counts.
    Reruns give the same plan.  An empty source is taken once, with no words.
    """
    sizes = checkpointed(document_sizes(docs))
    targets = broadcast_if_small(source_targets(sizes).withColumnRenamed("source", "_of").withColumn(
        "_rate", F.expr(f"if(source_size > 0, least(target / source_size, {MOST_REPEATS}), 1)")))
    planned = sizes.join(targets, F.col("source").eqNullSafe(F.col("_of")))
    drawn = lambda draw: F.expr(f"(pmod(xxhash64(doc_id, size, {seed}, {draw}), 1048576) / 1048576 < _rate - floor(_rate))").cast("int")
    words = F.col("size") * F.col("rows")
    misses = [F.abs(F.sum(words * (F.floor("_rate") + drawn(k))) - F.first("target")) for k in range(DRAWS)]
    best = broadcast_if_small(planned.groupBy("_of").agg(F.array(*misses).alias("_misses")).selectExpr(
        "_of AS _drawn_for", "cast(array_position(_misses, array_min(_misses)) - 1 AS int) AS _draw"))
    chosen = planned.join(best, F.col("_of").eqNullSafe(F.col("_drawn_for")))
    return chosen.select("doc_id", "source", "size", "rows", "source_size", "target",
                         (F.floor("_rate") + drawn("_draw")).cast("int").alias("copies"))


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The documents, each as many times as the mix takes it, with all their columns.

    Rows that are equal in id, source and size are taken equally often.
    """
    plan = mixing_plan(docs, seed).where("copies > 0").select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size"), F.col("copies").alias("_copies"))
    size = F.expr(f"coalesce(regexp_count(text, '{WORD}'), 0)")
    same = (docs["doc_id"].eqNullSafe(F.col("_id")) & docs["source"].eqNullSafe(F.col("_source")) & (size == F.col("_size")))
    return docs.join(plan, same).withColumn("_copy", F.explode(F.expr("sequence(1, _copies)"))).select(
        *(docs[c] for c in docs.columns))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document; equal rows give a row each."""
    plan = mixing_plan(corpus_table(spark, folder, "documents"))
    return plan.withColumn("_row", F.explode(F.expr("sequence(1, rows)"))).selectExpr("doc_id", "size", "source_size", "target", "size * copies AS taken", "source", "copies")
