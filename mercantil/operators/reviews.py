"""What customers write in reviews, and where their orders stood when they were asked."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercantil.contracts import MILESTONES, MILESTONE_LABELS
from mercantil.functions.parse import parse_timestamp
from mercantil.functions.text import plain_text
from mercantil.operators import silver as S
from mercantil.operators.asof import as_of_join


def review_terms(reviews: DataFrame) -> DataFrame:
    """(term, n_reviews, n_bad, avg_score) of every word and pair of successive words in reviews.

    Words are runs of letters whatever their case and accents.  A review counts once
    for each of its terms; bad ones have a score of 1 or 2.  Reviews without a message
    or a score from 1 to 5 are left out.
    """
    words = F.filter(F.split(plain_text("review_comment_message"), r"\P{L}+"), lambda w: w != "")
    rated = S.silver_order_reviews(reviews).where("review_score BETWEEN 1 AND 5 AND review_comment_message IS NOT NULL")
    terms = "array_distinct(concat(words, transform(slice(words, 2, size(words)), (w, i) -> concat(words[i], ' ', w))))"
    return (
        rated.select("review_score", words.alias("words"))
        .select("review_score", F.explode(F.expr(terms)).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("n_reviews"), F.count_if(F.col("review_score") <= 2).alias("n_bad"),
             F.avg("review_score").alias("avg_score"))
    )


def order_status_at_review(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """(review_id, order_id, review_creation_date, status_event, since): what had happened when a review was asked for.

    One row per raw review row.  The status is the order's last milestone at that
    time, null if there was none; a customer asked before delivery rates the wait.
    """
    typed = S.parse_order_timestamps(orders)
    first = typed.groupBy("order_id").agg(*[F.min(ts).alias(ts) for _, ts in MILESTONES])
    events = reduce(DataFrame.unionByName, [
        first.select("order_id", F.lit(label).alias("status_event"), F.col(ts).alias("since")) for label, ts in MILESTONES])
    stage = F.array_position(F.array(*map(F.lit, MILESTONE_LABELS)), F.col("status_event"))
    asked = reviews.select("review_id", "order_id", parse_timestamp("review_creation_date").alias("review_creation_date"))
    return as_of_join(asked, events, "order_id", "review_creation_date", "since", stage).select(
        "review_id", "order_id", "review_creation_date", "event.status_event", "event.since")


# ---------------------------------------------------------------- reference SQL
# The same results in DuckDB, over the source tables registered as views.

_EARLIEST = ", ".join(
    f"min(CASE WHEN regexp_full_match({ts}, '\\d{{4}}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d') "
    f"THEN try_strptime({ts}, '%Y-%m-%d %H:%M:%S') END) AS {label}" for label, ts in MILESTONES)

ORDER_STATUS_AT_REVIEW_SQL = f"""
WITH earliest AS (SELECT order_id, {_EARLIEST} FROM src_orders GROUP BY order_id),
events AS (UNPIVOT earliest ON {", ".join(MILESTONE_LABELS)} INTO NAME status_event VALUE since),
asked AS (
  SELECT row_number() OVER () AS n, review_id, order_id,
         CASE WHEN regexp_full_match(review_creation_date, '\\d{{4}}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d')
              THEN try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') END AS at
  FROM src_order_reviews)
SELECT a.review_id, a.order_id, a.at AS review_creation_date,
       arg_max(e.status_event, (e.since, list_position({MILESTONE_LABELS}, e.status_event))) AS status_event,
       max(e.since) AS since
FROM asked a LEFT JOIN events e ON a.order_id = e.order_id AND e.since <= a.at
GROUP BY a.n, a.review_id, a.order_id, a.at
"""

REVIEW_TERMS_SQL = S.LAST_REVIEW_SQL_PREFIX + r""",
rated AS (
  SELECT row_number() OVER () AS n, review_score,
         list_filter(regexp_split_to_array(lower(strip_accents(review_comment_message)), '\P{L}+'), lambda w: w <> '') AS words
  FROM last_reviews WHERE review_score BETWEEN 1 AND 5 AND review_comment_message IS NOT NULL),
terms AS (
  SELECT DISTINCT n, review_score, unnest(words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS term
  FROM rated)
SELECT term, count(*) AS n_reviews, count(*) FILTER (review_score <= 2) AS n_bad, avg(review_score) AS avg_score
FROM terms GROUP BY term
"""
