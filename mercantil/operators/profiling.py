"""Profiles of the raw sources: shape, keys, links, statuses, nulls, fan-out.

These reports describe the feed before any pipeline rule is applied: every
source row counts, repeats included, and values compare as exact text.
Each report is one lazy DataFrame; only the small result reaches the
driver when an action runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercantil.contracts import ORDER_TIMESTAMPS
from mercantil.functions.parse import INT_SHAPE, parse_decimal, parse_timestamp
from mercantil.sources.tables import strip_bom

# Candidate keys tested by key_uniqueness: (table, key columns).
CANDIDATE_KEYS = [
    ("src_orders", ["order_id"]),
    ("src_customers", ["customer_id"]),
    ("src_products", ["product_id"]),
    ("src_sellers", ["seller_id"]),
    ("src_order_reviews", ["review_id"]),
    ("src_category_translation", ["product_category_name"]),
    ("src_order_items", ["order_id", "order_item_id"]),
    ("src_order_payments", ["order_id", "payment_sequential"]),
]

# Links whose orphans are counted: (child table, column, parent table, column).
PROFILE_LINKS = [
    ("src_order_items", "order_id", "src_orders", "order_id"),
    ("src_order_items", "product_id", "src_products", "product_id"),
    ("src_order_items", "seller_id", "src_sellers", "seller_id"),
    ("src_order_payments", "order_id", "src_orders", "order_id"),
    ("src_order_reviews", "order_id", "src_orders", "order_id"),
    ("src_orders", "customer_id", "src_customers", "customer_id"),
    ("src_products", "product_category_name", "src_category_translation", "product_category_name"),
]


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def strip_header_bom(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Each table's column names, in file order, with a leading BOM removed."""
    rows = [
        (t, i + 1, strip_bom(c)) for t, df in tables.items() for i, c in enumerate(df.columns)
    ]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string")


def _inferred_type(values: Column) -> Column:
    # The narrowest type that every non-empty value of a text column has.
    present = values != ""
    whole = values.rlike(INT_SHAPE) & values.try_cast("bigint").isNotNull()
    return (
        F.when(F.count_if(present) == 0, "string")
        .when(F.count_if(present & ~whole) == 0, "bigint")
        .when(F.count_if(present & parse_decimal(values).isNull()) == 0, "double")
        .otherwise("string")
    )


def text_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Inferred type, rows, empty values and characters of each text column, in one pass a table."""
    out = []
    for t, df in tables.items():
        columns = [
            F.struct(
                F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                _inferred_type(F.col(f"`{c}`")).alias("dtype"), F.count(F.lit(1)).alias("n_rows"),
                F.count_if(F.coalesce(F.col(f"`{c}`"), F.lit("")) == "").alias("n_empty"),
                F.coalesce(F.sum(F.length(F.col(f"`{c}`"))), F.lit(0)).cast("bigint").alias("n_chars"),
            ).alias(f"_c{i}")
            for i, c in enumerate(df.columns)
        ]
        out.append(df.agg(*columns).select(F.inline(F.array(*[f"_c{i}" for i in range(len(columns))]))))
    return _union(out)


def table_profile(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Shape and column types of each table: one row per table and column.

    The row counts of all tables are one job each on metadata-friendly
    ``count``; the column list comes from the schema, not the data.
    """
    out = []
    for t, df in tables.items():
        cols = F.array(*[
            F.struct(F.lit(strip_bom(f.name)).alias("column_name"), F.lit(f.dataType.simpleString()).alias("dtype"))
            for f in df.schema.fields
        ])
        out.append(
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(t).alias("table_name"), F.inline(cols), "n_rows",
                F.lit(len(df.columns)).cast("int").alias("n_cols"),
            )
        )
    return _union(out)


def key_uniqueness(tables: dict[str, DataFrame], candidates=CANDIDATE_KEYS) -> DataFrame:
    """Row count against distinct key count for each candidate key.

    A key holding a null still counts as a value: the distinct count is
    taken over grouped keys, where nulls group together.
    """
    out = []
    for t, key in candidates:
        per_key = tables[t].groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
        out.append(per_key.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).alias("n_unique"),
        ).select(
            F.lit(t).alias("table_name"), F.lit(",".join(key)).alias("key_columns"),
            "n_rows", "n_unique", (F.col("n_rows") == F.col("n_unique")).alias("is_key"),
        ))
    return _union(out)


def distinct_keys(df: DataFrame, col: str, alias: str) -> DataFrame:
    """Distinct non-null values of ``col`` renamed to ``alias``."""
    return df.select(F.col(col).alias(alias)).where(F.col(alias).isNotNull()).distinct()


def fk_orphan_counts(tables: dict[str, DataFrame], links=PROFILE_LINKS) -> DataFrame:
    """Distinct non-null child key values that have no parent, per link."""
    out = []
    for child, col, parent, pcol in links:
        orphans = distinct_keys(tables[child], col, "_k").join(
            distinct_keys(tables[parent], pcol, "_k"), "_k", "left_anti"
        )
        out.append(orphans.agg(F.count(F.lit(1)).alias("n_orphans")).select(
            F.lit(f"{child}.{col}").alias("child"), F.lit(f"{parent}.{pcol}").alias("parent"),
            "n_orphans",
        ))
    return _union(out)


def untranslated_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Distinct non-null product categories with no row in the lookup (exact text)."""
    return distinct_keys(products, "product_category_name", "product_category_name").join(
        distinct_keys(translation, translation.columns[0], "product_category_name"),
        "product_category_name", "left_anti",
    )


def sort_by_count(df: DataFrame, count_col: str, key: str) -> DataFrame:
    """Order by descending count, ties by key ascending (nulls last)."""
    return df.orderBy(F.col(count_col).desc(), F.col(key).asc_nulls_last())


def status_counts(orders: DataFrame) -> DataFrame:
    """Order rows per raw status (null its own group), largest first."""
    return sort_by_count(
        orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("n")), "n", "order_status"
    )


def timestamp_profile(orders: DataFrame, cols: list[str] = ORDER_TIMESTAMPS) -> DataFrame:
    """Null count, null share, min and max of each parsed timestamp, in one pass."""
    parsed = orders.select([parse_timestamp(c).alias(c) for c in cols])
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"_n{i}"),
            F.min(c).alias(f"_lo{i}"),
            F.max(c).alias(f"_hi{i}"),
        ]
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_n{i}").cast("bigint").alias("n_null"),
            F.try_divide(F.col(f"_n{i}"), F.col("_rows")).cast("double").alias("null_rate"),
            F.col(f"_lo{i}").alias("lo"),
            F.col(f"_hi{i}").alias("hi"),
        )
        for i, c in enumerate(cols)
    ])
    return parsed.agg(*aggs).select(F.inline(rows))


def nulls_by_status(orders: DataFrame, cols: list[str] = ORDER_TIMESTAMPS) -> DataFrame:
    """Rows and null (or invalid) timestamps per raw status, largest first."""
    g = orders.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(parse_timestamp(c).isNull()).alias(f"{c}_nulos") for c in cols],
    )
    return sort_by_count(g, "n", "order_status")


def zip_fanout(geolocation: DataFrame) -> DataFrame:
    """Points per zip prefix (as text), largest first.

    A plain grouped count: the prefix holding a tenth of all points is
    combined map-side, one partial count per input partition.
    """
    g = geolocation.groupBy("geolocation_zip_code_prefix").agg(F.count(F.lit(1)).alias("n_puntos"))
    return sort_by_count(g, "n_puntos", "geolocation_zip_code_prefix")


def top_zip_prefixes(geolocation: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` prefixes with the most points, ranked 1..k (ties by prefix).

    ``orderBy().limit()`` plans as a TakeOrderedAndProject: each task keeps
    its own top ``k``, so only ``k`` rows per task cross the network.
    """
    g = geolocation.groupBy("geolocation_zip_code_prefix").agg(F.count(F.lit(1)).alias("n_puntos"))
    top = g.orderBy(F.col("n_puntos").desc(), F.col("geolocation_zip_code_prefix").asc_nulls_last()).limit(k)
    # Ranking k rows: a single-partition window over at most k rows.
    w = Window.orderBy(F.col("n_puntos").desc(), F.col("geolocation_zip_code_prefix").asc_nulls_last())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "geolocation_zip_code_prefix", "n_puntos")


def missing_category_count(products: DataFrame) -> DataFrame:
    """Products with no category against all products (blank text is not null)."""
    return products.agg(
        F.count_if(F.col("product_category_name").isNull()).alias("n_null"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def profile_sources(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Every profile of the exploration at once, as (report, key, metric, value) rows.

    The individual profiles have different shapes; this job stacks them
    into one long table of text values, so one action produces the whole
    exploration and the rows can be stored or diffed between feeds.
    """
    def long(name: str, df: DataFrame, key_cols: list[str]) -> DataFrame:
        metrics = [c for c in df.columns if c not in key_cols]
        key = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("<null>")) for c in key_cols]) if key_cols else F.lit("")
        return df.select(
            F.lit(name).alias("report"), key.alias("key"),
            F.inline(F.array(*[
                F.struct(F.lit(m).alias("metric"), F.col(m).cast("string").alias("value"))
                for m in metrics
            ])),
        )

    o = tables["src_orders"]
    parts = [
        long("table_profile", table_profile(spark, tables), ["table_name", "column_name"]),
        long("key_uniqueness", key_uniqueness(tables), ["table_name", "key_columns"]),
        long("fk_orphan_counts", fk_orphan_counts(tables), ["child", "parent"]),
        long("status_counts", status_counts(o), ["order_status"]),
        long("timestamp_profile", timestamp_profile(o), ["column_name"]),
        long("nulls_by_status", nulls_by_status(o), ["order_status"]),
        long("zip_fanout", zip_fanout(tables["src_geolocation"]), ["geolocation_zip_code_prefix"]),
        long("missing_category_count", missing_category_count(tables["src_products"]), []),
        untranslated_categories(tables["src_products"], tables["src_category_translation"]).select(
            F.lit("untranslated_categories").alias("report"),
            F.col("product_category_name").alias("key"),
            F.lit("present").alias("metric"), F.lit("true").alias("value"),
        ),
    ]
    return _union(parts)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the profiles return, over the source tables
# registered as views under their names; the tests compare each profile
# with its statement.

STATUS_COUNTS_SQL = """
SELECT order_status, count(*) AS n
FROM src_orders GROUP BY order_status
"""

ZIP_FANOUT_SQL = """
SELECT geolocation_zip_code_prefix, count(*) AS n_puntos
FROM src_geolocation GROUP BY geolocation_zip_code_prefix
"""

TOP_ZIP_PREFIXES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_puntos DESC, geolocation_zip_code_prefix) AS INTEGER) AS rank,
       geolocation_zip_code_prefix, n_puntos
FROM (SELECT geolocation_zip_code_prefix, count(*) AS n_puntos
      FROM src_geolocation GROUP BY geolocation_zip_code_prefix)
ORDER BY n_puntos DESC, geolocation_zip_code_prefix
LIMIT 10
"""

MISSING_CATEGORY_COUNT_SQL = """
SELECT count(*) FILTER (WHERE product_category_name IS NULL) AS n_null, count(*) AS n_rows
FROM src_products
"""

UNTRANSLATED_CATEGORIES_SQL = """
SELECT DISTINCT product_category_name FROM src_products
WHERE product_category_name IS NOT NULL
  AND product_category_name NOT IN (
      SELECT product_category_name FROM src_category_translation
      WHERE product_category_name IS NOT NULL)
"""

KEY_UNIQUENESS_SQL = """
WITH k(table_name, key_columns, n_rows, n_unique) AS (
  SELECT 'src_orders', 'order_id', (SELECT count(*) FROM src_orders),
         (SELECT count(*) FROM (SELECT DISTINCT order_id FROM src_orders))
  UNION ALL SELECT 'src_customers', 'customer_id', (SELECT count(*) FROM src_customers),
         (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM src_customers))
  UNION ALL SELECT 'src_products', 'product_id', (SELECT count(*) FROM src_products),
         (SELECT count(*) FROM (SELECT DISTINCT product_id FROM src_products))
  UNION ALL SELECT 'src_sellers', 'seller_id', (SELECT count(*) FROM src_sellers),
         (SELECT count(*) FROM (SELECT DISTINCT seller_id FROM src_sellers))
  UNION ALL SELECT 'src_order_reviews', 'review_id', (SELECT count(*) FROM src_order_reviews),
         (SELECT count(*) FROM (SELECT DISTINCT review_id FROM src_order_reviews))
  UNION ALL SELECT 'src_category_translation', 'product_category_name',
         (SELECT count(*) FROM src_category_translation),
         (SELECT count(*) FROM (SELECT DISTINCT product_category_name FROM src_category_translation))
  UNION ALL SELECT 'src_order_items', 'order_id,order_item_id', (SELECT count(*) FROM src_order_items),
         (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM src_order_items))
  UNION ALL SELECT 'src_order_payments', 'order_id,payment_sequential', (SELECT count(*) FROM src_order_payments),
         (SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential FROM src_order_payments))
)
SELECT table_name, key_columns, n_rows, n_unique, n_rows = n_unique AS is_key FROM k
"""

FK_ORPHAN_COUNTS_SQL = """
WITH links(child, parent, n_orphans) AS (
  SELECT 'src_order_items.order_id', 'src_orders.order_id',
    (SELECT count(DISTINCT order_id) FROM src_order_items
     WHERE order_id NOT IN (SELECT order_id FROM src_orders WHERE order_id IS NOT NULL))
  UNION ALL SELECT 'src_order_items.product_id', 'src_products.product_id',
    (SELECT count(DISTINCT product_id) FROM src_order_items
     WHERE product_id NOT IN (SELECT product_id FROM src_products WHERE product_id IS NOT NULL))
  UNION ALL SELECT 'src_order_items.seller_id', 'src_sellers.seller_id',
    (SELECT count(DISTINCT seller_id) FROM src_order_items
     WHERE seller_id NOT IN (SELECT seller_id FROM src_sellers WHERE seller_id IS NOT NULL))
  UNION ALL SELECT 'src_order_payments.order_id', 'src_orders.order_id',
    (SELECT count(DISTINCT order_id) FROM src_order_payments
     WHERE order_id NOT IN (SELECT order_id FROM src_orders WHERE order_id IS NOT NULL))
  UNION ALL SELECT 'src_order_reviews.order_id', 'src_orders.order_id',
    (SELECT count(DISTINCT order_id) FROM src_order_reviews
     WHERE order_id NOT IN (SELECT order_id FROM src_orders WHERE order_id IS NOT NULL))
  UNION ALL SELECT 'src_orders.customer_id', 'src_customers.customer_id',
    (SELECT count(DISTINCT customer_id) FROM src_orders
     WHERE customer_id NOT IN (SELECT customer_id FROM src_customers WHERE customer_id IS NOT NULL))
  UNION ALL SELECT 'src_products.product_category_name', 'src_category_translation.product_category_name',
    (SELECT count(DISTINCT product_category_name) FROM src_products
     WHERE product_category_name NOT IN (
       SELECT product_category_name FROM src_category_translation WHERE product_category_name IS NOT NULL))
)
SELECT child, parent, n_orphans FROM links
"""
