"""Query jobs: each reads the source tables from a folder and returns a DataFrame.

Every job has the signature ``job(spark, folder) -> DataFrame``; it reads
the whole source tables it needs (as all-text columns) and applies the
operators of ``mercantil.operators``.  Only small summaries reach the driver:
check reports, landed days and row counts.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercantil.contracts import SNAPSHOT_TABLES, SOURCE_COLUMNS
from mercantil.operators import backlog as K
from mercantil.operators import bronze as B
from mercantil.operators import buyers as U
from mercantil.operators import forecast as H
from mercantil.operators import gold as G
from mercantil.operators import profiling as P
from mercantil.operators import quality as Q
from mercantil.operators import reports as R
from mercantil.operators import reviews as W
from mercantil.operators import silver as S
from mercantil.operators.faults import gate_violation_rows as gate_rows
from mercantil.operators.faults import rejects_by_arrival_day as rejects_by_day
from mercantil.plans import incremental as N
from mercantil.plans import landing as L
from mercantil.plans import layers as Y
from mercantil.plans import summaries as M
from mercantil.plans.key_index import check_arrivals
from mercantil.plans.workspace import computed, new_run_dir
from mercantil.sources.tables import read_as_delivered, read_csv, read_source, read_sources
from mercantil.streaming.history import stream_status_history as _stream_history
from mercantil.streaming.orders import stream_bronze_orders as _stream_orders


def _t(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_source(spark, folder, f"src_{n}") for n in names]


# ---------------------------------------------------------------- reports

def revenue_by_state_month(spark, folder):
    """Order-line revenue and buyers per customer state and purchase month."""
    return R.revenue_by_state_month(*_t(spark, folder, "order_items", "orders", "customers"))


def seller_monthly_sales(spark, folder):
    """Per seller and month: orders, lines, revenue, freight and late orders."""
    return R.seller_monthly_sales(*_t(spark, folder, "order_items", "orders"))


def late_delivery_by_seller_state(spark, folder):
    """Delivered orders and late share per seller state and purchase month."""
    return R.late_delivery_by_seller_state(*_t(spark, folder, "order_items", "orders", "sellers"))


def payment_type_mix(spark, folder):
    """Payments per purchase month and payment type."""
    return R.payment_type_mix(*_t(spark, folder, "order_payments", "orders"))


def order_value_reconciliation(spark, folder):
    """Per order, line value plus freight against payments."""
    return R.order_value_reconciliation(*_t(spark, folder, "order_items", "order_payments", "orders"))


def delivery_delay_by_state(spark, folder):
    """Delivery time and lateness per customer state."""
    return R.delivery_delay_by_state(*_t(spark, folder, "orders", "customers"))


def review_score_by_delivery(spark, folder):
    """Review score distribution by delivery outcome."""
    return R.review_score_by_delivery(*_t(spark, folder, "order_reviews", "orders"))


def customer_cohort_retention(spark, folder):
    """Monthly first-purchase cohorts and their repeat buyers."""
    return R.customer_cohort_retention(*_t(spark, folder, "orders", "customers"))


def daily_status_snapshot(spark, folder):
    """Orders at each milestone at the end of every calendar day."""
    return R.daily_status_snapshot(*_t(spark, folder, "orders"))


def milestone_lag_quantiles(spark, folder):
    """Approximate quantiles of the milestone lags per purchase month."""
    return R.milestone_lag_quantiles(*_t(spark, folder, "orders"))


def approx_distinct_buyers_by_month(spark, folder):
    """Approximate distinct buyers per purchase month."""
    return R.approx_distinct_buyers_by_month(*_t(spark, folder, "orders", "customers"))


def top_products_by_category(spark, folder):
    """Top five products by revenue per English category."""
    return R.top_products_by_category(*_t(spark, folder, "order_items", "products", "category_translation"))


def seller_customer_distance(spark, folder):
    """Customer-to-seller distance beside the freight of each line."""
    return R.seller_customer_distance(
        *_t(spark, folder, "order_items", "orders", "customers", "sellers", "geolocation")
    )


def customer_value(spark, folder):
    """Recency, frequency and money spent per person."""
    return U.customer_value(*_t(spark, folder, "orders", "customers", "order_payments"))


def repeat_buyer_zip_moves(spark, folder):
    """Repeat buyers per month, and those who had moved since."""
    return U.repeat_buyer_zip_moves(*_t(spark, folder, "orders", "customers"))


def category_freight_share(spark, folder):
    """Freight as a share of line value per category and month."""
    return U.category_freight_share(
        *_t(spark, folder, "order_items", "orders", "products", "category_translation"))


def order_status_at_shipping_limit(spark, folder):
    """Each line's order milestone at the seller's shipping deadline."""
    return U.order_status_at_shipping_limit(*_t(spark, folder, "order_items", "orders"))


def seller_review_scores(spark, folder):
    """Number and mean score of the reviews of each seller's orders."""
    return U.seller_review_scores(*_t(spark, folder, "order_reviews", "order_items"))


def products_bought_together(spark, folder):
    """Pairs of products sharing an order, with their lift."""
    return U.products_bought_together(*_t(spark, folder, "order_items"))


def city_directory(spark, folder):
    """One entry per city, merging its spellings."""
    return U.city_directory(*_t(spark, folder, "customers", "sellers", "geolocation"))


def seller_dispatch_backlog(spark, folder):
    """Orders waiting for hand-over, and overdue ones, per seller and day."""
    return K.seller_dispatch_backlog(*_t(spark, folder, "order_items", "orders"))


def review_terms(spark, folder):
    """Words and word pairs of reviews, with how many bad reviews use them."""
    return W.review_terms(*_t(spark, folder, "order_reviews"))


def order_status_at_review(spark, folder):
    """Each review's order milestone at the time the review was asked for."""
    return W.order_status_at_review(*_t(spark, folder, "order_reviews", "orders"))


# Deliveries before this day teach the registered forecast.
FORECAST_FROM = _dt.date(2021, 1, 1)


def delivery_forecast(spark, folder, from_day=FORECAST_FROM, work_dir=None):
    """Learn delivery times before a day, store the model, and forecast every order with it."""
    facts = H.order_facts(*_t(spark, folder, "orders", "order_items", "customers", "sellers"))
    model = f"{work_dir or new_run_dir(spark, 'delivery_forecast')}/model"
    H.learn_delivery_days(facts, from_day).coalesce(1).write.parquet(model)
    is_test = F.col("purchase") >= F.lit(from_day).cast("timestamp_ntz")
    return H.forecast_delivery_days(facts, spark.read.parquet(model)).select(
        "order_id", is_test.alias("is_test"), "actual_days", "predicted_days")


# ---------------------------------------------------------------- gold

def dim_cliente(spark, folder):
    return G.dim_cliente(*_t(spark, folder, "customers", "orders"))


def dim_producto(spark, folder):
    return G.dim_producto(*_t(spark, folder, "products", "category_translation"))


def dim_vendedor(spark, folder):
    return G.dim_vendedor(*_t(spark, folder, "sellers"))


def dim_tiempo(spark, folder):
    return G.dim_tiempo(*_t(spark, folder, "orders"))


def fct_pedidos(spark, folder):
    return G.fct_pedidos(*_t(spark, folder, "order_items", "orders", "customers"))


def fct_pagos(spark, folder):
    return G.fct_pagos(*_t(spark, folder, "order_payments", "orders", "customers"))


def monthly_category_revenue(spark, folder):
    """Flagship star query: revenue per purchase month and English category."""
    return G.monthly_category_revenue(
        *_t(spark, folder, "order_items", "orders", "products", "category_translation")
    )


# ---------------------------------------------------------------- silver

def parse_order_timestamps(spark, folder):
    return S.parse_order_timestamps(*_t(spark, folder, "orders"))


def silver_orders(spark, folder):
    return S.silver_orders(*_t(spark, folder, "orders"))


def silver_order_items(spark, folder):
    return S.silver_order_items(*_t(spark, folder, "order_items"))


def silver_order_payments(spark, folder):
    return S.silver_order_payments(*_t(spark, folder, "order_payments"))


def silver_order_reviews(spark, folder):
    return S.silver_order_reviews(*_t(spark, folder, "order_reviews"))


def silver_customers(spark, folder):
    return S.silver_customers(*_t(spark, folder, "customers"))


def silver_products(spark, folder):
    return S.silver_products(*_t(spark, folder, "products", "category_translation"))


def silver_sellers(spark, folder):
    return S.silver_sellers(*_t(spark, folder, "sellers"))


def silver_geolocation_agg(spark, folder):
    return S.silver_geolocation_agg(*_t(spark, folder, "geolocation"))


def silver_category_translation(spark, folder):
    return S.silver_category_translation(*_t(spark, folder, "category_translation"))


def order_status_events(spark, folder):
    return S.order_status_events(S.silver_orders(*_t(spark, folder, "orders")))


def silver_order_status_history(spark, folder):
    return S.silver_order_status_history(S.silver_orders(*_t(spark, folder, "orders")))


def current_order_status(spark, folder):
    return S.current_order_status(S.silver_orders(*_t(spark, folder, "orders")))


# The probe instant of the registered as-of query: the end of 2020-06-30.
AS_OF_PROBE = "2020-06-30"


def order_status_as_of(spark, folder, as_of=AS_OF_PROBE):
    hist = S.silver_order_status_history(S.silver_orders(*_t(spark, folder, "orders")))
    return S.order_status_as_of(hist, as_of)


def geo_enrich_customers(spark, folder):
    return S.geo_enrich_customers(*_t(spark, folder, "customers", "geolocation"))


def geo_enrich_sellers(spark, folder):
    return S.geo_enrich_sellers(*_t(spark, folder, "sellers", "geolocation"))


# ---------------------------------------------------------------- profiling

def _all(spark, folder):
    return read_sources(spark, folder)


def source_file_inventory(spark, folder):
    """The landed source files and their sizes in bytes.

    A table stored as a folder lists its part files.  The ``binaryFile`` source
    selects only path and length, so no file content is read.
    """
    tables = f"{folder}/{{{','.join(SOURCE_COLUMNS)}}}.{{parquet,csv}}"
    return spark.read.format("binaryFile").option("recursiveFileLookup", True).load(tables).select(
        F.element_at(F.split("path", "/"), -1).alias("source_file"),
        F.col("length").cast("bigint").alias("size_bytes"),
    )


def _delivered(spark, folder):
    return {t: read_as_delivered(spark, folder, t) for t in SOURCE_COLUMNS}


def strip_header_bom(spark, folder):
    return P.strip_header_bom(spark, _delivered(spark, folder))


def scan_csv(spark, folder):
    """Inferred types and sizes of the columns of a feed of CSV exports."""
    return P.text_profile({t: read_csv(spark, f"{folder}/{t}.csv") for t in SOURCE_COLUMNS})


def table_profile(spark, folder):
    return P.table_profile(spark, _delivered(spark, folder))


def key_uniqueness(spark, folder):
    return P.key_uniqueness(_all(spark, folder))


def fk_orphan_counts(spark, folder):
    return P.fk_orphan_counts(_all(spark, folder))


def untranslated_categories(spark, folder):
    return P.untranslated_categories(*_t(spark, folder, "products", "category_translation"))


def status_counts(spark, folder):
    return P.status_counts(*_t(spark, folder, "orders"))


def timestamp_profile(spark, folder):
    return P.timestamp_profile(*_t(spark, folder, "orders"))


def nulls_by_status(spark, folder):
    return P.nulls_by_status(*_t(spark, folder, "orders"))


def zip_fanout(spark, folder):
    return P.zip_fanout(*_t(spark, folder, "geolocation"))


def top_zip_prefixes(spark, folder):
    return P.top_zip_prefixes(*_t(spark, folder, "geolocation"))


def missing_category_count(spark, folder):
    return P.missing_category_count(*_t(spark, folder, "products"))


def profile_sources(spark, folder):
    return P.profile_sources(spark, _all(spark, folder))


# ---------------------------------------------------------------- quality

def check_required_columns(spark, folder):
    return Q.check_required_columns(spark, _all(spark, folder))


def check_not_null(spark, folder):
    return Q.check_not_null(_all(spark, folder))


def check_primary_key(spark, folder):
    sources = _all(spark, folder)
    return Q.check_primary_key(Q.with_exact_keys(Q.silver_tables(sources), sources))


def check_foreign_keys(spark, folder):
    return Q.check_foreign_keys(Q.silver_tables(_all(spark, folder)))


def check_parseable(spark, folder):
    return Q.check_parseable(_all(spark, folder))


def check_measure_ranges(spark, folder):
    return Q.check_measure_ranges(Q.silver_tables(_all(spark, folder)))


def check_status_nulls(spark, folder):
    return Q.check_status_nulls(S.silver_orders(*_t(spark, folder, "orders")))


def check_history(spark, folder):
    return Q.check_history(S.silver_order_status_history(S.silver_orders(*_t(spark, folder, "orders"))))


def _gold(spark, folder):
    return G.gold_tables(spark, Y.build_silver(_all(spark, folder)))


def check_fact_foreign_keys(spark, folder):
    """Each fact is judged on several links, so its keys, and no more, are computed once."""
    gold = _gold(spark, folder)
    keys = {fact: gold[fact].select(*[col for f, col, _ in Q.FACT_LINKS if f == fact]) for fact in Q.FACT_GRAIN}
    return Q.check_fact_foreign_keys(gold | computed(keys | {"dim_cliente": gold["dim_cliente"].select(Q.DIM_KEY["dim_cliente"])}))


def check_fact_grain(spark, folder):
    return Q.check_fact_grain(_gold(spark, folder))


def check_fact_measures(spark, folder):
    return Q.check_fact_measures(_gold(spark, folder))


def fail_fast_gate(spark, folder):
    """The Silver gate over the given tables: the report if clean, else an error."""
    report, _ = Y.gate_silver(spark, _all(spark, folder))
    return report


def gate_violation_rows(spark, folder):
    """The records behind the violations that the Silver gate counts."""
    sources = _all(spark, folder)
    return gate_rows(sources, Q.silver_tables(sources))


def rejects_by_arrival_day(spark, folder):
    """Rejected records per source table, reason and arrival day."""
    return rejects_by_day(_all(spark, folder))


def feed_profile_by_range(spark, folder, ranges=None, work_dir=None):
    """Store a summary of every arrival day, then profile ranges of days from the summaries alone."""
    work_dir = work_dir or new_run_dir(spark, "feed_profile")
    M.store_summaries(_all(spark, folder), work_dir)
    return M.profile_ranges(spark, work_dir, ranges)


# ---------------------------------------------------------------- bronze

def bronze_orders(spark, folder):
    return B.bronze_orders(*_t(spark, folder, "orders"))


def bronze_order_reviews(spark, folder):
    return B.bronze_order_reviews(*_t(spark, folder, "order_reviews"))


def bronze_order_items(spark, folder):
    return B.bronze_order_items(*_t(spark, folder, "order_items", "orders"))


def bronze_order_payments(spark, folder):
    return B.bronze_order_payments(*_t(spark, folder, "order_payments", "orders"))


def batch_hash(spark, folder):
    """Fingerprint of every arrival-day batch of re-emitted orders."""
    return B.batch_hash(B.bronze_orders(*_t(spark, folder, "orders")))


# Load time stamped on the rows of the registered landing runs.
LOAD_TIME = _dt.datetime(2021, 7, 1, 6, 0, 0)
# The arrival day of the registered one-day landing and the registered backfill range.
LANDING_DAY = _dt.date(2020, 11, 24)
BACKFILL_RANGE = (_dt.date(2020, 11, 1), _dt.date(2020, 11, 30))


def ingest_day(spark, folder, day=LANDING_DAY, loaded_at=LOAD_TIME, raw_dir=None):
    """Land one arrival day into a raw layer (a fresh run folder unless given)."""
    raw_dir = raw_dir or new_run_dir(spark, "raw")
    return L.ingest_day(spark, folder, raw_dir, day, loaded_at)


def backfill_range(spark, folder, first_day=BACKFILL_RANGE[0], last_day=BACKFILL_RANGE[1],
                   loaded_at=LOAD_TIME, raw_dir=None):
    """Land every arrival day of a range into a raw layer in one job."""
    raw_dir = raw_dir or new_run_dir(spark, "raw")
    return L.backfill_range(spark, folder, raw_dir, first_day, last_day, loaded_at)


def bronze_snapshot_load(spark, folder, day=BACKFILL_RANGE[1], loaded_at=LOAD_TIME, raw_dir=None):
    """Copy the five snapshots whole into a raw layer."""
    raw_dir = raw_dir or new_run_dir(spark, "raw")
    return L.bronze_snapshot_load(spark, folder, raw_dir, day, loaded_at)


def stream_bronze_orders(spark, folder, work_dir=None):
    """Stream the landed order files into an append-only raw sink; read the sink."""
    return _stream_orders(spark, folder, work_dir or new_run_dir(spark, "stream_orders"))


def stream_status_history(spark, folder, work_dir=None):
    """Stream the landed order files into the stored status history; read the history."""
    return _stream_history(spark, folder, work_dir or new_run_dir(spark, "stream_status_history"))


def arrival_day_range(spark, folder) -> tuple[_dt.date, _dt.date]:
    """First and last arrival day of the feed: one small aggregate of the orders."""
    days = B.bronze_orders(*_t(spark, folder, "orders")).agg(
        F.min(B.DAY).alias("lo"), F.max(B.DAY).alias("hi")
    ).first()
    return days["lo"], days["hi"]


def land_feed(spark, folder, raw_dir, loaded_at=LOAD_TIME):
    """Land every arrival day of the feed (its whole date span) into ``raw_dir``.

    A feed that lacks a contract column is rejected before anything is landed.
    Without any dated order only the null day is landed.
    """
    Q.fail_fast_gate(Q.check_required_columns(spark, _all(spark, folder)))
    lo, hi = arrival_day_range(spark, folder)
    if lo is None:
        return L.land_days(spark, folder, raw_dir, [], loaded_at, snapshot_day=loaded_at.date())
    return L.backfill_range(spark, folder, raw_dir, lo, hi, loaded_at)


# ---------------------------------------------------------------- layers

def promote_silver(spark, folder, work_dir=None):
    """Land the whole feed, then build, gate, write and expose Silver.

    With defects in the feed, the gate raises and no Silver is written.
    """
    work_dir = work_dir or new_run_dir(spark, "promote_silver")
    raw = f"{work_dir}/raw"
    land_feed(spark, folder, raw)
    return Y.promote_silver(spark, raw, f"{work_dir}/silver")


def publish_gold(spark, folder, work_dir=None, through_day=None):
    """Build and gate Silver from the feed, then build, gate and publish the star schema.

    With ``through_day`` only records that had arrived by then are taken, so that a
    star schema can be published from the time before a feed broke.
    """
    work_dir = work_dir or new_run_dir(spark, "publish_gold")
    sources = _all(spark, folder)
    if through_day is not None:
        known = B.first_arrivals(sources)
        sources |= {t: df.where(F.col(B.DAY) <= F.lit(through_day)).drop(B.DAY) for t, df in known.items()}
    _, silver = Y.gate_silver(spark, sources)
    return Y.publish_gold(spark, silver, f"{work_dir}/gold")


# The last raw day the registered layer refresh promotes.
REFRESH_THROUGH = _dt.date(2019, 5, 12)


def refresh_layers(spark, folder, through_day=REFRESH_THROUGH, work_dir=None):
    """Land the feed, then refresh Silver and Gold from raw days up to ``through_day``."""
    work_dir = work_dir or new_run_dir(spark, "refresh_layers")
    raw = f"{work_dir}/raw"
    land_feed(spark, folder, raw)
    return Y.refresh_layers(spark, raw, f"{work_dir}/layers", through_day)


def quarantine_refresh(spark, folder, work_dir=None):
    """Publish Silver and Gold from the valid records and store the rejected ones."""
    work_dir = work_dir or new_run_dir(spark, "quarantine_refresh")
    return Y.quarantine_refresh(spark, _all(spark, folder), work_dir)


# The first day whose records the registered incremental refresh adds.
FIRST_NEW_DAY = _dt.date(2021, 6, 1)


def _before_and_since(sources, first_new_day):
    """The dated records that arrived before a day, or without one, and those that arrived since.

    Both are read many times, so the records are dated once and stored.
    """
    dated = computed(B.first_arrivals(sources))
    is_new = F.coalesce(F.col(B.DAY) >= F.lit(first_new_day), F.lit(False))
    return ({t: df.where(~is_new).drop(B.DAY) for t, df in dated.items()},
            {t: df.where(is_new).drop(B.DAY) for t, df in dated.items()})


def incremental_refresh(spark, folder, first_new_day=FIRST_NEW_DAY, work_dir=None):
    """Publish what arrived before a day, then bring all tables up to date with the rest.

    Records without an arrival day count as known from the start.
    """
    work_dir = work_dir or new_run_dir(spark, "incremental_refresh")
    sources = _all(spark, folder)
    known, new = _before_and_since(sources, first_new_day)
    N.publish_whole(spark, sources | known, work_dir)
    return N.refresh_touched(spark, work_dir, sources, new)


def check_arriving_keys(spark, folder, first_new_day=FIRST_NEW_DAY, work_dir=None):
    """Index what arrived before a day, then judge keys and links anew from the later records alone."""
    work_dir = work_dir or new_run_dir(spark, "check_arriving_keys")
    sources = _all(spark, folder)
    for batch in _before_and_since(sources, first_new_day):
        report = check_arrivals(spark, work_dir, batch, {t: sources[t] for t in SNAPSHOT_TABLES})
    return report
