"""Report pages and catalog jobs: loading, string normalisation, CSV import,
the overview and relational pages, approximate summaries and the
single-customer view.  Each job takes ``(spark, root)``."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import INTEGER_TYPES, is_numeric, thousands
from ..operators import approx, commerce, profile, recommend
from ..session import work_dir
from ..sources import snapshots
from ..sources.catalog import read_catalog, read_table
from ..sources.csv import read_csv_table
from ..sources.loader import load_catalog as load_tables
from ..sources.loader import normalize_strings as normalize
from ..sources.schemas import TABLE_SCHEMAS
from .analytics import translated_items
from .training import load_run, recommendations, run_training
from .recommender import interactions


def load_catalog(spark: SparkSession, root: str, out: str | None = None, fmt: str = "parquet") -> DataFrame:
    return load_tables(spark, root, out or work_dir(spark, "catalog"), fmt)


def normalize_strings(spark: SparkSession, root: str, table: str = "order_reviews",
                      missing_as: str | None = None) -> DataFrame:
    return normalize(read_table(spark, root, table), missing_as)


def read_raw_csv(spark: SparkSession, path: str, table: str = "order_reviews") -> DataFrame:
    """Read a CSV export of a catalog table under its declared schema."""
    return read_csv_table(spark, path, TABLE_SCHEMAS[table])


def approx_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    customers = read_table(spark, root, "shop_customers")
    return approx.approx_distinct(customers, "customer_unique_id", "customers")


def approx_top_values(spark: SparkSession, root: str, table: str = "order_items", column: str = "seller_id",
                      threshold: float = 0.01) -> DataFrame:
    return approx.heavy_hitters(read_table(spark, root, table), column, threshold)


def approx_category_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    rows = translated_items(spark, root).where(F.col("category_display").isNotNull())
    return approx.approx_quantiles(rows, "price", ["category_display"])


def _long(section: str, df: DataFrame, item, value) -> DataFrame:
    return df.select(F.lit(section).alias("section"), item.cast("string").alias("item"),
                     value.cast("double").alias("value"))


def overview_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Headline counts, orders per month and the size of every table, as (section, item, value);
    written as a report table and read back."""
    t = read_catalog(spark, root)
    kpis = commerce.overview_kpis(t["shop_orders"], t["shop_customers"], t["products"], t["sellers"])
    kpi_rows = kpis.select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("item"), F.col(k).cast("double").alias("value"))
        for k in ("orders", "customers", "products", "sellers")])))
    months = commerce.monthly_orders(t["shop_orders"])
    figures = {"rows": F.col("row_count"), "columns": F.col("column_count"), "size_mb": profile.megabytes(F.col("bytes"))}
    tables = profile.catalog_profile(t).select("table_name", F.inline(F.array(*[
        F.struct(F.lit(section).alias("section"), value.cast("double").alias("value")) for section, value in figures.items()])))
    report = (_long("kpi", kpi_rows, F.col("item"), F.col("value"))
              .unionByName(_long("month", months, F.coalesce(F.col("month"), F.lit("none")), F.col("orders")))
              .unionByName(tables.select("section", F.col("table_name").alias("item"), "value")))
    out = out or work_dir(spark, "overview_report")
    snapshots.publish(report, out, note="overview")
    return snapshots.read_current(spark, out)


def _measures(section: str, df: DataFrame, key: str, measures: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    return df.select(F.lit(section).alias("section"), F.col(key).cast("string").alias("item"), F.inline(pairs))


def relational_report(spark: SparkSession, root: str) -> DataFrame:
    """The relational analysis page as one long table (section, item, measure, value)."""
    t = read_catalog(spark, root, ("shop_orders", "shop_customers", "order_payments", "order_reviews",
                                   "order_items", "products", "category_translation"))
    sales = (t["order_items"], t["products"], t["category_translation"])
    payments, reviews = t["order_payments"], t["order_reviews"]
    parts = [
        _measures("orders_by_state", commerce.orders_by_state(t["shop_orders"], t["shop_customers"], 10),
                  "customer_state", ["orders", "rank"]),
        _measures("top_categories", commerce.top_categories(*sales, 15), "category_display", ["items", "rank"]),
        _measures("category_price_stats", commerce.category_price_stats(*sales, 10), "category_display",
                  ["items", "mean_price", "median_price", "min_price", "max_price", "rank"]),
        _measures("category_price_distribution", commerce.category_price_distribution(*sales, 10),
                  "category_display", ["n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"]),
        _measures("payment_mix", commerce.payment_mix(payments), "payment_type", ["payments", "share_pct"]),
        _measures("payment_summary", commerce.payment_summary(payments), "payment_type",
                  ["total_value", "mean_value", "value_count"]),
        _measures("installment_distribution", commerce.installment_distribution(payments, 10),
                  "payment_installments", ["payments", "rank"]),
        _measures("review_score_distribution", commerce.review_score_distribution(reviews), "review_score",
                  ["reviews"]),
        _measures("review_summary", commerce.review_summary(reviews).withColumn("item", F.lit("all")), "item",
                  ["mean_score", "reviews"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _figures(report: str, df: DataFrame, key: str | None = None) -> DataFrame:
    """Every number of ``df`` as a row of its own: report, item, measure, value, label."""
    item = F.coalesce(F.col(key).cast("string"), F.lit("(none)")) if key else F.lit("(all)")
    numbers = []
    for field in df.schema.fields:
        if field.name != key and is_numeric(field.dataType):
            whole = isinstance(field.dataType, INTEGER_TYPES)
            numbers.append(F.struct(
                F.lit(field.name).alias("measure"), F.col(field.name).cast("double").alias("value"),
                (thousands(F.col(field.name)) if whole else F.lit(None).cast("string")).alias("label")))
    return df.select(F.lit(report).alias("report"), item.alias("item"), F.inline(F.array(*numbers)))


def report_from_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the nine CSV exports ``<table>.csv`` of ``root`` and write the overview and
    relational figures of the loaded tables as one report table.

    One row per figure: report, item (``(none)`` for a missing key, ``(all)``
    for totals), measure, value, and for whole numbers a label with thousands
    separators.  ``out`` gets the loaded tables (``catalog``) and the report
    (``report``).  A malformed number or timestamp fails the job before
    anything is committed.
    """
    out = out or work_dir(spark, "csv_report")
    load_tables(spark, root, f"{out}/catalog", "csv")
    t = read_catalog(spark, f"{out}/catalog")
    orders, payments, reviews = t["shop_orders"], t["order_payments"], t["order_reviews"]
    sales = (t["order_items"], t["products"], t["category_translation"])
    parts = [
        _figures("overview_kpis", commerce.overview_kpis(orders, t["shop_customers"], t["products"], t["sellers"])),
        _figures("table_inventory", profile.table_inventory(t), "table_name"),
        _figures("table_size", profile.table_size(t), "table_name"),
        _figures("monthly_orders", commerce.monthly_orders(orders), "month"),
        _figures("orders_by_state", commerce.orders_by_state(orders, t["shop_customers"]), "customer_state"),
        _figures("top_categories", commerce.top_categories(*sales, 15), "category_display"),
        _figures("category_price_stats", commerce.category_price_stats(*sales, 10), "category_display"),
        _figures("payment_mix", commerce.payment_mix(payments), "payment_type"),
        _figures("payment_summary", commerce.payment_summary(payments), "payment_type"),
        _figures("installment_distribution", commerce.installment_distribution(payments, 10), "payment_installments"),
        _figures("review_score_distribution", commerce.review_score_distribution(reviews), "review_score"),
        _figures("review_summary", commerce.review_summary(reviews)),
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    snapshots.publish(report, f"{out}/report", note="csv report")
    return snapshots.read_current(spark, f"{out}/report")


def recommend_for_customer(spark: SparkSession, root: str, customers: list[str] | None = None,
                           run_path: str | None = None, k: int = 5) -> DataFrame:
    """The single-customer view for the listed persons (everyone on record by default):
    their ten most bought categories with shares and their top-k recommended
    categories, or one ``no_history`` row for a person without purchases.

    Columns: customer_unique_id, found, section, rank, category, items,
    share_pct, score, percent, band.
    """
    run = load_run(spark, run_path) if run_path else run_training(spark, root)
    asked = read_table(spark, root, "shop_customers").select("customer_unique_id") \
        .where(F.col("customer_unique_id").isNotNull()).distinct()
    if customers is not None:
        wanted = spark.createDataFrame([(c,) for c in customers], "customer_unique_id string")
        asked = asked.join(wanted, "customer_unique_id", "left_semi")
    lookup = recommend.customer_lookup(asked, run.customers)
    history = recommend.customer_category_history(interactions(spark, root), 10) \
        .join(asked, "customer_unique_id", "left_semi")
    # Only the persons asked for are scored.
    recs = recommendations(run.of_persons(asked), k)
    null_d, null_s, null_l = F.lit(None).cast("double"), F.lit(None).cast("string"), F.lit(None).cast("bigint")
    hist_rows = history.select("customer_unique_id", F.lit(True).alias("found"), F.lit("history").alias("section"),
                               "rank", "category", F.col("items").cast("bigint").alias("items"), "share_pct",
                               null_d.alias("score"), null_s.alias("percent"), null_s.alias("band"))
    rec_rows = recs.select("customer_unique_id", F.lit(True).alias("found"), F.lit("recommendation").alias("section"),
                           "rank", "category", null_l.alias("items"), null_d.alias("share_pct"),
                           "score", "percent", "band")
    missing = lookup.where(~F.col("found")).select(
        "customer_unique_id", "found", F.lit("no_history").alias("section"), F.lit(None).cast("int").alias("rank"),
        null_s.alias("category"), null_l.alias("items"), null_d.alias("share_pct"), null_d.alias("score"),
        null_s.alias("percent"), null_s.alias("band"))
    return hist_rows.unionByName(rec_rows).unionByName(missing)
