"""End-to-end analytics jobs: each takes ``(spark, root)``, reads the catalog
tables it needs from ``root`` and returns the result DataFrame lazily.

Table-parameterised profiling jobs take the table name as ``table``; the
defaults pick the table the summary is most often asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import commerce, profile
from ..sources.catalog import read_catalog, read_table


def _tables(spark: SparkSession, root: str, *names: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    return read_catalog(spark, root, names, fmt)


def translated_items(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    t = _tables(spark, root, "order_items", "products", "category_translation", fmt=fmt)
    return commerce.translate_categories(t["order_items"], t["products"], t["category_translation"])


# ---- commerce -------------------------------------------------------------

def overview_kpis(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root, "shop_orders", "shop_customers", "products", "sellers")
    return commerce.overview_kpis(t["shop_orders"], t["shop_customers"], t["products"], t["sellers"])


def monthly_orders(spark: SparkSession, root: str) -> DataFrame:
    return commerce.monthly_orders(read_table(spark, root, "shop_orders"))


def orders_by_state(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    t = _tables(spark, root, "shop_orders", "shop_customers")
    return commerce.orders_by_state(t["shop_orders"], t["shop_customers"], n)


def translate_categories(spark: SparkSession, root: str) -> DataFrame:
    return translated_items(spark, root)


def _sales_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    t = _tables(spark, root, "order_items", "products", "category_translation")
    return t["order_items"], t["products"], t["category_translation"]


def top_categories(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    return commerce.top_categories(*_sales_tables(spark, root), n)


def category_price_stats(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return commerce.category_price_stats(*_sales_tables(spark, root), n)


def category_price_distribution(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return commerce.category_price_distribution(*_sales_tables(spark, root), n)


def payment_mix(spark: SparkSession, root: str) -> DataFrame:
    return commerce.payment_mix(read_table(spark, root, "order_payments"))


def payment_summary(spark: SparkSession, root: str) -> DataFrame:
    return commerce.payment_summary(read_table(spark, root, "order_payments"))


def payment_value_box_by_type(spark: SparkSession, root: str) -> DataFrame:
    payments = read_table(spark, root, "order_payments")
    return profile.box_stats(payments, "payment_value", by="payment_type").orderBy("payment_type")


def installment_distribution(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return commerce.installment_distribution(read_table(spark, root, "order_payments"), n)


def review_score_distribution(spark: SparkSession, root: str) -> DataFrame:
    return commerce.review_score_distribution(read_table(spark, root, "order_reviews"))


def review_summary(spark: SparkSession, root: str) -> DataFrame:
    return commerce.review_summary(read_table(spark, root, "order_reviews"))


def delivery_time_by_state(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root, "shop_orders", "shop_customers")
    return commerce.delivery_time_by_state(t["shop_orders"], t["shop_customers"])


def top_selling_products(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    t = _tables(spark, root, "order_items", "products", "category_translation")
    return commerce.top_selling_products(t["order_items"], t["products"], t["category_translation"], n)


def catalog_key_checks(spark: SparkSession, root: str) -> DataFrame:
    return commerce.catalog_key_checks(read_catalog(spark, root))


# ---- profiling ------------------------------------------------------------

def table_inventory(spark: SparkSession, root: str) -> DataFrame:
    return profile.table_inventory(read_catalog(spark, root))


def table_size(spark: SparkSession, root: str) -> DataFrame:
    return profile.table_size(read_catalog(spark, root))


def table_shape(spark: SparkSession, root: str, table: str = "order_items") -> DataFrame:
    return profile.table_shape(read_table(spark, root, table), table)


def null_profile(spark: SparkSession, root: str, table: str = "order_reviews") -> DataFrame:
    return profile.null_profile(read_table(spark, root, table))


def null_profile_catalog(spark: SparkSession, root: str) -> DataFrame:
    return profile.null_profile_tables(read_catalog(spark, root))


def describe_numeric(spark: SparkSession, root: str, table: str = "order_items") -> DataFrame:
    return profile.describe_numeric(read_table(spark, root, table))


def approx_describe_numeric(spark: SparkSession, root: str, table: str = "order_items") -> DataFrame:
    return profile.describe_numeric(read_table(spark, root, table), approx=True)


def describe_categorical(spark: SparkSession, root: str, table: str = "shop_customers") -> DataFrame:
    return profile.describe_categorical(read_table(spark, root, table))


def profile_table(spark: SparkSession, root: str, table: str = "products") -> DataFrame:
    return profile.profile_table(read_table(spark, root, table))


def value_histogram(spark: SparkSession, root: str, table: str = "order_items",
                    column: str = "price", bins: int = 50) -> DataFrame:
    return profile.value_histogram(read_table(spark, root, table), column, bins)


def box_stats(spark: SparkSession, root: str, table: str = "order_items",
              column: str = "freight_value") -> DataFrame:
    return profile.box_stats(read_table(spark, root, table), column)


def top_values(spark: SparkSession, root: str, table: str = "shop_customers",
               column: str = "customer_city", n: int = 10) -> DataFrame:
    return profile.top_values(read_table(spark, root, table), column, n)


def preview_rows(spark: SparkSession, root: str, table: str = "shop_orders", n: int = 10,
                 order_by: tuple[str, ...] = ("order_purchase_timestamp", "order_id")) -> DataFrame:
    if not 5 <= n <= 100:
        raise ValueError("n must lie between 5 and 100")
    order = [F.asc_nulls_first(c) for c in order_by]
    return profile.preview(read_table(spark, root, table), n, order)
