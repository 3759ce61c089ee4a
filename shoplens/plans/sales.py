"""Jobs on the processed sales table and on buying behaviour: ``(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import sales
from ..session import work_dir
from ..sources.catalog import read_catalog, read_table
from .recommender import interactions

SOURCES = ("shop_orders", "shop_customers", "order_items", "products", "order_reviews", "sellers", "category_translation")


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def clean_sales_dataset(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the processed sales table to ``out``/sales and return it.

    Items whose order, customer, product or seller is unknown go to
    ``out``/quarantine, each with its reasons.  ``out`` is a new folder.
    """
    out = out or work_dir(spark, "sales")
    checked = _written(sales.checked_sales(read_catalog(spark, root, SOURCES)), f"{out}/checked")
    _written(checked.where("size(reasons) > 0"), f"{out}/quarantine")
    return _written(checked.where("size(reasons) = 0").drop("reasons"), f"{out}/sales")


def dashboard_metrics(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the metrics of every month, state and category to ``out``/metrics and return them."""
    out = out or work_dir(spark, "dashboard")
    return _written(sales.dashboard_metrics(clean_sales_dataset(spark, root, out)), f"{out}/metrics")


def satisfaction_factors(spark: SparkSession, root: str) -> DataFrame:
    return sales.satisfaction_factors(clean_sales_dataset(spark, root), read_table(spark, root, "order_reviews"))


def repeat_purchase_cohorts(spark: SparkSession, root: str) -> DataFrame:
    t = read_catalog(spark, root, ("shop_orders", "shop_customers", "order_items"))
    return sales.repeat_purchase_cohorts(t["shop_orders"], t["shop_customers"], t["order_items"])


def categories_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return sales.categories_bought_together(interactions(spark, root))
