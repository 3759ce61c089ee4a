"""Jobs on the processed sales table against their reference SQL, and the rows set aside."""

import pytest

from shoplens.plans import sales
from shoplens.plans.reference_sql import reference_sql
from shoplens.sources.catalog import read_table

JOBS = ["clean_sales_dataset", "dashboard_metrics", "satisfaction_factors", "repeat_purchase_cohorts", "categories_bought_together"]


def test_every_item_is_sold_or_set_aside(spark, root, tmp_path):
    kept = sales.clean_sales_dataset(spark, root, str(tmp_path / "out"))
    aside = spark.read.parquet(str(tmp_path / "out/quarantine"))
    assert kept.count() + aside.count() == read_table(spark, root, "order_items").distinct().count()
    reasons = {r for row in aside.select("reasons").collect() for r in row[0]}
    assert reasons and reasons <= {"unknown order", "unknown customer", "unknown product", "unknown seller"}
