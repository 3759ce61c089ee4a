"""Jobs give the same rows on a catalog loaded from CSV as on the Parquet tables."""

import pytest
from compare import assert_same_rows
from pyspark.sql import functions as F

from shoplens.functions.columns import pct
from shoplens.operators import profile
from shoplens.plans import analytics, reports
from shoplens.sources.catalog import read_table
from shoplens.sources.csv import write_csv_table
from shoplens.sources.loader import load_catalog, read_loaded
from shoplens.sources.schemas import CATALOG_TABLES


@pytest.fixture(scope="module")
def loaded(spark, root, tmp_path_factory):
    folder = tmp_path_factory.mktemp("csv")
    for name in CATALOG_TABLES:
        write_csv_table(read_table(spark, root, name), f"{folder}/in/{name}.csv")
    load_catalog(spark, f"{folder}/in", f"{folder}/out", fmt="csv")
    return f"{folder}/out"


@pytest.mark.parametrize("job", [analytics.orders_by_state, analytics.category_price_stats, analytics.describe_numeric])
def test_same_rows_as_from_parquet(spark, root, loaded, job):
    assert_same_rows(job(spark, loaded), job(spark, root).toPandas(), abs_tol=1e-9)


def test_report_from_csv(spark, root, loaded):
    report = reports.report_from_csv(spark, loaded.replace("/out", "/in")).toPandas()
    assert not report.duplicated(["report", "item", "measure"]).any()
    figures = report.set_index(["report", "item", "measure"])
    orders = analytics.overview_kpis(spark, root).first()["orders"]
    assert tuple(figures.loc[("overview_kpis", "(all)", "orders")]) == (orders, f"{orders:,}")
    keys = {"monthly_orders": "month", "category_price_stats": "category_display", "payment_summary": "payment_type",
            "installment_distribution": "payment_installments", "table_inventory": "table_name"}
    for job, key in keys.items():
        rows = getattr(analytics, job)(spark, root).collect()
        want = {("(none)" if row[key] is None else str(row[key]), name): value for row in rows
                for name, value in row.asDict().items() if name not in (key, "display_name")}
        got = figures.loc[job]["value"].to_dict()
        assert got == pytest.approx(want), job


def test_malformed_timestamps_fail_the_load(spark, loaded, tmp_path):
    header = "order_id,customer_id,order_status,order_purchase_timestamp,order_delivered_timestamp"
    (tmp_path / "shop_orders.csv").write_text(f'{header}\n"a","b","shipped",2017-02-31 25:00,\n')  # made-up bad value
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ"):
        load_catalog(spark, str(tmp_path), str(tmp_path / "out"), fmt="csv", names=["shop_orders"], wait_seconds=0)
    with pytest.raises(FileNotFoundError):
        read_loaded(spark, str(tmp_path / "out"), "shop_orders")


def test_missing_tables_are_an_error(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_table(spark, str(tmp_path), "products")


def test_percentages_round_exact_halves_to_even(spark):
    assert spark.range(1).select(pct(F.lit(23), F.lit(160))).first()[0] == 14.38


def test_box_of_a_column_without_values(spark):
    rows = spark.createDataFrame([(None,), (float("nan"),)], "x double")
    row = profile.box_stats(rows, "x").first()
    assert (row["n"], row["q1"], row["lower_whisker"], row["outliers"]) == (0, None, None, 0)
