"""The command-line runner writes a job's result."""

from shoplens.__main__ import find_job, main
from shoplens.plans import analytics, recommender


def test_find_job():
    assert find_job("orders_by_state") is analytics.orders_by_state


def test_job_options(spark, root, tmp_path):
    out = str(tmp_path / "cities")
    assert main(["top_values", root, "--set", "column=customer_state", "--set", "n=3", "--out", out]) == 0
    assert spark.read.parquet(out).count() == 3


def test_main_writes_parquet(spark, root, tmp_path):
    out = str(tmp_path / "states")
    assert main(["orders_by_state", root, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["customer_state", "orders", "rank"]
    assert written.count() == analytics.orders_by_state(spark, root).count()


def test_chosen_persons_are_rescored_and_merged(spark, small_root, tmp_path):
    root, table, out = small_root, str(tmp_path / "recs"), str(tmp_path / "out")
    person = recommender.customer_dictionary(spark, root).agg({"customer_unique_id": "min"}).first()[0]
    assert main(["refresh_recommendations", root, "--set", f"table={table}", "--set", f"persons=['{person}']", "--set", "k=3", "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.where(f"run = 2 and customer_unique_id = '{person}'").count() == 3 and not written.where("run = 1").isEmpty()
    assert written.count() == 3 * recommender.customer_dictionary(spark, root).count()
