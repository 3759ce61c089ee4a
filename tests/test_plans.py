"""The jobs stay inside Spark's built-in operators: no Python UDF in any plan."""

import contextlib
import io

import pytest

from shoplens.plans import analytics, recommender

JOBS = [analytics.orders_by_state, analytics.category_price_stats, analytics.describe_numeric,
        analytics.profile_table, analytics.catalog_key_checks, recommender.customer_category_history,
        recommender.train_test_split]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_udf_in_plan(spark, root, job):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        job(spark, root).explain(mode="formatted")
    plan = out.getvalue()
    assert "Scan parquet" in plan or "Scan ExistingRDD" in plan  # tables, or rows kept by a checkpoint
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_scan_prunes_columns(spark, root):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        analytics.payment_mix(spark, root).explain(mode="formatted")
    assert "ReadSchema: struct<payment_type:string>" in out.getvalue()


def _plan_tree(df) -> list[str]:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue().split("\n\n")[0].splitlines()


@pytest.mark.parametrize("job", [analytics.top_categories, analytics.category_price_stats],
                         ids=lambda j: j.__name__)
def test_items_are_aggregated_before_the_product_join(spark, root, job):
    tree = _plan_tree(job(spark, root))
    join_at = next(i for i, line in enumerate(tree) if "Join" in line)
    assert any("HashAggregate" in line for line in tree[join_at + 1:])


def test_broadcast_only_after_the_size_check(spark):
    from shoplens.operators.joins import broadcast_if_small
    big = spark.range(0, 50).withColumnRenamed("id", "k")
    small = spark.range(0, 5).withColumnRenamed("id", "k")

    def plan(df):
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain(mode="extended")
        return out.getvalue()

    assert "broadcast" in plan(big.join(broadcast_if_small(small, max_rows=10), "k")).lower()
    unmarked = big.join(broadcast_if_small(big.select("k"), max_rows=10), "k")
    assert "ResolvedHint (strategy=broadcast)" not in plan(unmarked)


def _moves(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_ranking_moves_scores_once(spark):
    from shoplens.operators import recommend
    scores = spark.createDataFrame([("a", 1, 0.5), ("a", 7, 0.5)], "customer_unique_id string, category_code bigint, score double")
    names = spark.createDataFrame([(c, str(c)) for c in range(9)], "category_code bigint, category string")
    ranked = recommend.rank_sparse_scores(scores, scores.select("customer_unique_id").distinct().checkpoint(), names, 4)
    assert [(r["category_code"], r["score"]) for r in ranked.orderBy("rank").collect()] == [(1, 0.5), (7, 0.5), (0, 0.0), (2, 0.0)]
    assert _moves(ranked) + ranked._jdf.queryExecution().executedPlan().toString().count("REPARTITION") <= 2
