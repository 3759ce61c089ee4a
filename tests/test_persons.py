"""The repeatable forest against SQL that walks every tree, and the single-customer view."""

from collections import Counter

import pytest
from compare import assert_same_rows, duckdb_frame

from shoplens.plans import persons, recommender
from shoplens.plans.reference_sql import reference_sql


@pytest.fixture(scope="module")
def scores(spark, root):
    return persons.forest_class_scores(spark, root).cache()


def test_scores_match_reference_sql(spark, root, scores):
    assert_same_rows(scores, duckdb_frame(reference_sql("forest_class_scores"), root), abs_tol=2e-9)
    assert scores.groupBy("customer_unique_id").sum("score").where("abs(`sum(score)` - 1) > 1e-6").isEmpty()


def test_view_of_chosen_persons(spark, root, scores):
    known = [r[0] for r in recommender.customer_dictionary(spark, root).select("customer_unique_id").orderBy("customer_unique_id").limit(3).collect()]
    rows = persons.customer_recommendation_view(spark, root, [*known, "nobody"], k=4).collect()
    assert {r.customer_unique_id for r in rows} == {*known, "nobody"}
    assert [(r.section, r["rank"], r.category) for r in rows if r.customer_unique_id == "nobody"] == [("no_history", 0, None)]
    advice = [r for r in rows if r.section == "recommendation"]
    assert Counter(r.customer_unique_id for r in advice) == {c: 4 for c in known}
    best = {r.customer_unique_id: r.best for r in scores.groupBy("customer_unique_id").agg({"score": "max"}).toDF("customer_unique_id", "best").collect()}
    assert all(r.score == best[r.customer_unique_id] for r in advice if r["rank"] == 1)
    history = {(r.customer_unique_id, r["rank"], r.category, r["items"]) for r in rows if r.section == "history"}
    want = recommender.customer_category_history(spark, root).where(f"customer_unique_id in {tuple(known)}")
    assert history == {(r.customer_unique_id, r["rank"], r.category, r["items"]) for r in want.collect()}


def test_refreshed_recommendations(spark, root, tmp_path, monkeypatch):
    """Each person has the rows of one run, and these are what the view shows for that run's purchases."""
    since, table = "2018-07-01 00:00:00", str(tmp_path / "recs")
    early = tmp_path / "early"
    early.mkdir()
    for name in ("order_items", "products", "shop_customers"):
        (early / f"{name}.parquet").symlink_to(f"{root}/{name}.parquet")
    spark.read.parquet(f"{root}/shop_orders.parquet").where(f"order_purchase_timestamp < '{since}'").write.parquet(str(early / "shop_orders.parquet"))
    view = lambda folder: {(r.customer_unique_id, r["rank"]): (r.category, r.score, r.percent, r.band) for r in
                           persons.customer_recommendation_view(spark, folder).where("section = 'recommendation'").collect()}
    before, after = view(str(early)), view(root)
    bought = recommender.interactions(spark, root).where("product_category_name is not null")
    fresh = {r[0] for r in bought.where(f"order_purchase_timestamp >= '{since}' or order_purchase_timestamp is null").select("customer_unique_id").distinct().collect()}
    got = persons.refresh_recommendations(spark, root, table=table).collect()
    known = {p for p, _ in before}
    want = {key: (2, *row) for key, row in after.items() if key[0] in fresh or key[0] not in known}
    want |= {key: (1, *row) for key, row in before.items() if (key[0], 1) not in want}
    assert {(r.customer_unique_id, r["rank"]): (r.run, r.category, r.score, r.percent, r.band) for r in got} == want and len(got) == len(want)
    # A rerun trains nothing and changes nothing; chosen persons are rescored.
    monkeypatch.setattr(persons, "_fit", None)
    assert sorted(map(tuple, persons.refresh_recommendations(spark, root, table=table).collect())) == sorted(map(tuple, got))
    old = min(p for p in known if want[p, 1][0] == 1)
    again = persons.refresh_recommendations(spark, root, persons=[old], table=table).where("run = 2").select("customer_unique_id").distinct()
    assert {r[0] for r in again.collect()} == {r.customer_unique_id for r in got if r.run == 2} | {old}
