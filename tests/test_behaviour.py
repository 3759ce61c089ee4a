"""Jobs on buying behaviour, places and reviews against their reference SQL, and worked examples."""

import pytest
from compare import assert_same_rows, duckdb_frame

from shoplens.operators import behaviour as operators
from shoplens.operators import places
from shoplens.plans import behaviour
from shoplens.plans.reference_sql import reference_sql


@pytest.mark.parametrize("name", ["recommend_products", "customer_segments", "sales_by_city", "delivery_by_distance", "review_terms"])
@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_same_rows_as_reference_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    assert_same_rows(getattr(behaviour, name)(spark, root), duckdb_frame(reference_sql(name), root), abs_tol=2e-9)


def test_product_bought_by_someone_alike(spark):
    bought = spark.createDataFrame([("A", "p"), ("B", "p"), ("B", "q"), ("C", "r"), ("B", "q")], "customer_unique_id string, product_id string")
    got = {(r[0], r[1]): tuple(r[2:]) for r in operators.recommend_products(bought, 3).collect()}
    assert got == {("A", 1): ("q", round(0.5 ** 0.5, 9), 1), ("A", 2): ("r", 0.0, 1), ("B", 1): ("r", 0.0, 1),
                   ("C", 1): ("p", 0.0, 2), ("C", 2): ("q", 0.0, 1)}


def test_products_are_the_same_however_far_lists_are_read(spark, root, monkeypatch):
    """Lists read one row at a time at first still give every person the products of the reference SQL."""
    monkeypatch.setattr(operators, "LIST_ROWS", 1)
    monkeypatch.setattr(operators, "DEEPER", 3)
    assert_same_rows(behaviour.recommend_products(spark, root), duckdb_frame(reference_sql("recommend_products"), root), abs_tol=2e-9)


def test_terms_and_cities():
    assert operators.terms_of("Bom, BOM!", None) == {"bom", "bom bom"}
    assert operators.terms_of("não", "não 2²x") == {"não", "x", "não x"}
    assert {places.plain_city(t) for t in ("São Tomé", "SAO TOME", " são \ttomé ")} == {"sao tome"}
    assert places.plain_city(" ") is places.plain_city(None) is None
