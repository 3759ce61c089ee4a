from collections import Counter

import pytest

from shoplens.plans import training


def test_hit_rates(spark, root, tmp_path):
    run = training.run_training(spark, root, str(tmp_path / "run"))
    rows = {r.k: r for r in training.recommendation_hit_rate(spark, root, run.path).collect()}
    assert sorted(rows) == list(range(1, 11))
    assert all(rows[k].model_hits <= rows[k + 1].model_hits and rows[k].baseline_hits <= rows[k + 1].baseline_hits for k in range(1, 10))
    assert rows[1].model_hit_rate == pytest.approx(run.metrics.where("selected").first()["accuracy"])
    held = run.rows.select("category_code", "is_test").collect()
    sold = Counter(r.category_code for r in held if not r.is_test)
    best = sorted(sold, key=lambda c: (-sold[c], c))
    for k, row in rows.items():
        assert row.test_rows == sum(r.is_test for r in held)
        assert row.baseline_hits == sum(r.is_test and r.category_code in best[:k] for r in held)
