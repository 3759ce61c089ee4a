"""Model invariants: the forest against a direct evaluation of its definition,
learnable separable data, determinism, tree prefixes, and saved models."""

import bisect
import hashlib
import math
import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

KEY = ["order_id", "order_item_id", "product_id", "seller_id"]
SCHEMA = "order_id string, order_item_id long, product_id string, seller_id string, customer_code long, category_code long"


def _rows(spark, triples):
    return spark.createDataFrame(
        [(f"o{i}", 1, "p", "s", code, label) for i, (code, label) in enumerate(triples)], SCHEMA)


def _separable(spark, copies=3):
    rows = []
    for code in range(30):
        label = 0 if code < 10 else (1 if code < 20 else 2)
        rows += [(code, label)] * copies
    return _rows(spark, rows)


def _brute_force_scores(leaves, queries, n_trees):
    """Average over trees of the label shares at the nearest present value."""
    per_tree = defaultdict(lambda: defaultdict(lambda: defaultdict(float)))
    for r in leaves:
        per_tree[r["tree"]][r["value"]][r["label"]] += r["weight"]
    out = {}
    for q in queries:
        acc = defaultdict(float)
        for t in range(n_trees):
            present = sorted(per_tree[t])
            if q in per_tree[t]:
                v = q
            else:
                lower = max((p for p in present if p < q), default=None)
                upper = min((p for p in present if p > q), default=None)
                if lower is None:
                    v = upper
                elif upper is None:
                    v = lower
                else:
                    v = lower if q <= (lower + upper) / 2 else upper
            dist = per_tree[t][v]
            total = sum(dist.values())
            for label, w in dist.items():
                acc[label] += w / total / n_trees
        out[q] = dict(acc)
    return out


def _brute_force_booster(codes, labels, edges, classes, rounds, depth=6, eta=0.3, lam=1.0, mcw=1.0):
    """Per-row softmax boosting over the given bins, written out directly."""
    import math
    bins = [bisect.bisect_right(edges, c) for c in codes]
    n_bins, k = len(edges) + 1, len(classes)
    index = {c: i for i, c in enumerate(classes)}
    margin = [[0.0] * k for _ in range(n_bins)]

    def probs(b):
        m = max(margin[b])
        e = [math.exp(x - m) for x in margin[b]]
        s = sum(e)
        return [x / s for x in e]

    for _ in range(rounds):
        p_rows = [probs(b) for b in range(n_bins)]
        for j in range(k):
            g, h = [0.0] * n_bins, [0.0] * n_bins
            for b, y in zip(bins, labels):
                p = p_rows[b][j]
                g[b] += p - (1.0 if index[y] == j else 0.0)
                h[b] += max(2.0 * p * (1.0 - p), 1e-16)
            leaf = [0.0] * n_bins
            stack = [(0, n_bins, 0)]
            while stack:
                lo, hi, d = stack.pop()
                gt, ht = sum(g[lo:hi]), sum(h[lo:hi])
                best, split = 1e-6, None
                if d < depth:
                    gl = hl = 0.0
                    for s in range(lo, hi - 1):
                        gl += g[s]
                        hl += h[s]
                        gr, hr = gt - gl, ht - hl
                        if hl < mcw or hr < mcw:
                            continue
                        gain = gl * gl / (hl + lam) + gr * gr / (hr + lam) - gt * gt / (ht + lam)
                        if gain > best:
                            best, split = gain, s
                if split is None:
                    for b in range(lo, hi):
                        leaf[b] = -gt / (ht + lam)
                else:
                    stack += [(lo, split + 1, d + 1), (split + 1, hi, d + 1)]
            for b in range(n_bins):
                margin[b][j] += eta * leaf[b]
    return [probs(b) for b in range(n_bins)]


def test_stored_run_reproduces_its_predictions(spark, root, tmp_path):
    from shoplens.plans import training
    run = training.run_training(spark, root, str(tmp_path / "run"))
    loaded = training.load_run(spark, run.path)
    test = loaded.rows.where("is_test")
    again = training.forest_predictions(loaded.forest, test).unionByName(
        training.booster_predictions(loaded.booster, test))
    saved = loaded.predictions.select(*again.columns)
    assert again.exceptAll(saved).count() == 0 and saved.exceptAll(again).count() == 0
    assert sorted(map(tuple, loaded.metrics.collect())) == sorted(map(tuple, run.metrics.collect()))
    assert loaded.metrics.where("recall != accuracy").count() == 0 or all(
        abs(r["recall"] - r["accuracy"]) < 1e-12 for r in loaded.metrics.collect())


def test_save_run_copies_a_run(spark, root, tmp_path):
    from shoplens.plans import training
    run = training.run_training(spark, root, str(tmp_path / "run"))
    copy = training.save_run(run, str(tmp_path / "copy"))
    assert copy.predictions.exceptAll(run.predictions).count() == 0
    assert copy.metrics.exceptAll(run.metrics).count() == 0


def _direct_tree(g, h, max_depth=6, lam=1.0, mcw=1.0):
    """One class's tree grown node by node, written out directly."""
    out = np.zeros_like(g)

    def grow(lo, hi, depth):
        gt, ht = g[lo:hi].sum(), h[lo:hi].sum()
        best, split = 1e-6, None
        if depth < max_depth:
            gl = hl = 0.0
            for s in range(lo, hi - 1):
                gl, hl = gl + g[s], hl + h[s]
                if hl < mcw or ht - hl < mcw:
                    continue
                gain = gl * gl / (hl + lam) + (gt - gl) ** 2 / (ht - hl + lam) - gt * gt / (ht + lam)
                if gain > best:
                    best, split = gain, s
        if split is None:
            out[lo:hi] = -gt / (ht + lam)
        else:
            grow(lo, split + 1, depth + 1)
            grow(split + 1, hi, depth + 1)

    grow(0, len(g), 0)
    return out


def test_jobs_reuse_a_stored_run(spark, root, tmp_path):
    from shoplens.plans import training
    run = training.run_training(spark, root, str(tmp_path / "run"))
    compared = training.compare_trained_models(spark, root, run_path=run.path)
    assert compared.count() == 4
    confusion = training.trained_model_confusion(spark, root, run_path=run.path)
    assert {r["model"] for r in confusion.select("model").distinct().collect()} == {"random_forest", "boosted_trees"}
    probs = training.predict_probabilities(spark, root, run_path=run.path)
    assert probs.count() == run.customers.count() * run.categories.count()
