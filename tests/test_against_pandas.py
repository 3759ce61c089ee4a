"""Profiling operators against pandas on generated tables with nulls, NaN and repeats."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoplens.operators import profile

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
values = st.one_of(st.none(), st.just(float("nan")), st.integers(-5, 5).map(float),
                   st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False))
texts = st.one_of(st.none(), st.sampled_from(["a", "b", "B", "é", "é", " a", ""]))
tables = st.lists(st.tuples(values, texts), min_size=0, max_size=40)


def _frame(spark, rows, parts):
    return spark.createDataFrame(rows, "x double, t string").repartition(parts)


@SETTINGS
@given(rows=tables, parts=st.integers(1, 5))
def test_describe_numeric_matches_pandas(spark, rows, parts):
    got = profile.describe_numeric(_frame(spark, rows, parts)).first()
    s = pd.Series([x for x, _ in rows], dtype="float64").dropna()
    assert got["count"] == len(s)
    if len(s) == 0:
        assert got["mean"] is None and got["q1"] is None
        return
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        assert got[name] == pytest.approx(float(np.quantile(s.to_numpy(), p)), rel=1e-9, abs=1e-6)
    assert got["mean"] == pytest.approx(s.mean(), rel=1e-9, abs=1e-6)
    assert got["min"] == s.min() and got["max"] == s.max()
    if len(s) > 1:
        assert got["stddev"] == pytest.approx(s.std(ddof=1), rel=1e-6, abs=1e-6)
    else:
        assert got["stddev"] is None


@SETTINGS
@given(rows=tables, parts=st.integers(1, 5))
def test_null_profile_matches_pandas(spark, rows, parts):
    got = {r["column_name"]: r["null_count"] for r in profile.null_profile(_frame(spark, rows, parts)).collect()}
    pdf = pd.DataFrame(rows, columns=["x", "t"]).astype({"x": "float64"})
    expected = {c: int(pdf[c].isna().sum()) for c in pdf.columns if pdf[c].isna().sum() > 0}
    assert got == expected


@SETTINGS
@given(rows=tables, parts=st.integers(1, 5), n=st.integers(1, 4))
def test_top_values_match_pandas(spark, rows, parts, n):
    got = [(r["value"], r["count"]) for r in profile.top_values(_frame(spark, rows, parts), "t", n).collect()]
    counts = pd.Series([t for _, t in rows if t is not None], dtype="object").value_counts()
    ordered = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:n]
    assert got == [(k, int(v)) for k, v in ordered]


@SETTINGS
@given(rows=tables, parts=st.integers(1, 5))
def test_box_stats_match_definition(spark, rows, parts):
    got = profile.box_stats(_frame(spark, rows, parts), "x").collect()
    s = np.array(sorted(x for x, _ in rows if x is not None and not math.isnan(x)))
    if len(s) == 0:
        assert [(r["n"], r["outliers"]) for r in got] == [(0, 0)]
        return
    r = got[0]
    q1, q3 = np.quantile(s, 0.25), np.quantile(s, 0.75)
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert r["n"] == len(s)
    assert r["lower_whisker"] == pytest.approx(s[s >= r["q1"] - 1.5 * (r["q3"] - r["q1"])].min())
    assert r["upper_whisker"] == pytest.approx(s[s <= r["q3"] + 1.5 * (r["q3"] - r["q1"])].max())
    assert abs(r["outliers"] - int(((s < lo) | (s > hi)).sum())) <= int(((np.isclose(s, lo)) | np.isclose(s, hi)).sum())
