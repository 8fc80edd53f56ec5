"""Audit analytics: SQL comparisons, exact order statistics and sampling laws."""

import math
import random

import pytest

from erario.operators.statistics import lower_quantile
from erario.plans import jobs, reference_sql

from conftest import assert_same_rows, duck, rows_of_spark, rows_of_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["amount_outliers", "duplicate_payment_candidates"])
def test_audit_matches_sql(spark, name, folder, request):
    path = request.getfixturevalue("sf_dir" if folder == "sf0.01" else "odd_dir")
    df = getattr(jobs, name)(spark, path)
    assert_same_rows(rows_of_spark(df), rows_of_sql(duck(path), reference_sql(name)))


def test_lower_quantile_is_exact_over_several_rounds(spark):
    rng = random.Random(3)
    values = [(g, rng.randint(-500, 5000)) for g in ("hot", "cold", None) for _ in range(3001)]
    values += [("tiny", 5), ("tiny", 1)]
    df = spark.createDataFrame(values, "g string, v int").repartition(5)
    # Few cuts force several rounds for the large groups.
    got = {r.g: (r.n, r.v) for r in lower_quantile(df, ["g"], "v", cuts=4).collect()}
    for g in ("hot", "cold", None, "tiny"):
        vals = sorted(v for k, v in values if k == g)
        assert got[g] == (len(vals), vals[math.ceil(len(vals) / 2) - 1])
