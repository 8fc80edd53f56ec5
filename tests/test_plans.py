"""Plan shapes: ingest does not shuffle, marts stay in the JVM, scans read only needed columns."""

import pytest

from erario.plans import jobs
from erario.plans.ingest import ALL_YEARS, stage
from erario.plans.specs import SPECS


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scanned_columns(spark, df) -> list[set[str]]:
    """The columns each Parquet scan of the physical plan reads."""
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    out = []
    for line in plan.splitlines():
        if "FileScan parquet [" in line:
            fields = line.split("FileScan parquet [", 1)[1].split("]", 1)[0]
            out.append({f.split("#", 1)[0] for f in fields.split(",")})
    return out


@pytest.mark.parametrize("spec", SPECS, ids=[s.key for s in SPECS])
def test_ingest_plan_has_no_exchange(spark, sf_dir, spec):
    raw = spark.read.parquet(f"{sf_dir}/{spec.source}.parquet")
    plan = physical(stage(raw, spec, ALL_YEARS))
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize("name", ["certificate_area", "execution_by_area", "certificate_balance",
                                  "monthly_accrual_by_area", "duplicate_payment_candidates",
                                  "classifier_rollup", "orphan_references"])
def test_plans_stay_in_the_jvm_without_pairwise_products(spark, sf_dir, name):
    plan = physical(getattr(jobs, name)(spark, sf_dir))
    for node in ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_spending_reports_read_only_the_columns_they_need(spark, sf_dir):
    movement_scans = [cols for cols in scanned_columns(spark, jobs.monthly_accrual_by_area(spark, sf_dir))
                      if "CORRELATIV" in cols]
    assert movement_scans
    for cols in movement_scans:
        assert "FECHA_AUTO" in cols and "USUARIO_IN" not in cols and "BANCO" not in cols
        assert len(cols) <= 12
