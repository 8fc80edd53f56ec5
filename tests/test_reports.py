"""Reports and checks compared with their reference SQL over the raw extracts."""

import pytest

from pyspark.sql import functions as F

from erario import operators, plans
from erario.plans import jobs
from erario.plans.ingest import YearWindow
from erario.plans.integrity import extract_profile
from erario.sources.extracts import EXTRACTS, read_extract

from conftest import assert_same_rows, data_dir, duck, rows_of_spark, rows_of_sql

PLAN_REPORTS = [
    "certificate_balance", "execution_by_generica", "monthly_accrual_by_area",
    "cumulative_accrual_by_unit", "top_suppliers_by_accrual", "supplier_concentration",
    "classifier_rollup", "phase_funnel", "fase_amount_reconciliation",
    "certificate_line_reconciliation", "certified_by_funding_source", "payment_lag_by_unit",
    "user_activity_by_month", "late_modifications_report", "staging_key_duplicates",
    "unknown_classifier_codes", "currency_consistency_check", "orphan_references",
    "unpaid_accruals", "accrued_as_reported", "funding_cases", "accrual_mart_reconciliation",
    "quarantine_bad_rows", "uncertified_accrual_by_unit", "approx_distinct_suppliers",
]


def _sql(name):
    try:
        return plans.reference_sql(name)
    except FileNotFoundError:
        return operators.reference_sql(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", PLAN_REPORTS + ["latest_movement_version"])
def test_report_matches_sql(spark, name, folder, request):
    path = request.getfixturevalue("sf_dir" if folder == "sf0.01" else "odd_dir")
    df = getattr(jobs, name)(spark, path)
    expected = rows_of_sql(duck(path), _sql(name))
    assert_same_rows(rows_of_spark(df), expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_profile_matches_plain_counts(spark, folder):
    path = data_dir(folder)
    found = {(r.table, r.field): tuple(r)[2:] for r in jobs.extract_profile(spark, path).collect()}
    for name in EXTRACTS:
        table = read_extract(spark, path, name)
        rows = table.collect()
        for k, field in enumerate(table.schema.fields):
            values = [r[k] for r in rows]
            present = [v for v in values if v is not None]
            text = field.dataType.simpleString() == "string"
            ends = (str(min(present)), str(max(present))) if present else (None, None)
            assert found.pop((name, field.name)) == (
                field.dataType.simpleString(), len(values), len(values) - len(present), sum(text and v in ("", "None", "\\N") for v in present),
                len(set(present)), *ends, max(map(len, present)) if text and present else None), (name, field.name)
    assert not found


def test_profile_lists_the_fields_of_an_empty_extract(spark):
    empty = spark.createDataFrame([], "a string, b decimal(19,2)")
    assert sorted(map(tuple, extract_profile(spark, {"t": empty}).collect())) == [
        ("t", "a", "string", 0, 0, 0, 0, None, None, None), ("t", "b", "decimal(19,2)", 0, 0, 0, 0, None, None, None)]


def test_reconciliation_adds_up_to_the_mart(spark, sf_dir):
    rows = jobs.accrual_mart_reconciliation(spark, sf_dir)
    mart = jobs.dm_expediente(spark, sf_dir, YearWindow(2019, 2025))
    assert rows.agg(F.sum("mart_rows"), F.sum("mart_monto")).first() == mart.agg(F.count("*"), F.sum("monto_nacional")).first()
