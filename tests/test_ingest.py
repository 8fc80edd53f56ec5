"""Ingest: staging equals its reference SQL; window, filter and null-token rules."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from erario.operators.filters import allow_list_filter, custom_filter, filter_and_remap, required_filter
from erario.plans import jobs, reference_sql
from erario.plans.ingest import ALL_YEARS, YearWindow, missing_columns, stage, year_window
from erario.plans.specs import SPEC_BY_KEY, SPECS

from conftest import assert_same_rows, duck, rows_of_spark, rows_of_sql


@pytest.mark.parametrize("key", [s.key for s in SPECS])
def test_ingest_matches_sql(spark, sf_dir, key):
    df = getattr(jobs, f"ingest_{key}")(spark, sf_dir, ALL_YEARS)
    assert df.columns == list(SPEC_BY_KEY[key].columns)
    assert_same_rows(rows_of_spark(df), rows_of_sql(duck(sf_dir), reference_sql(f"ingest_{key}")))


def test_jobs_load_the_last_three_years_unless_told_otherwise(spark, sf_dir):
    window = year_window()
    loaded = jobs.ingest_certificado_fase(spark, sf_dir).select("ano_eje").distinct().collect()
    held = spark.read.parquet(f"{sf_dir}/certificado_fase.parquet").select("ANO_EJE").distinct().collect()
    assert {r[0] for r in loaded} == {r[0] for r in held} & set(window.years)
    report = {r.table: r.rows_loaded for r in jobs.ingest_all_extracts(spark, sf_dir).collect()}
    assert report == {r.table: r.rows_loaded for r in jobs.ingest_all_extracts(spark, sf_dir, window).collect()}


def test_null_columns_per_extract(spark, sf_dir):
    counts = [len(missing_columns(s, spark.read.parquet(f"{sf_dir}/{s.source}.parquet").schema))
              for s in SPECS]
    assert counts == [0, 0, 4, 2, 1, 5, 0, 2]


def test_year_window_rules():
    today = dt.date(2027, 1, 10)
    assert YearWindow.default(today).years == ["2025", "2026", "2027"]
    assert year_window(2024, 2024, today).years == ["2024"]
    assert year_window(2022, 2024, today).years == ["2022", "2023", "2024"]
    with pytest.raises(ValueError):
        year_window(2025, 2024, today)


RAW = T.StructType([T.StructField("ANO_EJE", T.StringType()),
                    T.StructField("CERTIFICAD", T.StringType()),
                    T.StructField("SEC_EJEC", T.StringType()),
                    T.StructField("TIPO_CERTI", T.StringType()),
                    T.StructField("ESTADO_REG", T.StringType()),
                    T.StructField("COD_ERROR", T.StringType()),
                    T.StructField("COD_MENSA", T.StringType()),
                    T.StructField("ESTADO_ENV", T.StringType()),
                    T.StructField("N", T.IntegerType())])


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW)


def test_stage_window_filters_and_tokens(spark):
    rows = [("2024", "C1", "000090", "2", "A", "", "None", "\\N", 1),
            ("2024", "C2", "000090", "2", "A", " ", "none", "x", 2),
            ("2024", "C3", "000090", " 2", "A", None, None, None, 3),   # padded type fails
            ("2024", "C4", "000090", "2", "a", None, None, None, 4),    # case matters
            ("2023", "C5", "000090", "2", "A", None, None, None, 5),    # outside window
            ("24", "C6", "000090", "2", "A", None, None, None, 6)]      # not four digits
    out = stage(_raw(spark, rows), SPEC_BY_KEY["certificado"], YearWindow(2024, 2024))
    got = sorted(tuple(r) for r in out.collect())
    assert got == [("2024", "C1", "000090", "2", "A", None, None, None),
                   ("2024", "C2", "000090", "2", "A", " ", "none", "x")]
    assert len(stage(_raw(spark, rows), SPEC_BY_KEY["certificado"], ALL_YEARS).collect()) == 3


def test_allow_list_type_families(spark):
    df = _raw(spark, [("2024", "C1", "1", "2", "A", None, None, None, 2),
                      ("2024", "C2", "1", "02", "A", None, None, None, 3)])
    assert allow_list_filter(df, {"TIPO_CERTI": [2]}).count() == 0          # text never equals 2
    assert allow_list_filter(df, {"TIPO_CERTI": ["2", 2]}).count() == 1
    assert allow_list_filter(df, {"N": [2, "2"]}).count() == 1              # numbers match numbers
    assert allow_list_filter(df, {"TIPO_CERTI": []}).count() == 0           # empty list keeps nothing
    assert allow_list_filter(df, {}).count() == 2                          # empty spec keeps all
    assert allow_list_filter(df, {"MISSING": ["x"]}).count() == 0           # absent field
    assert allow_list_filter(df, None).count() == 2


def test_required_filter_sees_raw_values(spark):
    df = _raw(spark, [("2024", "C1", "1", "2", "A", "", None, None, 1),
                      ("2024", "C2", "1", "2", "A", None, None, None, 2)])
    assert [r.CERTIFICAD for r in required_filter(df, ["COD_ERROR"]).collect()] == ["C1"]
    assert required_filter(df, ["NOT_THERE"]).count() == 0


def test_custom_filter_column_and_python(spark):
    schema = "MONTO_NACI decimal(19,2), GLOSA string"
    # Made-up descriptions for the test.
    df = spark.createDataFrame([(Decimal("1500.00"), "compra URGENTE"),
                                (Decimal("1500.00"), "compra urgente"),
                                (None, "URGENTE"), (Decimal("10.00"), "URGENTE"),
                                (Decimal("2000.00"), None)], schema).repartition(3)
    col_pred = (F.col("MONTO_NACI") > 1000) & F.col("GLOSA").contains("URGENTE")

    def py_pred(row):
        return row["MONTO_NACI"] > 1000 and "URGENTE" in row["GLOSA"]

    for pred in (col_pred, py_pred):
        assert [r.GLOSA for r in custom_filter(df, pred).collect()] == ["compra URGENTE"]


def test_filter_and_remap(spark):
    df = spark.createDataFrame([(1, "09", "X", "1", "a"), (2, "", "Y", "1", "b"),
                                (3, "13", "Z", "0", "c")],
                               "id_fuente bigint, siaf_codigo string, desc_fuente string, "
                               "esta_fuente string, abrev_fuente string")
    out = filter_and_remap(df, F.col("esta_fuente") == "1", {"abrev_fuente": "siaf_codigo"})
    assert out.columns == df.columns
    assert sorted(tuple(r) for r in out.collect()) == [(1, "09", "X", "1", "09"),
                                                       (2, None, "Y", "1", None)]
    missing = filter_and_remap(df, None, {"abrev_fuente": "nope"})
    assert {r.abrev_fuente for r in missing.collect()} == {None}


def test_schema_drift_report_on_extracts(spark, sf_dir):
    report = {(r.table, r.field): (r.status, r.found_type)
              for r in jobs.schema_drift_report(spark, sf_dir).collect()}
    for spec in SPECS:
        raw = spark.read.parquet(f"{sf_dir}/{spec.source}.parquet").schema
        read = {spec.source_field(c) for c in spec.columns}
        for field in raw.fields:
            status, found = report[(spec.target, field.name)]
            assert found == field.dataType.simpleString()
            assert status == ("ok" if field.name in read else "extra")
        missing = [f for (t, f), (s, _) in report.items() if t == spec.target and s != "ok"
                   and s != "extra"]
        assert missing == []


def test_year_window_is_pushed_down_and_exact(spark, tmp_path):
    from erario.plans.ingest import ALL_YEARS, YearWindow
    spark.createDataFrame([("2024",), ("2024\n",), ("024",), (None,), ("2019",)], "y string").write.parquet(f"{tmp_path}/y")
    df = spark.read.parquet(f"{tmp_path}/y")
    window = df.where(YearWindow(2023, 2025).predicate(df.y))
    assert [r.y for r in window.collect()] == ["2024"]
    assert "In(y, [2023,2024,2025])" in window._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.y for r in df.where(ALL_YEARS.predicate(df.y)).collect()) == ["2019", "2024"]
