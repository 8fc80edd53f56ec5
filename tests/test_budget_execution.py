"""Budget execution over the marts, key coverage, and loads by spec file, query and append."""

from collections import Counter
from decimal import Decimal

import pytest

from conftest import assert_same_rows, duck, rows_of_spark, rows_of_sql
from erario.plans import jobs, marts, reference_sql
from erario.plans.spec_files import parse_specs
from erario.sources.loads import read_bulk_csv, write_bulk_csv


def mart_views(folder):
    con = duck(folder)
    for name in ("hechos_pim", "dm_certificado", "dm_expediente"):
        con.execute(f"CREATE TABLE {name}_rows AS {reference_sql(name)}")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM {name}_rows")
    return con


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("name", ["budget_execution_by_source", "split_purchase_candidates"])
def test_report_matches_sql(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    rows = rows_of_spark(getattr(jobs, name)(spark, path))
    assert rows
    assert_same_rows(rows, rows_of_sql(duck(path), reference_sql(name)))


def test_key_coverage_counts_lost_and_doubled_rows(spark):
    tables = {name: spark.createDataFrame([], "cod_siaf_area string, siaf_id_fuente string, generica string, area_siaf string, "
                                              "fuente_siaf string, id_generica long, id_area long, monto_clasificador decimal(19,2), "
                                              "monto_nacional decimal(19,2), monto_pim decimal(19,2)")
              for name in ("dm_certificado", "dm_expediente", "hechos_pim")}
    tables["hechos_institucional_consolidados"] = spark.createDataFrame(
        [("1", Decimal(5)), ("1", Decimal(6)), ("2", Decimal(7)), ("3", Decimal(8)), (None, None)],
        "cod_siaf_area string, monto decimal(19,2)")
    tables["dm_area"] = spark.createDataFrame([("1", 1), ("1", 2), ("2", 3), (None, 4)], "cod_siaf_area string, id_area long")
    tables["dm_fuente"] = spark.createDataFrame([("1",)], "fuente_siaf string")
    tables["dm_generica"] = spark.createDataFrame([("21", 1)], "cod_generica string, id_generica long")
    found = {(r.mart, r.field): tuple(r)[2:] for r in marts.mart_key_coverage(tables).collect()}
    assert len(found) == 10
    assert found["hechos_institucional_consolidados", "cod_siaf_area"] == (5, 2, 2, Decimal(8))
    assert found["hechos_pim", "id_area"] == (0, 0, 0, None)


@pytest.mark.parametrize("text", ["", "tables: []", "tables: [{key: a}]", "a: [", "tables: [{key: a, source: b, target: c, columns: [X], filters: {X: 3}}]",
                                  "tables: [{key: a, source: b, target: c, columns: [X], field_map: {Y: Z}}]"])
def test_invalid_spec_file(text):
    with pytest.raises(ValueError):
        parse_specs(text)


def test_bulk_csv_keeps_every_value(spark, tmp_path):
    # Values made up to meet each quoting rule.
    rows = [(None, 1), ("", 2), ("\\N", 3), ('say "x", y\r\nz', 4), ("  ñ ", 5), ("\n", None), ('"', 7)]
    table = spark.createDataFrame(rows, "`a b` string, n int").repartition(3)
    write_bulk_csv(table, str(tmp_path / "csv"))
    assert Counter(map(tuple, read_bulk_csv(spark, str(tmp_path / "csv"), table.schema).collect())) == Counter(rows)
    one = table.select("a b")
    write_bulk_csv(one, str(tmp_path / "one"))
    assert Counter(r[0] for r in read_bulk_csv(spark, str(tmp_path / "one"), one.schema).collect()) == Counter(r[0] for r in rows)
    text = "".join(p.read_text() for p in (tmp_path / "csv").glob("part-*"))
    assert '\n"\\N",3\n' in text and "\n\\N,1\n" in text and "\n,2\n" in text


def test_bulk_csv_files_stay_small_and_have_headers(spark, tmp_path):
    """Texts that look like other records are made up for the test."""
    table = spark.range(0, 1000, 1, 3).selectExpr("id", "concat('a\n', id, ',\"b\"') AS text")
    write_bulk_csv(table, str(tmp_path / "many"), file_rows=100)
    files = sorted((tmp_path / "many").glob("part-*"))
    assert len(files) == 12 and all(f.read_text().startswith("id,text\n") for f in files)
    assert Counter(map(tuple, read_bulk_csv(spark, str(tmp_path / "many"), table.schema).collect())) == Counter(map(tuple, table.collect()))
    write_bulk_csv(table.where("id < 0"), str(tmp_path / "none"))
    assert "".join(f.read_text() for f in (tmp_path / "none").glob("part-*")) == "id,text\n"
    assert read_bulk_csv(spark, str(tmp_path / "none"), table.schema).count() == 0
