"""Sketch-based reports checked against exact values within their error bounds."""

import math

import pytest

from erario.plans import jobs

from conftest import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_suppliers_within_two_percent(spark, folder, request):
    path = request.getfixturevalue("sf_dir" if folder == "sf0.01" else "odd_dir")
    got = {(r.ano_eje, r.sec_ejec): r.suppliers
           for r in jobs.approx_distinct_suppliers(spark, path).collect()}
    exact = dict(((a, s), n) for a, s, n in duck(path).execute(
        "SELECT ANO_EJE, SEC_EJEC, COUNT(DISTINCT RUC) FROM expediente_fase "
        "WHERE RUC IS NOT NULL AND RUC NOT IN ('', 'None', '\\N') GROUP BY 1, 2").fetchall())
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.02 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_fall_in_rank_band(spark, folder, request):
    path = request.getfixturevalue("sf_dir" if folder == "sf0.01" else "odd_dir")
    rows = duck(path).execute("""
        WITH g AS (SELECT DISTINCT codigo_siaf, substring(cod_clasif, 1, 2) AS generica
                   FROM clasificador WHERE codigo_siaf IS NOT NULL)
        SELECT g.generica, l.MONTO_NACI FROM certificado_meta l
        LEFT JOIN g ON g.codigo_siaf = l.ID_CLASIFI WHERE l.MONTO_NACI IS NOT NULL""").fetchall()
    by_group = {}
    for generica, amount in rows:
        by_group.setdefault(generica, []).append(amount)
    result = jobs.approx_amount_quantiles(spark, path).collect()
    assert {(r.generica, r.q) for r in result} == {(g, q) for g in by_group for q in (0.5, 0.9, 0.99)}
    for r in result:
        values = sorted(by_group[r.generica])
        n = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks, "the value must be one of the group's amounts"
        band = [k for k in range(1, n + 1) if abs(k / n - r.q) <= 0.01 + 1e-12]
        if band:
            assert set(ranks) & set(band)
        else:   # no rank fits the band; the nearest rank above is expected
            assert math.ceil(r.q * n) in ranks


def test_distinct_suppliers_sketch_option(spark, sf_dir):
    from erario.plans import reports
    phases = spark.read.parquet(f"{sf_dir}/expediente_fase.parquet")
    exact = {(r.ano_eje, r.sec_ejec): r.suppliers
             for r in reports.approx_distinct_suppliers(phases).collect()}
    sketch = {(r.ano_eje, r.sec_ejec): r.suppliers
              for r in reports.approx_distinct_suppliers(phases, rsd=0.01).collect()}
    assert set(exact) == set(sketch)
    assert all(abs(sketch[k] - n) <= max(0.05 * n, 2) for k, n in exact.items())
