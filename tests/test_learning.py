"""Models: held-out accuracy against the majority baseline, forecast and segment shapes."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from erario.plans import jobs, learning


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_generica_prediction_beats_majority(spark, folder, request):
    path = request.getfixturevalue("sf_dir" if folder == "sf0.01" else "odd_dir")
    raw = [spark.read.parquet(f"{path}/{t}.parquet")
           for t in ("certificado_fase", "certificado_meta", "clasificador")]
    labelled = learning.phase_labels(*raw).where(F.col("label").isNotNull())
    held = F.substring("CERTIFICAD", -1, 1).isin("0", "1")
    train_labels = [r.label for r in labelled.where(~held).select("label").collect()]
    truth = {(r.ANO_EJE, r.SEC_EJEC, r.CERTIFICAD, r.SECUENCIA): r.label
             for r in labelled.where(held).collect()}
    pred = jobs.predict_generica_from_glosa(spark, path).collect()
    assert {(r.ano_eje, r.sec_ejec, r.certificado, r.secuencia) for r in pred} == set(truth)
    assert {r.predicted for r in pred} <= set(train_labels)
    accuracy = sum(truth[(r.ano_eje, r.sec_ejec, r.certificado, r.secuencia)] == r.predicted
                   for r in pred) / len(pred)
    top = Counter(train_labels).most_common(1)[0][0]
    baseline = sum(v == top for v in truth.values()) / len(truth)
    assert accuracy >= baseline - 0.01


def test_forecast_covers_remaining_months(spark, sf_dir):
    out = jobs.accrual_forecast_by_unit(spark, sf_dir).collect()
    assert out
    monthly = learning.monthly_accrual(spark.read.parquet(f"{sf_dir}/expediente_secuencia.parquet"))
    last = {(r.SEC_EJEC, r.year): r.m for r in
            monthly.groupBy("SEC_EJEC", "year").agg(F.max("month").alias("m")).collect()}
    latest = {}
    for (unit, year), m in last.items():
        if year >= latest.get(unit, (0, 0))[0]:
            latest[unit] = (year, m)
    expected = {(f"{y:04d}", u, month) for u, (y, m) in latest.items() for month in range(m + 1, 13)}
    assert {(r.ano_eje, r.sec_ejec, r.month) for r in out} == expected
    assert all(r.method in ("seasonal", "run_rate") and r.forecast is not None for r in out)


def test_segments_assign_every_supplier(spark, sf_dir):
    out = jobs.supplier_segmentation(spark, sf_dir)
    rows = out.collect()
    assert len({r.ruc for r in rows}) == len(rows)
    assert {r.segment for r in rows} <= set(range(learning.SEGMENTS))
    assert len({r.segment for r in rows}) > 1


def test_forecast_matches_brute_force(spark, sf_dir):
    from erario.sqlref import current_movements_cte
    from conftest import duck
    rows = duck(sf_dir).execute(f"""
        WITH {current_movements_cte(["FECHA_DOC"])}
        SELECT SEC_EJEC, CAST(ANO_EJE AS INTEGER), month(FECHA_DOC),
               COALESCE(SUM(MONTO_NACI), 0)
        FROM cur WHERE CICLO = 'G' AND FASE = 'D' AND FECHA_DOC IS NOT NULL
          AND regexp_full_match(ANO_EJE, '[0-9]{{4}}')
        GROUP BY 1, 2, 3""").fetchall()
    amounts = {}
    for unit, year, month, amount in rows:
        amounts.setdefault(unit, {}).setdefault(year, {})[month] = float(amount)
    expected = {}
    for unit, years in amounts.items():
        target = max(years)
        last = max(years[target])
        ytd = sum(years[target].values())
        past = [y for y in years if y < target]
        for month in range(last + 1, 13):
            if past:
                mean_month = sum(years[y].get(month, 0.0) for y in past) / len(past)
                mean_ytd = sum(v for y in past for m, v in years[y].items() if m <= last) / len(past)
                level = ytd / mean_ytd if mean_ytd > 0 else 1.0
                value = mean_month * level
            else:
                value = ytd / last
            expected[(f"{target:04d}", unit, month)] = round(value, 2)
    got = {(r.ano_eje, r.sec_ejec, r.month): float(r.forecast)
           for r in jobs.accrual_forecast_by_unit(spark, sf_dir).collect()}
    assert set(got) == set(expected)
    for key, value in expected.items():
        assert abs(got[key] - value) <= 0.011, key


def test_segment_features_match_brute_force(spark, sf_dir):
    from erario.sqlref import current_movements_cte
    from conftest import duck
    rows = duck(sf_dir).execute(f"""
        WITH {current_movements_cte(["MONTO_NACI"])},
        sup AS (SELECT DISTINCT ANO_EJE, SEC_EJEC, EXPEDIENTE, CICLO, FASE, SECUENCIA, RUC
                FROM expediente_fase WHERE RUC IS NOT NULL)
        SELECT s.RUC, SUM(m.MONTO_NACI), COUNT(*), COUNT(DISTINCT m.SEC_EJEC)
        FROM cur m JOIN sup s USING (ANO_EJE, SEC_EJEC, EXPEDIENTE, CICLO, FASE, SECUENCIA)
        WHERE m.CICLO = 'G' AND m.FASE = 'D' GROUP BY 1""").fetchall()
    expected = {ruc: (monto, n, units) for ruc, monto, n, units in rows}
    got = {r.ruc: (r.monto, r.movements, r.units)
           for r in jobs.supplier_segmentation(spark, sf_dir).collect()}
    assert got == expected
