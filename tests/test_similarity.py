"""Near-duplicate descriptions compared with a brute-force Jaccard over all pairs."""

import itertools

import pytest

from erario.plans import jobs

from conftest import duck


def brute_force(path):
    rows = duck(path).execute("""
        SELECT ANO_EJE, SEC_EJEC, CERTIFICAD, SECUENCIA, min(GLOSA)
        FROM certificado_fase WHERE GLOSA IS NOT NULL GROUP BY ALL""").fetchall()
    items = []
    for a, s, c, q, glosa in rows:
        words = frozenset(w for w in glosa.lower().split() if w)
        if len(words) >= 3:
            items.append((f"{a}|{s}|{c}|{q}", (a, s, c), words))
    out = {}
    for (i1, g1, w1), (i2, g2, w2) in itertools.combinations(items, 2):
        if g1 == g2:
            continue
        j = len(w1 & w2) / len(w1 | w2)
        if j >= 0.8:
            out[tuple(sorted((i1, i2)))] = j
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_near_duplicates_recall_and_precision(spark, folder, request):
    path = request.getfixturevalue("sf_dir" if folder == "sf0.01" else "odd_dir")
    truth = brute_force(path)
    got = {(r.left_id, r.right_id): r.jaccard
           for r in jobs.glosa_near_duplicates(spark, path).collect()}
    assert all(left < right for left, right in got)
    for pair, j in got.items():
        assert j >= 0.8 and abs(truth[pair] - j) < 1e-12
    strong = [p for p, j in truth.items() if j >= 0.9]
    found = sum(1 for p in strong if p in got)
    assert found >= 0.95 * len(strong)
