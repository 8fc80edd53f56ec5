"""Hierarchy walks: reference SQL on the tables, and hand-built trees with cycles."""

import pytest

from erario.operators.hierarchy import walk_to_root
from erario.plans import jobs, reference_sql

from conftest import assert_same_rows, duck, rows_of_spark, rows_of_sql

NAMES = ["area_hierarchy_paths", "certificate_phase_lineage", "expediente_phase_chain",
         "accrual_rollup_by_area_tree"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_hierarchy_matches_sql(spark, name, folder, request):
    path = request.getfixturevalue("sf_dir" if folder == "sf0.01" else "odd_dir")
    df = getattr(jobs, name)(spark, path)
    assert_same_rows(rows_of_spark(df), rows_of_sql(duck(path), reference_sql(name)))


def test_walk_long_chain_orphan_and_cycles(spark):
    chain = [(i, i - 1 if i > 1 else None) for i in range(1, 41)]        # 1 <- 2 <- ... <- 40
    extra = [(100, 999), (101, 100),                                       # orphan chain
             (200, 201), (201, 200), (202, 200),                           # cycle and a tail
             (300, 300)]                                                   # self parent
    nodes = spark.createDataFrame(chain + extra, "id long, parent long")
    out = {r.id: r for r in walk_to_root(spark, nodes, [], "id", "parent", "id", "/").collect()}
    assert (out[40].status, out[40].root, out[40].depth) == ("ok", 1, 39)
    assert out[40].path == "/".join(str(i) for i in range(1, 41))
    assert (out[1].status, out[1].depth, out[1].path) == ("ok", 0, "1")
    assert (out[101].status, out[101].root, out[101].depth, out[101].path) == ("orphan", None, 1, "100/101")
    for node in (200, 201, 202, 300):
        assert (out[node].status, out[node].root, out[node].depth, out[node].path) == ("cycle", None, None, None)
