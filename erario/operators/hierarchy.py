"""Walk parent pointers to the root with pointer doubling.

Every node keeps a pointer to an ancestor, the number of steps to it, and the
path segment in between. Each round joins the walking nodes with the state of
their ancestors, which either finishes them (the ancestor already knows its
root) or doubles the distance they cover. Chains of any length finish in about
log2(length) rounds, each a shuffled equi-join, so no chain or group is ever
gathered in one task. A node still walking once the covered distance exceeds the
largest group cannot reach a root: it lies on, or leads into, a cycle.

Each round's state is checkpointed to the shared checkpoint folder so the
lineage stays short and a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.session import ensure_checkpoint_dir

OK, ORPHAN, CYCLE = "ok", "orphan", "cycle"


def walk_to_root(spark: SparkSession, nodes: DataFrame, keys: list[str], node: str, parent: str,
                 label: str, sep: str, missing_parent: str = ORPHAN) -> DataFrame:
    """Root, depth and path of every node of ``nodes``.

    ``nodes`` holds one row per (``keys``, ``node``) with its ``parent`` (null
    for a root) and a text ``label``. A parent that is not a node either makes
    the node an orphan (``missing_parent='orphan'``: it is the last known node
    of its chain) or a root (``missing_parent='root'``).

    Returns ``keys``, ``node``, ``status`` ('ok', 'orphan' or 'cycle'), ``root``
    (null unless ok), ``depth`` and ``path`` (labels from the top down to the
    node, joined by ``sep``; both null on a cycle).
    """
    ensure_checkpoint_dir(spark)
    base = nodes.select(*keys, node, parent, F.col(label).cast("string").alias("_label"))
    known = base.select(*keys, F.col(node).alias("_pid"), F.lit(True).alias("_known"))
    with_parent = (base.alias("n")
                   .join(known.alias("k"),
                         (F.col("n." + parent) == F.col("k._pid"))
                         & _keys_equal("n", "k", keys), "left")
                   .select(*[F.col("n." + c) for c in keys + [node, parent, "_label"]],
                           F.col("k._known").isNotNull().alias("_parent_known")))
    is_root = F.col(parent).isNull() | (~F.col("_parent_known") & F.lit(missing_parent == "root"))
    is_orphan = F.col(parent).isNotNull() & ~F.col("_parent_known") & F.lit(missing_parent != "root")
    state = with_parent.select(
        *keys, node,
        F.when(is_root | is_orphan, F.lit(None)).otherwise(F.col(parent)).alias("anc"),
        F.when(is_root, F.lit(OK)).when(is_orphan, F.lit(ORPHAN)).alias("status"),
        F.when(is_root, F.col(node)).alias("root"),
        F.when(is_root | is_orphan, F.lit(0)).otherwise(F.lit(1)).alias("depth"),
        F.col("_label").alias("path"))
    largest = nodes.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    state = state.checkpoint()
    covered = 1
    while covered <= largest:
        walking = state.where(F.col("status").isNull())
        if walking.isEmpty():
            break
        done = state.where(F.col("status").isNotNull())
        step = (walking.alias("w")
                .join(state.alias("a"), _anc_cond(keys, node), "left")
                .select(*[F.col("w." + k) for k in keys], F.col("w." + node),
                        F.when(F.col("a.status").isNull(), F.col("a.anc")).alias("anc"),
                        F.col("a.status").alias("status"),
                        F.col("a.root").alias("root"),
                        (F.col("w.depth") + F.col("a.depth")).alias("depth"),
                        F.concat_ws(sep, F.col("a.path"), F.col("w.path")).alias("path")))
        state = done.unionByName(step).checkpoint()
        covered *= 2
    return state.select(
        *keys, node,
        F.coalesce("status", F.lit(CYCLE)).alias("status"),
        F.when(F.col("status") == OK, F.col("root")).alias("root"),
        F.when(F.col("status").isNotNull(), F.col("depth")).cast("int").alias("depth"),
        F.when(F.col("status").isNotNull(), F.col("path")).alias("path"))


def _keys_equal(left: str, right: str, keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & (F.col(f"{left}.{k}") == F.col(f"{right}.{k}"))
    return cond


def _anc_cond(keys: list[str], node: str) -> Column:
    return (F.col("w.anc") == F.col("a." + node)) & _keys_equal("w", "a", keys)
