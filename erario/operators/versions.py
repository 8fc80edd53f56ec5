"""Pick the current version of each movement, and merge change batches into it.

Extracts repeat whole rows and re-extract movements with later modification
dates. The current version of a key is its greatest row by a fixed ordering
(nulls lowest). It is computed as one ``max`` over a struct per key: a hash
aggregate with map-side partial aggregation, so repeats collapse before the
shuffle and no key's rows need sorting as a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.functions.nulls import normalize_nulls

MOVEMENT_KEY = ("ANO_EJE", "SEC_EJEC", "EXPEDIENTE", "CICLO", "FASE", "SECUENCIA", "CORRELATIV")
# Versions compare by these columns, in this order, null lowest in each.
VERSION_ORDER = ("FECHA_MODI", "FECHA_MOD", "MONTO_NACI", "ESTADO")


def latest_versions(df: DataFrame, key=MOVEMENT_KEY, order=VERSION_ORDER) -> DataFrame:
    """One row per distinct key: its greatest row by ``order``.

    Remaining columns break ties, so the result is deterministic and applying
    it to its own output changes nothing. Null key values group together.
    """
    key, order = list(key), list(order)
    rest = [c for c in df.columns if c not in key and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    return df.groupBy(*key).agg(best).select(*key, "_best.*").select(*df.columns)


def current_movements(raw_movements: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest version of every spending movement, null tokens read as null.

    With ``columns``, only the key, the ordering columns and those columns are
    read (Parquet prunes the rest) and ties on the ordering columns are broken
    by ``columns`` in table order; the result holds exactly those columns.
    """
    if columns is None:
        return latest_versions(normalize_nulls(raw_movements))
    wanted = set(MOVEMENT_KEY) | set(VERSION_ORDER) | set(columns)
    kept = [c for c in raw_movements.columns if c in wanted]
    return latest_versions(normalize_nulls(raw_movements.select(*kept)))


def latest_in_key_order(df: DataFrame, key=MOVEMENT_KEY, order=VERSION_ORDER) -> DataFrame:
    """``latest_versions`` for writing: each partition holds a range of keys.

    Rows of a year are then already together, and neighbours are alike, so the one shuffle and the files are small.
    """
    return latest_versions(df.repartitionByRange(*key), key, order)


def merge_latest(target: DataFrame, batch: DataFrame, key=MOVEMENT_KEY,
                 order=VERSION_ORDER) -> DataFrame:
    """Target after merging a batch: newer versions replace, new keys insert.

    A batch row that is not greater than the target row of its key changes
    nothing, so replaying a batch is a no-op.
    """
    aligned = batch.select(*[F.col(c).cast(t).alias(c) for c, t in target.dtypes])
    return latest_in_key_order(target.unionByName(aligned), key, order)
