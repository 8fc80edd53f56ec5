"""Join helpers: size-checked broadcast and keys written as one text id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest estimated size of a side that is broadcast by hand (bytes). Beyond it
# the join is left to the planner (sort-merge, or AQE's runtime choice).
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of ``df``'s optimised plan, if it has one."""
    try:
        stats = df._jdf.queryExecution().optimizedPlan().stats()
        return int(str(stats.sizeInBytes()))
    except Exception:
        return None


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Hint a broadcast only when the planner's size estimate is under ``limit``.

    Catalog tables such as areas, sources and classifiers are a few hundred rows;
    if one grows past the limit the hint is not applied and the planner falls
    back to a shuffled join.
    """
    size = estimated_bytes(df)
    if size is not None and size <= limit:
        return F.broadcast(df)
    return df


def key_id(*cols: str | Column) -> Column:
    """Key fields joined by ``'|'`` with null written as empty text."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(""))
             for c in cols]
    return F.concat_ws("|", *parts)


def row_digest(df: DataFrame, columns: list[str] | None = None) -> Column:
    """A 128-bit digest of the row's values: two seeded ``xxhash64`` of all columns.

    Each value is preceded by its null flag, so rows that differ only in which
    column is null still differ. Equal rows have equal digests; distinct rows
    collide with probability about 2**-128, so a digest stands for the whole row
    in de-duplication while costing 16 bytes.
    """
    names = columns if columns is not None else df.columns
    values = [part for c in names for part in (F.col(c).isNull(), F.col(c))]
    return F.struct(F.xxhash64(F.lit(17), *values).alias("h1"),
                    F.xxhash64(F.lit(41), *values).alias("h2"))


def distinct_rows(df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns of the distinct whole rows of ``df``, repeats of a row once.

    Rows are told apart by their digest, so only ``keep`` and 16 bytes per row
    are shuffled, however wide the table.
    """
    return (df.select(*keep, row_digest(df).alias("_row"))
            .dropDuplicates([*keep, "_row"]).drop("_row"))


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null equals null, keeping ``left``'s key columns.

    Spark plans ``<=>`` keys as an ordinary hash or sort-merge equi-join.
    """
    l_alias, r_alias = left.alias("_l"), right.alias("_r")
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}"))
    extra = [c for c in right.columns if c not in keys]
    return l_alias.join(r_alias, cond, how).select(
        *[F.col(f"_l.{c}") for c in left.columns], *[F.col(f"_r.{c}") for c in extra])
