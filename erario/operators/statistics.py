"""Order statistics and sampling that scale to groups of any size.

``lower_quantile`` finds an exact order statistic per group without sorting a group. Each
round cuts every open group at about a hundred sketched quantiles, counts the rows in each cut,
and keeps the cut that holds the wanted rank. Groups of any size take the same path; a group is
done when the rank falls on a cut value itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.functions.joins import BROADCAST_LIMIT_BYTES, join_null_safe
from erario.session import ensure_checkpoint_dir

CUTS = 100
# Estimated bytes of a group's row in a broadcast: its keys, bounds and cut values.
GROUP_BYTES = 200 + 24 * CUTS


def _by_group(rows: DataFrame, groups: DataFrame, keys: list[str], count: int) -> DataFrame:
    """``rows`` with their group's values; rows stay where they are unless the groups are too many to broadcast."""
    return join_null_safe(rows, F.broadcast(groups) if count * GROUP_BYTES <= BROADCAST_LIMIT_BYTES else groups, keys)


def lower_quantile(df: DataFrame, keys: list[str], value: str, q: float = 0.5, cuts: int = CUTS) -> DataFrame:
    """Per group: ``n`` and the ``ceil(q * n)``-th smallest ``value`` (nulls left out).

    For q = 0.5 this is the lower median.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rows = df.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    kind = rows.schema["_v"].dataType
    empty = F.lit(None).cast(kind)
    open_groups = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
                   .select(*keys, "n", F.ceil(F.lit(q) * F.col("n")).cast("long").alias("_r"),
                           empty.alias("_lo"), empty.alias("_hi")).checkpoint())
    found = None
    while count := open_groups.count():
        # Rows strictly between the bounds; _r is the rank still wanted among them.
        rows = (_by_group(rows, open_groups.select(*keys, "_lo", "_hi"), keys, count)
                .where((F.col("_lo").isNull() | (F.col("_v") > F.col("_lo")))
                       & (F.col("_hi").isNull() | (F.col("_v") < F.col("_hi")))).drop("_lo", "_hi"))
        shares = [i / cuts for i in range(cuts + 1)]
        cut = rows.groupBy(*keys).agg(F.array_distinct(F.percentile_approx("_v", shares, 20 * cuts)).alias("_cuts"))
        cut = join_null_safe(open_groups, cut, keys).checkpoint()
        # Cut i holds the values equal to the i-th cut value (odd places) or between it and the last one (even places).
        at = F.size(F.filter("_cuts", lambda c: c < F.col("_v")))
        place = 2 * at + F.array_contains("_cuts", F.col("_v")).cast("int")
        held = _by_group(rows, cut.select(*keys, "_cuts"), keys, count).groupBy(*keys, place.alias("_at")).agg(
            F.count(F.lit(1)).alias("_n"))
        upto = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_at"))
        hit = (join_null_safe(held.withColumn("_upto", upto), cut, keys)
               .where((F.col("_upto") >= F.col("_r")) & (F.col("_upto") - F.col("_n") < F.col("_r"))))
        i = (F.col("_at") / 2).cast("int")
        hit = hit.select(*keys, "n", (F.col("_r") - F.col("_upto") + F.col("_n")).alias("_r"),
                         F.when(F.col("_at") % 2 == 1, F.get("_cuts", i)).alias("_found"),
                         F.coalesce(F.get("_cuts", i - 1), "_lo").alias("_lo"),
                         F.coalesce(F.get("_cuts", i), "_hi").alias("_hi")).checkpoint()
        done = hit.where("_found IS NOT NULL").select(*keys, "n", F.col("_found").alias(value))
        found = done if found is None else found.unionByName(done)
        open_groups = hit.where("_found IS NULL").drop("_found")
    return found if found is not None else open_groups.select(*keys, "n", F.col("_lo").alias(value))


def mad_outliers(df: DataFrame, keys: list[str], value: str, min_rows: int = 20,
                 factor: int = 10) -> DataFrame:
    """Rows whose distance to the group's lower median exceeds ``factor`` times the MAD.

    The MAD is the lower median of the absolute distances to the lower median.
    Groups with fewer than ``min_rows`` values, or a MAD of zero, have no outliers.
    """
    rows = df.where(F.col(value).isNotNull())
    med = lower_quantile(rows, keys, value).where(F.col("n") >= min_rows) \
        .select(*keys, F.col(value).alias("median"))
    med = med.checkpoint()
    groups = med.count()
    dist = _by_group(rows, med, keys, groups).withColumn("_dist", F.abs(F.col(value) - F.col("median")))
    mad = lower_quantile(dist, keys, "_dist").select(*keys, F.col("_dist").alias("mad"))
    return (_by_group(dist, mad, keys, groups)
            .where((F.col("mad") > 0) & (F.col("_dist") > F.lit(factor) * F.col("mad")))
            .drop("_dist"))


def unit_interval_hash(seed: int, *cols: str | Column) -> Column:
    """A number in [0, 1) fixed by the seed and the row's values, not by partitioning."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return (F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53))


def bernoulli_sample(df: DataFrame, p: float, seed: int, key: list[str]) -> DataFrame:
    """Each row kept independently with probability ``p``, reproducibly by seed and key."""
    if not 0.0 <= p <= 1.0:
        raise ValueError("sampling probability must be within [0, 1]")
    return df.where(unit_interval_hash(seed, *key) < F.lit(p))
