"""Shards of near-equal size by k-d tree partitioning.

The tree splits a node along its widest metadata dimension at the weighted median, so each side
gets its share of the bytes. Documents in a shard are then close in their metadata. Medians are
found on all rows by narrowing histograms: each round counts bytes in a fixed number of bins per
node and keeps the bin that holds the median. Only those counts leave the executors.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.session import ensure_checkpoint_dir

BIN_BITS = 12
VALUE_BITS = 30     # of a scaled coordinate; as many bits of a row hash follow, which part equal values
TOLERANCE = 0.0005  # of a shard's bytes
SLOT_ROWS = 100_000


@dataclass
class _Split:
    """A node's pending split: the median lies in ``[low, low + 2**bits)``."""

    dimension: int
    wanted: float       # bytes still to find at or after ``low`` for the left side
    low: int = 0
    bits: int = 2 * VALUE_BITS
    done: bool = False


def _by_node(values: list[int], node: str = "_node") -> Column:
    """The value of each row's node."""
    return F.get(F.lit(values), F.col(node))


def _scaled(value: Column, low: float | None, high: float | None) -> Column:
    span = (high - low) if low is not None and high > low else 1.0
    part = F.coalesce((value - F.lit(low or 0.0)) / F.lit(span), F.lit(0.0))
    return F.floor(part * (2 ** VALUE_BITS - 1)).cast("long")


def _narrow(rows: DataFrame, splits: list[_Split], tolerance: float) -> None:
    """One histogram round for every unfinished split."""
    position = F.get(F.col("_at"), _by_node([s.dimension for s in splits]))
    shift = _by_node([max(0, s.bits - BIN_BITS) for s in splits])
    offset = position - _by_node([s.low for s in splits])
    bins = (rows.where(_by_node([not s.done for s in splits])).select("_node", "_weight", offset.alias("_offset"), shift.alias("_shift"))
            .where((F.col("_offset") >= 0) & (F.expr("_offset") < F.pow(F.lit(2.0), F.col("_shift") + BIN_BITS)))
            .select("_node", F.expr("shiftright(_offset, _shift)").alias("bin"), "_weight")
            .groupBy("_node", "bin").agg(F.sum("_weight").alias("bytes")))
    before = F.sum("bytes").over(Window.partitionBy("_node").orderBy("bin")) - F.col("bytes")
    wanted = _by_node([s.wanted for s in splits])
    crossed = (bins.withColumn("before", before).where(F.col("before") <= wanted)
               .groupBy("_node").agg(F.max(F.struct("bin", "before", "bytes")).alias("last")).collect())
    for node, (found, before_bytes, held) in ((r["_node"], r["last"]) for r in crossed):
        split = splits[node]
        width = max(0, split.bits - BIN_BITS)
        split.low += found << width
        split.wanted -= before_bytes
        split.bits = width
        if width == 0 or held <= tolerance:
            split.low += (split.wanted > held / 2) << width
            split.done = True


def kd_shards(docs: DataFrame, dimensions: list[Column], size: Column, shards: int | None = None,
              target_bytes: int | None = None) -> DataFrame:
    """``docs`` plus ``shard`` (from 0) and ``slot``, the row's number in its shard (from 0, no gaps).

    ``dimensions`` are numeric metadata, ``size`` a row's bytes. Give the number of ``shards`` or their
    ``target_bytes``. Null metadata count as the smallest value. Rows with equal metadata, repeated rows too, are parted
    by a hash, so a large group of them is split like any other. ``docs`` should hold only what the result needs: its rows
    are checkpointed. An empty table gives an empty result; columns named ``shard`` or ``slot`` are replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    names = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    rows = docs.select(*names, size.cast("double").alias("_weight"), F.array(*[d.cast("double") for d in dimensions]).alias("_value"),
                       F.monotonically_increasing_id().alias("_row")).checkpoint()
    ranges = rows.agg(F.sum("_weight"), F.count(F.lit(1)), *[f(F.get("_value", F.lit(i))) for i in range(len(dimensions))
                                                            for f in (F.min, F.max)]).first()
    total, count = ranges[0] or 0.0, ranges[1]
    if shards is None:
        shards = max(1, round(total / target_bytes))
    part = F.pmod(F.xxhash64("_row"), F.lit(1 << VALUE_BITS))
    at = [F.shiftleft(_scaled(F.get("_value", F.lit(i)), ranges[2 + 2 * i], ranges[3 + 2 * i]), VALUE_BITS) + part
          for i in range(len(dimensions))]
    rows = rows.select(*names, "_weight", "_row", F.array(*at).alias("_at"), F.lit(0).alias("_node")).checkpoint()
    leaves = [shards]       # shards still to be cut from each node, in shard order
    while count and max(leaves) > 1:
        spread = {r["_node"]: r for r in rows.groupBy("_node").agg(F.sum("_weight").alias("bytes"), *[
            (F.max(F.get("_at", F.lit(i))) - F.min(F.get("_at", F.lit(i)))).alias(f"w{i}") for i in range(len(dimensions))]).collect()}
        splits = []
        for node, n in enumerate(leaves):
            seen = spread.get(node)
            widest = max(range(len(dimensions)), key=lambda i: seen[f"w{i}"]) if seen else 0
            splits.append(_Split(widest, (seen["bytes"] if seen else 0.0) * (n // 2) / n, done=n == 1 or not seen))
        while not all(s.done for s in splits):
            _narrow(rows, splits, TOLERANCE * total / shards)
        first = [0, *accumulate(1 + (n > 1) for n in leaves[:-1])]
        right = _by_node([n > 1 for n in leaves]) & (
            F.get("_at", _by_node([s.dimension for s in splits])) >= _by_node([s.low for s in splits]))
        rows = rows.withColumn("_node", _by_node(first) + right.cast("int")).checkpoint()
        leaves = [part for n in leaves for part in ((n // 2, n - n // 2) if n > 1 else (1,))]
    return _numbered(rows.withColumn("shard", F.col("_node")), count).select(*names, "shard", "slot")


def _numbered(rows: DataFrame, count: int) -> DataFrame:
    """Number the rows of each shard in buckets of about 100,000, so that no task holds a whole shard."""
    buckets = max(1, count // SLOT_ROWS)
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64("_row"), F.lit(buckets)))
    sizes = dealt.groupBy("shard", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select("shard", "_bucket", (F.sum("_n").over(
        Window.partitionBy("shard").orderBy("_bucket")) - F.col("_n")).alias("_start"))
    place = F.row_number().over(Window.partitionBy("shard", "_bucket").orderBy("_row"))
    return (dealt.withColumn("_place", place).join(starts, ["shard", "_bucket"])
            .withColumn("slot", (F.col("_start") + F.col("_place") - 1).cast("long")))
