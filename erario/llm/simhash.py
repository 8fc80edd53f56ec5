"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints that differ in at most ``d`` bits have a common variant within
``d / 2`` bits of either. Every distinct fingerprint is sent to all its variants; those
that meet there are linked after their distance is checked. A variant has a fixed number of
neighbours, so a group is bounded however many documents share a fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.llm.common import connected_components, text_key, vectorized
from erario.session import ensure_checkpoint_dir

BITS = 64
SEED = 42
_BLOCK = 1 << 16


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text as a signed 64-bit integer.

    A-Z are lower-cased and words split at ASCII white space. A bit is set if it is set in
    more than half of the shingles' XXH64 values, repeats counted. A text with fewer words
    than a shingle is one shingle; a text without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), _BLOCK):
        block = hashes[at:at + _BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = 3):
    """The SimHash column of ``text``."""
    def hash_batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([simhash(t, shingle_words) for t in batch], dtype="int64")

    return vectorized(hash_batch, "bigint")(F.col(text))


def fingerprint_links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints ``fp`` within ``max_distance`` bits.

    At each variant, its fingerprints are linked to the smallest one there. Those that meet
    at a variant can be up to twice the radius apart, so every link's distance is checked, and
    for an odd ``max_distance`` all pairs of the (bounded) group are.
    """
    radius = (max_distance + 1) // 2
    masks = [sum(1 << b for b in bits) for k in range(radius + 1) for bits in combinations(range(BITS), k)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    # Each row becomes dozens, so the few bytes of fingerprints are spread over all partitions first.
    partitions = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variants = distinct.repartition(partitions, F.xxhash64("fp")).select("fp", F.explode(F.lit(signed)).alias("mask")).select(
        F.col("fp").bitwiseXOR(F.col("mask")).alias("variant"), "fp")
    met = (variants.groupBy("variant").agg(F.collect_set("fp").alias("fps"))
           .where(F.size("fps") > 1))
    if max_distance % 2:
        pairs = met.select(F.explode("fps").alias("a"), "fps").select("a", F.explode("fps").alias("b"))
        pairs = pairs.where("a < b")
    else:
        pairs = met.select(F.array_min("fps").alias("a"), F.explode("fps").alias("b")).where("a <> b")
    return pairs.distinct().where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)


def simhash_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` (16 hex digits), ``component_id``
    and ``component`` (the smallest fingerprint reachable, a signed integer).

    ``component_id`` is the smallest document id that a chain of links reaches, the row's own
    included. Null and empty texts share fingerprint zero and are linked like others. Rows with
    equal or null ids are kept; a component in which no row has an id has a null
    ``component_id``. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    hashed = docs.select(F.col(doc_id), fingerprints(docs, text, shingle_words).alias("fp")).checkpoint()
    return hashed.join(_classes(hashed, doc_id, max_distance), "fp").select(
        doc_id, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "component")


def _classes(hashed: DataFrame, doc_id: str, max_distance: int) -> DataFrame:
    """``component`` and ``component_id`` of every fingerprint ``fp``."""
    distinct = hashed.groupBy("fp").agg(F.min(doc_id).alias("first_id"))
    roots = connected_components(fingerprint_links(distinct.select("fp"), max_distance))
    placed = (distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
              .withColumn("component", F.coalesce("root", "fp")))
    least = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return placed.join(least, "component").select("fp", "component", "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one row of every SimHash component: the one with the smallest id.

    A row is known by its id and its text, so different texts with equal or null ids are kept apart.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    hashed = docs.select(F.col(doc_id), text_key(F.col(text)).alias("_key"),
                         fingerprints(docs, text, shingle_words).alias("fp")).checkpoint()
    first = (hashed.join(_classes(hashed, doc_id, max_distance), "fp").groupBy("component")
             .agg(F.min(F.struct(F.col(doc_id).isNull(), F.col(doc_id).alias("id"), "_key")).alias("first"))
             .select(F.col("component").alias("_component"), F.col("first.id").alias("_id"), F.col("first._key").alias("_key")))
    kept = docs.join(first, F.col(doc_id).eqNullSafe(F.col("_id")) & (text_key(F.col(text)) == F.col("_key")))
    return kept.dropDuplicates(["_component"]).select(*docs.columns)
