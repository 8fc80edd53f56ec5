"""Phrases whose words keep together, mined best first per language.

A phrase of 2 to 4 words scores twice its count over the summed counts of the two parts it
is cut into, at its weakest cut. Counting every longer phrase of a corpus is what makes this
dear, so phrases grow only where it can matter. A pair of words bounds all phrases that start with
it: none is more frequent than the pair, and none of their cuts scores better than the pair's
count allows. The search expands the pairs with the highest bounds, which counts every longer
phrase around them, and stops in a language once enough phrases survive above all bounds left.

What a task must know about frequent words and pairs travels as bit tables of fixed size. Pairs are
counted by hash first, and only those that can be frequent by their words. Two entries that share a
bit or a hash cost some counting, never a result: all counts used are exact.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.session import ensure_checkpoint_dir, ship_package

MIN_COUNT = 30
TOP = 2000
MAX_WORDS = 4
TABLE_BITS = 1 << 26
CHUNK_BYTES = 4 << 20           # text that a task splits into words at once
PAIR_FACTOR = 1_000_003

# A-Z become a-z, tabs become spaces, and everything that ends a piece becomes a line feed.
_FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\v\f\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")


@dataclass
class Words:
    """The words of some texts as numbers into a dictionary, with the piece that each lies in."""

    dictionary: pa.Array
    codes: np.ndarray
    pieces: np.ndarray

    def adjacent(self) -> np.ndarray:
        """Whether each word but the last is followed by another one in its piece."""
        return self.pieces[:-1] == self.pieces[1:]

    def count(self, starts: np.ndarray, size: int) -> tuple[pa.Array, np.ndarray]:
        """Distinct phrases of ``size`` words at the places ``starts``, and how often each occurs."""
        keys = self.codes[starts]
        for k in range(1, size):
            if k > 1:
                keys = np.unique(keys, return_inverse=True)[1]
            keys = keys * len(self.dictionary) + self.codes[starts + k]
        _, first, counts = np.unique(keys, return_index=True, return_counts=True)
        parts = [self.dictionary.take(pa.array(self.codes[starts[first] + k])) for k in range(size)]
        return pc.binary_join_element_wise(*parts, " "), counts


def split_words(texts: pa.Array) -> Words:
    """Lower-case the texts' A-Z and split them into pieces and words."""
    texts = pa.concat_arrays([texts.cast(pa.string())])
    _, ends, data = texts.buffers()
    folded = (data.to_pybytes() if data else b"").translate(_FOLDED)
    pieces = pc.split_pattern(pa.StringArray.from_buffers(len(texts), ends, pa.py_buffer(folded), offset=texts.offset), "\n")
    words = pc.split_pattern(pieces.flatten(), " ")
    filled = pc.greater(pc.binary_length(words.flatten()), 0)
    coded = words.flatten().filter(filled).dictionary_encode()
    return Words(coded.dictionary, coded.indices.to_numpy().astype(np.int64),
                 pc.list_parent_indices(words).filter(filled).to_numpy())


@dataclass
class Grown:
    """Which words and pairs are frequent, and which pairs to expand, as bit tables."""

    words: np.ndarray | None = None
    pairs: np.ndarray | None = None
    expanded: np.ndarray | None = None


def _marked(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (table[places >> 6] >> (places & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


def _word_hashes(words: Words, group: str) -> np.ndarray:
    seed = zlib.crc32(f"{group}\t".encode())
    return np.array([zlib.crc32(w, seed) for w in words.dictionary.cast(pa.binary()).to_pylist()], np.int64)


def _frequent_pairs(words: Words, hashes: np.ndarray, grown: Grown) -> np.ndarray:
    """Whether each word but the last starts a pair of frequent words."""
    frequent = _marked(grown.words, hashes % TABLE_BITS)[words.codes]
    return words.adjacent() & frequent[:-1] & frequent[1:]


def _phrases(words: Words, group: str, grown: Grown) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Counted phrases of the next sizes: words, then frequent pairs, then what expands chosen pairs."""
    if grown.words is None:
        yield words.dictionary, np.bincount(words.codes, minlength=len(words.dictionary))
        yield pa.array([""]), np.array([len(words.codes)])
        return
    hashes = _word_hashes(words, group)
    pairs = _frequent_pairs(words, hashes, grown)
    hashes = hashes[words.codes]
    places = (hashes[:-1] * PAIR_FACTOR + hashes[1:]) % TABLE_BITS
    pairs &= _marked(grown.pairs, places)
    if grown.expanded is None:
        yield words.count(np.flatnonzero(pairs), 2)
        return
    expanded = pairs & _marked(grown.expanded, places)
    for size in range(3, MAX_WORDS + 1):
        span = size - 1
        if len(pairs) < span:
            return
        inside = np.lib.stride_tricks.sliding_window_view(pairs, span).all(axis=1)
        chosen = np.lib.stride_tricks.sliding_window_view(expanded, span).any(axis=1)
        yield words.count(np.flatnonzero(inside & chosen), size)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    """The words of a few megabytes of one group's texts at a time."""
    for batch in batches:
        groups = batch["group"].dictionary_encode()
        for code, group in enumerate(groups.dictionary.to_pylist()):
            texts = batch["text"].filter(pc.equal(groups.indices, code))
            chunks = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // CHUNK_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(chunks)) + 1).tolist(), len(texts)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                yield group, split_words(texts.slice(start, end - start))


def count_phrases(docs: DataFrame, grown: Grown, min_count: int) -> DataFrame:
    """Phrases of ``docs`` (``group``, ``text``) that occur ``min_count`` times: ``group``, ``phrase``, ``a``."""
    ship_package()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, words in _chunks(batches):
            for phrases, counts in _phrases(words, group, grown):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([group] * len(phrases), pa.string()), phrases.cast(pa.string()), pa.array(counts, pa.int64())],
                    ["group", "phrase", "a"])

    return (docs.mapInArrow(count, "group string, phrase string, a long")
            .groupBy("group", "phrase").agg(F.sum("a").alias("a")).where(F.col("a") >= min_count))


def frequent_pair_places(docs: DataFrame, grown: Grown, min_count: int) -> DataFrame:
    """Places in the bit table of all pairs that occur ``min_count`` times, and of a few that share their hashes."""
    ship_package()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, words in _chunks(batches):
            hashes = _word_hashes(words, group)
            starts = np.flatnonzero(_frequent_pairs(words, hashes, grown))
            hashes = hashes[words.codes]
            pairs, counts = np.unique(hashes[starts] << 32 | hashes[starts + 1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts, pa.int64())], ["pair", "a"])

    pairs = docs.mapInArrow(count, "pair long, a long").groupBy("pair").agg(F.sum("a").alias("a")).where(F.col("a") >= min_count)
    first, second = F.shiftrightunsigned("pair", 32), F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    return pairs.select(((first * PAIR_FACTOR + second) % TABLE_BITS).alias("place"))


def _word_hash(group: Column, word: Column) -> Column:
    return F.crc32(F.concat(group, F.lit("\t"), word).cast("binary"))


def _pair_place(group: Column, pair: Column) -> Column:
    return (_word_hash(group, F.substring_index(pair, " ", 1)) * PAIR_FACTOR
            + _word_hash(group, F.substring_index(pair, " ", -1))) % TABLE_BITS


def _bit_table(rows: DataFrame, place: Column) -> np.ndarray:
    """A bit for every place; at most ``TABLE_BITS / 64`` numbers reach the driver."""
    found = (rows.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("slot"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits")).toPandas())
    table = np.zeros(TABLE_BITS // 64, np.int64)
    table[found["slot"].to_numpy(np.int64)] = found["bits"]
    return table.view(np.uint64)


def _score(a: str, parts: str) -> Column:
    """Exact for counts of any size."""
    return F.expr(f"2000000BD * cast({a} as decimal(20,0)) div cast({parts} as decimal(21,0))")


def score_pairs(words: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` with the counts of both words, their score, and the ``bound`` of all phrases they start."""
    def part(name: str, count: str) -> DataFrame:
        return words.select("group", F.col("phrase").alias(name), F.col("a").alias(count))

    both = (pairs.withColumn("first", F.substring_index("phrase", " ", 1))
            .withColumn("second", F.substring_index("phrase", " ", -1))
            .join(part("first", "l"), ["group", "first"]).join(part("second", "r"), ["group", "second"]))
    return both.select("group", "phrase", "a", "l", "r", _score("a", "l + r").alias("score"), _score("a", "l + a").alias("bound"))


def score_longer(longer: DataFrame, counts: DataFrame) -> DataFrame:
    """``longer`` with the parts' counts at the weakest cut and its score.

    ``missing`` names a part that was not counted, if any; it counts as often as the phrase, which makes
    the score an upper bound.
    """
    words = F.split("phrase", " ")
    cuts = longer.withColumn("k", F.explode(F.sequence(F.lit(1), F.size(words) - 1)))
    cuts = (cuts.withColumn("left", F.array_join(F.slice(words, 1, F.col("k")), " "))
            .withColumn("right", F.array_join(F.slice(words, F.col("k") + 1, F.size(words)), " ")))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("group", F.col("phrase").alias(side), F.col("a").alias(count)), ["group", side], "left")
    missing = F.when(F.col("l").isNull(), F.col("left")).when(F.col("r").isNull(), F.col("right"))
    cuts = cuts.withColumn("missing", missing).fillna({"l": 0, "r": 0})
    cuts = cuts.withColumn("l", F.greatest("l", "a")).withColumn("r", F.greatest("r", "a"))
    weakest = F.min(F.struct(_score("a", "l + r").alias("score"), "k", "l", "r")).alias("w")
    return (cuts.groupBy("group", "phrase", "a").agg(weakest, F.max("missing").alias("missing"))
            .select("group", "phrase", "a", "w.l", "w.r", "w.score", "missing"))


def drop_contained(scored: DataFrame, longer: DataFrame) -> DataFrame:
    """``scored`` without phrases that lie in a longer one with at least four fifths of their count.

    One more word is enough to look at: a phrase around it is no more frequent.
    """
    words = F.split("phrase", " ")
    inner = F.array(F.array_join(F.slice(words, 1, F.size(words) - 1), " "), F.array_join(F.slice(words, 2, F.size(words)), " "))
    around = (longer.select("group", "a", F.explode(inner).alias("phrase"))
              .groupBy("group", "phrase").agg(F.max("a").alias("around")))
    kept = F.col("around").isNull() | (5 * F.col("around").cast("decimal(20,0)") < 4 * F.col("a").cast("decimal(20,0)"))
    return scored.join(around, ["group", "phrase"], "left").where(kept).drop("around")


def mine_collocations(docs: DataFrame, text: str = "text", group: str = "lang", top: int = TOP,
                      min_count: int = MIN_COUNT) -> DataFrame:
    """The ``top`` phrases of each group by score, then count, then text: ``group``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``a`` counts the phrase, ``l`` and ``r`` the parts at its weakest cut, ``n`` the group's words. Phrases do not
    cross punctuation or line breaks. A null group is ``und``; null and empty texts have no words. Repeated rows
    count each time. A group without phrases of ``min_count`` occurrences has no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("group"), F.coalesce(text, F.lit("")).alias("text"))
    words = count_phrases(docs, Grown(), min_count).checkpoint()
    totals = words.where("phrase = ''").select("group", F.col("a").alias("n"))
    words = words.where("phrase <> ''")
    grown = Grown(_bit_table(words, _word_hash(F.col("group"), F.col("phrase")) % TABLE_BITS))
    grown.pairs = _bit_table(frequent_pair_places(docs, grown, min_count), F.col("place"))
    pairs = score_pairs(words, count_phrases(docs, grown, min_count)).checkpoint()

    reach = 2 * top
    best = Window.partitionBy("group").orderBy(F.desc("score"))
    floors = totals.select("group", F.lit(None).cast("long").alias("settled"))
    needed = pairs.select("group", "phrase").limit(0)
    while True:
        # Phrases that score at least the floor are looked for: all of them start with a pair whose bound does too.
        lowest = (pairs.withColumn("place", F.row_number().over(best)).where(F.col("place") <= reach)
                  .groupBy("group").agg(F.when(F.count("*") == reach, F.min("score")).otherwise(0).alias("lowest")))
        floor = floors.join(lowest, "group", "left").select("group", F.coalesce("settled", "lowest", F.lit(0)).alias("floor")).checkpoint()
        while True:
            chosen = pairs.join(floor, "group").where("bound >= floor").select("group", "phrase").union(needed)
            grown.expanded = _bit_table(chosen, _pair_place(F.col("group"), F.col("phrase")))
            longer = count_phrases(docs, grown, min_count).checkpoint()
            counts = words.union(pairs.select("group", "phrase", "a")).union(longer)
            scored = score_longer(longer, counts).join(floor, "group").where("score >= floor").checkpoint()
            open_parts = scored.where("missing is not null").select("group", F.substring_index("missing", " ", 2).alias("phrase")).distinct()
            if open_parts.isEmpty():
                break
            needed = needed.union(open_parts).checkpoint()
        ranked = (pairs.select("group", "phrase", "a", "l", "r", "score").join(floor, "group").where("score >= floor")
                  .unionByName(scored.drop("missing")))
        survivors = drop_contained(ranked, longer).checkpoint()
        found = survivors.groupBy("group").agg(F.count("*").alias("found"))
        floors = floor.join(found, "group", "left").select(
            "group", F.when((F.col("found") >= top) | (F.col("floor") == 0), F.col("floor")).alias("settled")).checkpoint()
        if floors.where("settled is null").isEmpty():
            break
        reach *= 2
    order = Window.partitionBy("group").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (survivors.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(totals, "group")
            .select("group", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
