"""Find training documents that contain benchmark passages, by spaced-seed hashing.

A mask picks some positions of a short run of words and ignores the others, so the hash of
the picked words survives a replaced word in between. Hashes of all runs of the benchmark are
joined with those of all documents. Around each hit, the words of the item and of the document
are compared one by one. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.llm.common import text_key

# Word offsets that a seed compares. Each mask alone hits every run of 13 words of which 11 agree, and together
# they hit every item of 12 words of which 10 agree.
MASKS = ((0, 1, 3, 6, 7), (0, 1, 4, 6, 7))
# Together they hit every item of 8 to 11 words that agrees in 80%. Shorter items are compared whole.
SHORT_MASKS = ((0, 1, 2, 3), (0, 1, 2, 4))
SHORT_ITEM, WHOLE_ITEM = 11, 7
OVERLAP_WORDS = 13
MIN_AGREEMENT = 0.8
# Benchmark words per block. One block's seeds are broadcast: about 100 bytes for each word and mask.
BLOCK_WORDS = 200_000


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-cased words (runs of letters and digits) of a text, in order."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(words, lambda w: F.xxhash64(w))


def masks_for(length: int) -> tuple[tuple[int, ...], ...]:
    """The masks that find an item of ``length`` words."""
    return MASKS if length > SHORT_ITEM else SHORT_MASKS if length > WHOLE_ITEM else (tuple(range(length)),)


def _seeds(hashes: Column, at: Column, masks: list[tuple[int, ...]], fits: Column | None = None) -> Column:
    """Hashes of the words that each mask picks from ``at`` on; null beyond the end and for masks not in ``fits``."""
    found = []
    for i, offsets in enumerate(masks):
        picked = [F.get(hashes, at + o) for o in offsets]
        used = picked[-1].isNotNull() if fits is None else picked[-1].isNotNull() & F.array_contains(fits, i)
        found.append(F.when(used, F.xxhash64(F.lit(i), *picked)))
    return F.array(*found)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document and benchmark item that overlap.

    They overlap if, around a seed hit, 13 aligned words in a row (the whole item, if it is
    shorter) agree in at least 80%. Returns the two ids, ``agreeing`` (equal words along the best
    alignment), ``item_words`` and ``start_word`` (where in the document the item would begin).
    Null texts have no words. Items of fewer than eight words are found where all their words occur in a row, so leave out
    items that are ordinary phrases. Repeated documents and items each give their overlaps once per pair of ids.
    """
    no_words = F.xxhash64(F.lit(""))
    items = (benchmark.select(F.col(item_id).alias("item"), word_hashes(F.col(item_text)).alias("all"))
             .select("item", F.filter("all", lambda h: h != no_words).alias("words")).distinct()
             .withColumn("key", F.xxhash64("item", "words")))
    length = F.least(F.size("words"), F.lit(SHORT_ITEM + 1))
    sizes = items.groupBy(length.alias("length")).agg(F.sum(F.size("words")).alias("words")).where("length > 0").collect()
    blocks = max(1, -(-sum(r["words"] for r in sizes) // BLOCK_WORDS))
    # Masks for short items cost time at every place of every document, so only those that an item needs are used.
    masks = sorted({m for r in sizes for m in masks_for(r["length"])} or set(MASKS))
    fits = F.get(F.lit([[i for i, m in enumerate(masks) if n and m in masks_for(n)] for n in range(SHORT_ITEM + 2)]), length)
    tokens = docs.select(F.col(doc_id).alias("doc"), word_hashes(F.col(text)).alias("h"))
    last = min(offsets[-1] for offsets in masks)
    # explode_outer: for a plain explode the optimizer would compute the hashes again in a filter.
    places = tokens.select("doc", "h", F.explode_outer(
        F.sequence(F.lit(0), F.greatest(F.size("h") - last - 1, F.lit(0)))).alias("p"))
    seeds = places.select("doc", "h", "p", F.explode_outer(_seeds(F.col("h"), F.col("p"), masks)).alias("seed"))
    found = None
    for block in range(blocks):
        part = items.where(F.pmod("key", F.lit(blocks)) == block)
        index = (part.select("key", "words", fits.alias("fits"), F.explode(F.sequence(F.lit(0), F.size("words"))).alias("q"))
                 .select("key", "q", F.size("words").alias("n"),
                         F.explode(_seeds(F.col("words"), F.col("q"), masks, F.col("fits"))).alias("seed")).where("seed IS NOT NULL"))
        hits = (seeds.join(F.broadcast(index), "seed")
                .select("doc", "key", "n", (F.col("p") - F.col("q")).alias("start"),
                        F.expr("slice(h, greatest(p - q, 0) + 1, n + least(p - q, 0))").alias("near")))
        aligned = (hits.groupBy("doc", "key", "n", "start").agg(F.first("near").alias("near"))
                   .join(F.broadcast(part), "key"))
        found = aligned if found is None else found.unionByName(aligned)
    width = F.least(F.col("n"), F.lit(OVERLAP_WORDS))
    agree = F.transform(F.sequence(F.lit(0), F.col("n") - 1), lambda i: F.when(
        F.get("near", i + F.least("start", F.lit(0))) == F.get("words", i), 1).otherwise(0))
    dense = F.exists(F.sequence(F.lit(0), F.col("n") - F.col("width")), lambda i: F.aggregate(
        F.slice("agree", i + 1, F.col("width")), F.lit(0), lambda a, b: a + b) >= F.col("width") * MIN_AGREEMENT)
    return (found.withColumn("agree", agree).withColumn("width", width).where(dense)
            .select("doc", "item", F.aggregate("agree", F.lit(0), lambda a, b: a + b).alias("agreeing"),
                    F.col("n").alias("item_words"), F.col("start").alias("start_word"))
            .groupBy("doc", "item").agg(F.max(F.struct("agreeing", "item_words", "start_word")).alias("best"))
            .select(F.col("doc").alias(doc_id), F.col("item").alias(item_id), "best.*"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the documents that overlap a benchmark item. Their ids play no part."""
    texts = docs.select(text_key(F.col(text)).alias("_leak"), F.col(text).alias("text"))
    leaks = benchmark_overlaps(texts, benchmark, "_leak").select("_leak").distinct()
    return docs.join(leaks, text_key(F.col(text)) == F.col("_leak"), "left_anti")
