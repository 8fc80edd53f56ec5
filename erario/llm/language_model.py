"""Score texts with a hierarchical Pitman-Yor language model of word pairs.

Every word opens a restaurant for the words that follow it. Customers are the training tokens, dishes are
words, and each table of a restaurant is a customer of the parent restaurant that all contexts share. The
parent's own base is uniform over the known words and one unknown word. Gibbs sweeps reseat the
customers of each dish, in the contexts and then in the parent, given all others' tables; a text's score averages the predictive probabilities of the
sweeps after the burn-in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.session import ensure_checkpoint_dir, ship_package

DISCOUNT = 0.75         # of the word restaurants
STRENGTH = 1.0
ROOT_DISCOUNT = 0.6     # of the shared parent
ROOT_STRENGTH = 10.0
SWEEPS = 3
BURN_IN = 1
END = ""                # the token after a text's last word; it is also the context of the first


def word_pairs(docs: DataFrame, text: str, held_out: Column) -> DataFrame:
    """All word pairs of every text: ``key`` (of the text), ``held``, ``u`` (context), ``w``.

    Words are lower-cased (A-Z), split at ASCII white space and hashed to 64 bits.
    """
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.filter(F.split(lower, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashes = F.transform(F.concat(F.array(F.lit(END)), words, F.array(F.lit(END))), lambda w: F.xxhash64(w))
    tokens = docs.select(F.xxhash64(text).alias("key"), held_out.alias("held"), hashes.alias("h"))
    at = tokens.select("key", "held", "h", F.explode_outer(F.sequence(F.lit(1), F.size("h") - 1)).alias("i"))
    return at.select("key", "held", F.get("h", F.col("i") - 1).alias("u"), F.get("h", F.col("i")).alias("w"))


def seat(counts: np.ndarray, tables: np.ndarray, opened: np.ndarray, parent: np.ndarray, rng: np.random.Generator,
         strength: float = STRENGTH, discount: float = DISCOUNT) -> np.ndarray:
    """New table counts after every customer of each dish was taken out and seated again.

    ``opened`` is the restaurant's number of tables, ``parent`` the dish's probability there. The first customer opens a
    table; the next one opens another with the weight of the strength, against those who sit already. How many join
    before the next table opens is drawn at once, so the work follows the tables, not the customers.
    """
    weight = (strength + discount * np.maximum(opened - tables, 0)) * parent
    seated, new = np.ones(len(counts)), np.ones(len(counts))
    active = np.flatnonzero(counts > 1)
    while len(active):
        sitting = seated[active] - discount * new[active]
        opening = weight[active] + discount * new[active] * parent[active]
        # Each who joins adds to those who sit, as in an urn: the wait is geometric with a beta-distributed chance.
        chance = np.clip(rng.beta(np.maximum(opening, 1e-12), sitting), 1e-15, 1 - 1e-15)
        seated[active] += np.floor(np.log1p(-rng.random(len(active))) / np.log1p(-chance)) + 1
        opens = seated[active] <= counts[active]
        new[active[opens]] += 1
        active = active[seated[active] < counts[active]]
    return new


def _reseat(dishes: DataFrame, keys: list[str], sweep: int, strength: float = STRENGTH, discount: float = DISCOUNT) -> DataFrame:
    """``dishes`` with new table counts ``t``. Columns: ``keys``, ``c`` (customers), ``t``, ``opened``, ``parent``."""
    ship_package()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Seeded by content: a task that runs again after a lost executor draws the same seats.
            rng = np.random.default_rng([sweep, len(batch), int(batch["w"].iloc[0]) & 0xFFFFFFFF] if len(batch) else sweep)
            new = seat(*(batch[c].to_numpy(float) for c in ("c", "t", "opened", "parent")), rng, strength, discount)
            yield batch[[*keys, "c"]].assign(t=new.astype(np.int64))

    return dishes.mapInPandas(run, ", ".join(f"{k} long" for k in [*keys, "c", "t"]))


def _parent(seats: DataFrame, before: DataFrame | None, vocabulary: int, sweep: int) -> tuple[DataFrame, DataFrame, float]:
    """The parent restaurant after its customers, the tables of ``seats``, were seated again.

    Returns its dishes (``w``, ``c``, ``t``), each word's probability ``parent`` there, and that of an unknown word.
    """
    base = 1 / (vocabulary + 1)
    dishes = seats.groupBy("w").agg(F.sum("t").alias("c"))
    dishes = (dishes.withColumn("t", F.lit(1).cast("long")) if before is None else
              dishes.join(before.select("w", F.col("t").alias("_t")), "w", "left").select("w", "c", F.least("c", F.coalesce("_t", F.lit(1))).alias("t")))
    opened = dishes.agg(F.sum("t")).first()[0] or 0
    dishes = _reseat(dishes.withColumns({"opened": F.lit(opened), "parent": F.lit(base)}), ["w"], sweep,
                     ROOT_STRENGTH, ROOT_DISCOUNT).checkpoint()
    customers, opened = dishes.agg(F.coalesce(F.sum("c"), F.lit(0)), F.coalesce(F.sum("t"), F.lit(0))).first()
    unknown = (ROOT_STRENGTH + ROOT_DISCOUNT * opened) * base / (ROOT_STRENGTH + customers)
    chance = (F.col("c") - ROOT_DISCOUNT * F.col("t")) / (ROOT_STRENGTH + customers) + unknown
    return dishes, dishes.select("w", chance.alias("parent")), unknown


def score_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", held_out: Column | None = None) -> DataFrame:
    """Scores of every document under a model learned from those that are not ``held_out``.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (add-one word frequencies) and
    ``score``, both log10 probabilities of all words and the end. Null and empty texts are an end alone. Every row is scored
    by its text, so ids can be null or repeat. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    held = held_out if held_out is not None else F.lit(False)
    pairs = word_pairs(docs, text, held)
    seats = (pairs.where("NOT coalesce(held, false)").groupBy("u", "w").agg(F.count(F.lit(1)).alias("c"))
             .withColumn("t", F.lit(1).cast("long"))).checkpoint()
    words = seats.groupBy("w").agg(F.sum("c").alias("known"))
    train, kinds = words.agg(F.coalesce(F.sum("known"), F.lit(0)), F.count(F.lit(1))).first()
    samples = []
    dishes, parent, unknown = _parent(seats, None, kinds, 0)
    for sweep in range(1, SWEEPS + 1):
        opened = seats.groupBy("u").agg(F.sum("t").alias("opened"))
        seats = _reseat(seats.join(opened, "u").join(parent, "w"), ["u", "w"], sweep).checkpoint()
        dishes, parent, unknown = _parent(seats, dishes, kinds, sweep)
        if sweep > BURN_IN:
            samples.append((seats, parent, unknown))
    chance = F.lit(0.0)
    table = pairs.select("u", "w").distinct().join(words, "w", "left")
    for k, (sample, parent, unknown) in enumerate(samples):
        contexts = sample.groupBy("u").agg(F.sum("c").alias(f"s{k}"), F.sum("t").alias(f"o{k}"))
        table = (table.join(sample.select("u", "w", F.col("c").alias(f"c{k}"), F.col("t").alias(f"t{k}")), ["u", "w"], "left")
                 .join(contexts, "u", "left").join(parent.select("w", F.col("parent").alias(f"p{k}")), "w", "left"))
        c, t, s, o = (F.coalesce(F.col(f"{x}{k}"), F.lit(0)) for x in "ctso")
        p = F.coalesce(F.col(f"p{k}"), F.lit(unknown))
        chance = chance + F.when(s > 0, (c - DISCOUNT * t + (STRENGTH + DISCOUNT * o) * p) / (STRENGTH + s)).otherwise(p)
    known = F.coalesce("known", F.lit(0))
    table = table.select("u", "w", F.log10(chance / len(samples)).alias("lp"), (known > 0).cast("long").alias("is_known"),
                         F.log10((known + 1) / F.lit(float(train + kinds + 1))).alias("base"))
    # Rows with equal texts are added up and share the sums evenly.
    sums = (pairs.select("key", "u", "w").join(table, ["u", "w"]).groupBy("key")
            .agg(F.count(F.lit(1)).alias("tokens"), F.sum("is_known").alias("known"), F.sum("base").alias("base"), F.sum("lp").alias("lp")))
    rows = docs.select(F.col(doc_id), held.alias("held_out"), F.xxhash64(text).alias("key"))
    sums = sums.join(rows.groupBy("key").agg(F.count(F.lit(1)).alias("rows")), "key")
    return rows.join(sums, "key").select(
        doc_id, "held_out", F.expr("tokens div rows").alias("n_tokens"), F.expr("known div rows").alias("n_known"),
        F.lit(train).cast("long").alias("train_tokens"), (F.col("base") / F.col("rows")).alias("base_score"),
        (F.col("lp") / F.col("rows")).alias("score"))
