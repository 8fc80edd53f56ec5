"""Allow or block URLs by a list of rules and by mined combinations of their words.

Frequent-pattern growth finds combinations of URL words (host labels and path segments) that go with
a blocked label. Combinations that are frequent and reliable enough become rules. Each rule is filed under
its rarest word, so a URL is compared only with the rules filed under its own words. Words that are always
in the same URLs are mined as one.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.functions.joins import broadcast_if_small
from erario.llm.common import text_key

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLOCK_ITEM, ALLOW_ITEM = "label:block", "label:allow"


@dataclass(frozen=True)
class ListRule:
    """A verdict for a host with all its subdomains, below a path."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://`` or for null."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", ""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def listed(rules: tuple[ListRule, ...], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for r in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def url_words(host: Column, path: Column) -> Column:
    """Distinct host labels and path segments; digits in a segment become one ``0``."""
    labels = F.transform(F.split(host, r"\."), lambda w: F.concat(F.lit("host:"), w))
    parts = F.transform(F.filter(F.split(path, "/"), lambda w: w != ""),
                        lambda w: F.concat(F.lit("path:"), F.regexp_replace(w, r"\d+", "0")))
    return F.array_sort(F.array_distinct(F.concat(labels, parts)))


def word_items(labelled: DataFrame, least: int) -> DataFrame:
    """Words of at least ``least`` labelled URLs, each with the ``item`` that is mined for it.

    Words that are in exactly the same URLs share one item, the first of them. Any choice among them makes
    rules of equal support and confidence, so mining each would only multiply the combinations.
    """
    sets = labelled.groupBy("set").agg(F.count(F.lit(1)).alias("n"), F.first("words").alias("words"))
    uses = (sets.select("set", "n", F.explode("words").alias("word")).groupBy("word")
            .agg(F.sum("n").alias("n"), F.bit_xor("set.a").alias("a"), F.bit_xor("set.b").alias("b")).where(F.col("n") >= least))
    return uses.select("word", F.min("word").over(Window.partitionBy("n", "a", "b")).alias("item"))


def set_items(urls: DataFrame, items: DataFrame) -> DataFrame:
    """The ``items`` of each distinct ``set`` of words, if it has any."""
    sets = urls.groupBy("set").agg(F.first("words").alias("words"))
    return (sets.select("set", F.explode("words").alias("word")).join(broadcast_if_small(items), "word")
            .groupBy("set").agg(F.collect_set("item").alias("items")))


def mine_rules(labelled: DataFrame, min_support: float = 0.002, min_confidence: float = 0.9,
               min_urls: int = 3) -> tuple[DataFrame, DataFrame]:
    """Rules ``items`` -> block from rows of ``words``, their key ``set``, and ``verdict``; and the items of the words.

    Rules have ``items``, ``confidence``, ``support`` and ``lift``. A combination must be in ``min_support`` of the labelled
    rows, so the number of rules does not grow with them, and in ``min_urls`` of them. Rows with a null verdict are ignored.
    """
    labelled = labelled.where("verdict IS NOT NULL")
    total = labelled.count()
    least = max(min_urls, math.ceil(min_support * total))
    items = word_items(labelled, least)
    label = F.when(F.col("verdict") == "block", BLOCK_ITEM).otherwise(ALLOW_ITEM)
    baskets = labelled.select("set", label.alias("label")).join(set_items(labelled, items), "set", "left").select(
        F.array_append(F.coalesce("items", F.array().cast("array<string>")), F.col("label")).alias("items"))
    # Half a row less, so that rounding can't ask for one more than ``least``.
    support = min(1.0, (least - 0.5) / max(total, 1))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    return (model.associationRules
            .where((F.col("consequent")[0] == BLOCK_ITEM) & ~F.array_contains("antecedent", ALLOW_ITEM))
            .select(F.col("antecedent").alias("items"), "confidence", "support", "lift")), items


def matched_rules(sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Each ``set`` whose ``items`` a mined rule fits, with the best rule's confidence.

    The index files a rule under its item that is in the fewest rules.
    """
    uses = rules.select(F.explode("items").alias("item")).groupBy("item").count()
    index = (rules.select(F.col("items").alias("rule_items"), "confidence", F.explode("items").alias("item")).join(uses, "item")
             .groupBy("rule_items", "confidence").agg(F.min(F.struct("count", "item")).getField("item").alias("item")))
    return (sets.select("set", "items", F.explode("items").alias("item")).join(broadcast_if_small(index), "item")
            .where(F.size(F.array_except("rule_items", "items")) == 0)
            .groupBy("set").agg(F.max("confidence").alias("confidence")))


def judge_urls(pages: DataFrame, rules: tuple[ListRule, ...], url: str = "url",
               min_support: float = 0.002, min_confidence: float = 0.9, min_urls: int = 3) -> DataFrame:
    """``pages`` plus ``host``, ``path``, ``rule``, ``verdict`` and ``confidence``.

    A fitting list rule decides. The URLs that the list decides are the labels from which combinations are mined;
    those decide the rest, and what no rule fits is allowed. Null URLs and those without ``://`` have an empty host and path.
    Repeated rows get equal verdicts. Columns of ``pages`` with these names are replaced.

    Mining takes time with the number of frequent combinations. Words that always occur together count once, however long
    the URLs are. Frequent paths that branch at every level still double the combinations with each level: raise
    ``min_support`` for tables with many such levels.
    """
    added = ("host", "path", "rule", "verdict", "confidence", "words", "set", "list")
    kept = [c for c in pages.columns if c.lower() not in added]
    host, path = host_and_path(F.col(url))
    parsed = pages.select(*kept, host.alias("host"), path.alias("path"))
    judged = parsed.select("*", listed(rules, F.col("host"), F.col("path")).alias("list"),
                           url_words(F.col("host"), F.col("path")).alias("words")).withColumn("set", text_key(F.col("words")))
    mined, items = mine_rules(judged.select("set", "words", F.col("list.verdict").alias("verdict")),
                              min_support, min_confidence, min_urls)
    matches = matched_rules(set_items(judged.where("list IS NULL"), items), mined)
    return judged.join(matches, "set", "left").select(
        *kept, "host", "path", F.col("list.rule").alias("rule"),
        F.coalesce("list.verdict", F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")).alias("verdict"),
        F.when(F.col("list").isNull(), F.col("confidence")).alias("confidence"))
