"""Secrets in texts: patterns plus two Markov models of characters.

Patterns find assigned passwords and tokens, access keys and long hexadecimal strings. Other
secrets have no mark but their randomness: the models tell how likely a string's characters
follow one another in random strings and in ordinary words and identifiers, and the
log-likelihood ratio decides. Both are trained on labelled strings: what the patterns found in
a bounded sample of documents is random, all other text of the sample is ordinary.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.llm.common import vectorized, with_results
from erario.session import ship_package

KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}+")
_STRING = re.compile(r"(?<![\w+/=-])[A-Za-z0-9+/_=-]{16,}+(?!\w)")

ALPHABET = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
SYMBOLS = len(ALPHABET) + 1         # 0 stands for every other character: they delimit the parts of identifiers
SAMPLE_DOCUMENTS = 20_000
MIN_RATIO = 30.0                    # natural log; random strings of 16 letters and digits reach 50, CamelCase names 20

_CODES = np.zeros(256, np.int64)
_CODES[np.frombuffer(ALPHABET, np.uint8)] = np.arange(1, SYMBOLS)

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """Spans (kind, start, end) that the patterns find, by start and then kind."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return in_order(found)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def transitions(text: str) -> np.ndarray:
    """How often each symbol follows each other one in ``text``, its ends included; flat."""
    codes = _CODES[np.frombuffer(f" {text} ".encode("utf-8", "surrogatepass"), np.uint8)]
    return np.bincount(codes[:-1] * SYMBOLS + codes[1:], minlength=SYMBOLS * SYMBOLS)


def log_ratios(random: np.ndarray, ordinary: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of every transition, from both classes' transition counts.

    Each chain is smoothed: a symbol's successors lean towards the class's own symbol frequencies, and these
    towards equal ones, so a symbol that the sample lacks counts the same in both classes.
    """
    def chain(counts: np.ndarray) -> np.ndarray:
        table = counts.reshape(SYMBOLS, SYMBOLS).astype(float)
        table[0], table[:, 0] = 0, 0        # how its parts are delimited says nothing about a string's randomness
        alone = (table.sum(axis=0) + 50) / (table.sum() + 50 * SYMBOLS)
        return np.log((table + 10 * alone) / (table.sum(axis=1, keepdims=True) + 10))

    ratios = chain(random) - chain(ordinary)
    ratios[0], ratios[:, 0] = 0, 0
    return ratios


def train_ratios(docs: DataFrame, text: str = "text", sample_documents: int = SAMPLE_DOCUMENTS) -> np.ndarray:
    """Log-likelihood ratios learned from about ``sample_documents`` random documents.

    Executors send transition counts, not texts; Spark adds them up. Without documents every ratio is zero.
    """
    ship_package()
    texts = docs.select(F.col(text).alias("t")).where(F.col("t").isNotNull())
    fraction = min(1.0, sample_documents / max(1, texts.count()))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        random, ordinary = np.zeros((2, SYMBOLS * SYMBOLS), np.int64)
        for batch in batches:
            for value in batch["t"]:
                secret = np.zeros_like(random)
                for _, start, end in pattern_spans(value):
                    secret += transitions(re.split("[=:\"' ]", value[start:end].rstrip("="))[-1])
                random += secret
                ordinary += np.maximum(transitions(value) - secret, 0)
        pair = np.flatnonzero(random + ordinary)
        yield pd.DataFrame({"pair": pair, "random": random[pair], "ordinary": ordinary[pair]})

    counts = (texts.sample(fraction, seed=11).mapInPandas(count, "pair long, random long, ordinary long")
              .groupBy("pair").agg(F.sum("random").alias("random"), F.sum("ordinary").alias("ordinary")).toPandas())
    random, ordinary = np.zeros((2, SYMBOLS * SYMBOLS))
    random[counts["pair"]], ordinary[counts["pair"]] = counts["random"], counts["ordinary"]
    return log_ratios(random, ordinary)


def ratio(string: str, ratios: np.ndarray) -> float:
    """How much likelier ``string`` is among random strings than among ordinary ones (natural log)."""
    codes = _CODES[np.frombuffer(string.encode("ascii"), np.uint8)]
    return float(ratios[codes[:-1], codes[1:]].sum())


def random_spans(text: str, base: list[Span], ratios: np.ndarray, min_ratio: float = MIN_RATIO) -> list[Span]:
    """Strings that the models take for random, apart from the spans ``base``, which are in order of start."""
    found, k, reach = [], 0, 0
    for m in _STRING.finditer(text):
        while k < len(base) and base[k][1] < m.end():
            reach = max(reach, base[k][2])
            k += 1
        if reach <= m.start() and ratio(m[0], ratios) >= min_ratio:
            found.append(("random", *m.span()))
    return found


def find_secrets(docs: DataFrame, text: str = "text", ratios: np.ndarray | None = None,
                 min_ratio: float = MIN_RATIO) -> DataFrame:
    """``docs`` plus ``pattern_spans`` and ``spans``: arrays of (kind, start, end) in code points.

    ``spans`` holds the pattern spans and the random strings beside them, which never overlap one. Both are
    ordered by start and then kind. Null and empty texts have none. Columns of ``docs`` with these names are
    replaced.
    """
    table = train_ratios(docs, text) if ratios is None else ratios

    def locate(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for value in batch:
                base = pattern_spans(value or "")
                rows.append((base, in_order(base + random_spans(value or "", base, table, min_ratio))))
            yield pd.DataFrame(rows, columns=["pattern_spans", "spans"])

    kind = "array<struct<kind: string, start: int, end: int>>"
    result = vectorized(locate, f"struct<pattern_spans: {kind}, spans: {kind}>")(F.col(text))
    return with_results(docs, result, ["pattern_spans", "spans"])
