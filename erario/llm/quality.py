"""Rule-based quality filter that runs its rules as a short-circuit cascade.

Each rule looks at one or two measures of a text and rejects it or not. On a random
sample, the rules' costs and rejection rates are measured where the data lie. The
full pass then runs them in the order of most rejections per second, and stops at a
text's first rejection. A measure is computed once per text, when a rule first asks.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.llm.common import vectorized, with_results
from erario.session import ship_package

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8


class TextMeasures:
    """Measures of one text, each computed on first use. Words are split at ASCII white space."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def raw(self) -> bytes:
        return self.text.encode("utf-8", "surrogatepass")

    @cached_property
    def words(self) -> list[bytes]:
        return self.raw.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points outside white space."""
        return len(self.text) - sum(map(self.text.count, " \t\n\v\f\r"))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.raw) - len(self.raw.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that hold a word."""
        return [line for line in self.raw.split(b"\n") if line and not line.isspace()]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside a window of eight words that occurs at least twice in the text.

        Windows are numbered by doubling: equal pairs of words get one number, then
        equal pairs of pairs, so numbers are equal exactly when the words are.
        """
        if self.n_words <= REPEAT_WINDOW:
            return 0
        seen: dict[bytes, int] = {}
        ids = np.fromiter((seen.setdefault(w, len(seen)) for w in self.words), np.int64, self.n_words)
        width = 1
        while width < REPEAT_WINDOW:
            pairs = ids[:-width] * (int(ids.max()) + 1) + ids[width:]
            distinct, ids = np.unique(pairs, return_inverse=True)
            if len(distinct) == len(pairs):
                return 0
            width *= 2
        starts = np.flatnonzero(np.bincount(ids)[ids] > 1)
        edges = np.zeros(self.n_words + 1, np.int64)
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + REPEAT_WINDOW, -1)
        return int(np.count_nonzero(np.cumsum(edges)))

    @cached_property
    def upper_share(self) -> float:
        """Share of upper-case letters among letters that have a case."""
        upper = sum(map(str.isupper, self.text))
        return upper / max(1, upper + sum(map(str.islower, self.text)))


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[TextMeasures], bool]


DEFAULT_RULES = (
    Rule("too_few_words", lambda m: m.n_words < 20),
    Rule("repeated_passages", lambda m: 100 * m.n_repeat_words > 30 * m.n_words),
    Rule("symbols", lambda m: 10 * m.n_symbols > m.n_words),
    Rule("repeated_lines", lambda m: 2 * m.n_dup_lines > len(m.lines)),
    Rule("word_length", lambda m: not 2 * m.n_words <= m.word_chars <= 15 * m.n_words),
    Rule("upper_case", lambda m: m.upper_share > 0.5),
)


def cascade_order(docs: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES, text: str = "text",
                  sample_fraction: float = 0.01) -> list[Rule]:
    """Rules by rejections per second on a random sample, best first.

    Each rule is timed alone on fresh measures. Executors return one row per rule and
    task, so the sample may grow with the corpus. Rules that the sample says nothing
    about keep their given order at the end.
    """
    ship_package()

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        spent, rejected = [0.0] * len(rules), [0] * len(rules)
        for batch in batches:
            for value in batch["t"]:
                for i, rule in enumerate(rules):
                    begun = time.perf_counter()
                    rejected[i] += bool(rule.rejects(TextMeasures(value)))
                    spent[i] += time.perf_counter() - begun
        yield pd.DataFrame({"rule": range(len(rules)), "spent": spent, "rejected": rejected})

    sample = docs.select(F.col(text).alias("t")).sample(sample_fraction, seed=7)
    rows = (sample.mapInPandas(measure, "rule int, spent double, rejected long")
            .groupBy("rule").agg(F.sum("rejected").alias("rejected"), F.sum("spent").alias("spent")).collect())
    value = {r["rule"]: r["rejected"] / max(r["spent"], 1e-9) for r in rows}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -value.get(i, 0.0))]


def quality_cascade(docs: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES, text: str = "text",
                    measures: tuple[str, ...] = (), order: list[Rule] | None = None) -> DataFrame:
    """Every row of ``docs`` with ``kept`` and ``rejected_by``, the rule that ended its cascade.

    ``measures`` names integer measures of ``TextMeasures`` to return for every row,
    rejected ones too. ``kept`` never depends on the order of the rules. Null and empty texts
    have no words and fail ``too_few_words``; an empty table gives an empty result;
    columns of ``docs`` named like a result are replaced.
    """
    run_order = order if order is not None else cascade_order(docs, rules, text)

    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for value in batch:
                m = TextMeasures(value)
                by = next((rule.name for rule in run_order if rule.rejects(m)), None)
                rows.append((by is None, by, *[getattr(m, name) for name in measures]))
            yield pd.DataFrame(rows, columns=["kept", "rejected_by", *measures])

    fields = "".join(f", {name}: bigint" for name in measures)
    verdict = vectorized(judge, f"struct<kept: boolean, rejected_by: string{fields}>")
    return with_results(docs, verdict(F.col(text)), ["kept", "rejected_by", *measures])
