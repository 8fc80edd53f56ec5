"""Personal data in texts: patterns plus a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card and phone numbers. The field labels
the tokens that could be part of one (those with a digit or an ``@``). Neighbouring
tokens share a potential, and so do distant tokens with the same text or the same last
seven digits. Loopy message passing then lets the clear mentions of an entity decide
the unclear ones in the same document. The weights of tokens and neighbours are fitted on the
patterns' own findings in a bounded sample of documents. Distant links favour equal labels
by a fixed amount.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.llm.common import vectorized, with_results
from erario.session import ship_package

KINDS = ("email", "ip", "card", "phone")
LABELS = ("other", *KINDS)

# Quantifiers are possessive and starts are anchored, so every search is linear in the text.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]")
_SPACE = re.compile(r"[\x20\x09-\x0D]")
_EDGE = "()[]{}<>.,;:!?\"'"

FEATURES = 1 << 12
SAMPLE_DOCUMENTS = 4000
SWEEPS = 8
MIN_PROBABILITY = 0.9
AGREEMENT = 4.0     # log-potential of equal labels on a distant link

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans (kind, start, end) that the patterns find, by kind and then start."""
    found: list[Span] = []
    floor = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > floor and _LOCAL.match(text, start - 1):
            start -= 1
        if start < m.start():
            found.append(("email", start, m.end()))
            floor = m.end()
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def _tokens(text: str) -> list[tuple[int, int]]:
    """White-space delimited tokens with a digit or an ``@``, without outer punctuation."""
    found, at = [], 0
    while mark := _MARK.search(text, at):
        start = mark.start()
        while start > at and not _SPACE.match(text, start - 1):
            start -= 1
        end = m.start() if (m := _SPACE.search(text, mark.end())) else len(text)
        at = end
        token = text[start:end]
        left = len(token) - len(token.lstrip(_EDGE))
        found.append((start + left, start + len(token.rstrip(_EDGE))))
    return found


def _shape(token: str) -> str:
    """A token's characters by class, with runs of letters as one and digits counted."""
    return re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "9", token))


@dataclass
class Graph:
    """Candidate tokens of several texts and the pairs of them that share a potential."""

    spans: list[tuple[int, int, int]]   # text, start, end
    features: np.ndarray                # token by feature slot
    chain: np.ndarray                   # pairs of neighbours
    skip: np.ndarray                    # pairs of distant tokens with the same key


def token_graph(texts: list[str]) -> Graph:
    """Tokens of ``texts`` and their links. Each token is linked to the last one with its key,
    so the number of links grows with the tokens however often one repeats."""
    spans, rows, chain, skip = [], [], [], []
    for i, text in enumerate(texts):
        last: dict[str, int] = {}
        tokens = _tokens(text)
        shapes = ["", *[_shape(text[a:b]) for a, b in tokens], ""]
        for k, (a, b) in enumerate(tokens):
            at, token = len(spans), text[a:b]
            digits = re.sub(r"[^0-9]", "", token)
            near = k > 0 and a - tokens[k - 1][1] <= 3
            after = k + 1 < len(tokens) and tokens[k + 1][0] - b <= 3
            names = (f"s{shapes[k + 1]}", f"p{near}{shapes[k] if near else ''}",
                     f"n{after}{shapes[k + 2] if after else ''}", f"+{text[max(a - 1, 0):a + 1]:.2}"[:3],
                     f"l{16 <= len(digits) <= 19 and luhn(digits)}", f"@{'@' in token}", f"d{len(digits)}")
            rows.append([zlib.crc32(n.encode("utf-8", "surrogatepass")) % FEATURES for n in names])
            spans.append((i, a, b))
            if near:
                chain.append((at - 1, at))
            key = digits[-7:] if len(digits) >= 7 else token.lower() if "@" in token else ""
            if key:
                if key in last and last[key] < at - near:
                    skip.append((last[key], at))
                last[key] = at
    pairs = lambda x: np.array(x, np.int64).reshape(-1, 2)
    return Graph(spans, np.array(rows, np.int64).reshape(len(rows), 7), pairs(chain), pairs(skip))


@dataclass
class Field:
    """Log-potentials: of features by label, and of label pairs along chain and skip links."""

    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def label_probabilities(graph: Graph, field: Field, sweeps: int = SWEEPS) -> np.ndarray:
    """Each token's label probabilities by loopy sum-product message passing.

    All texts' tokens are one graph; no link crosses texts, so they stay independent.
    """
    unary = field.unary[graph.features].sum(axis=1)
    ends = np.concatenate([graph.chain, graph.skip])
    if not len(ends):
        return _softmax(unary)
    potentials = np.concatenate([np.broadcast_to(field.chain, (len(graph.chain), *field.chain.shape)),
                                 np.broadcast_to(field.skip, (len(graph.skip), *field.skip.shape))])
    source, target = np.concatenate([ends[:, 0], ends[:, 1]]), np.concatenate([ends[:, 1], ends[:, 0]])
    potentials = np.concatenate([potentials, potentials.transpose(0, 2, 1)])
    back = np.roll(np.arange(len(source)), len(ends))
    messages = np.zeros((len(source), len(LABELS)))
    for _ in range(sweeps):
        belief = unary.copy()
        np.add.at(belief, target, messages)
        cavity = belief[source] - messages[back]
        scores = cavity[:, :, None] + potentials
        top = scores.max(axis=1)
        new = top + np.log(np.exp(scores - top[:, None, :]).sum(axis=1))
        messages = 0.5 * messages + 0.5 * (new - new.max(axis=1, keepdims=True))
    belief = unary.copy()
    np.add.at(belief, target, messages)
    return _softmax(belief)


def fit_field(features: np.ndarray, labels: np.ndarray, chain: np.ndarray,
              steps: int = 300, rate: float = 0.5, decay: float = 1e-4) -> Field:
    """Weights that maximise the pseudo-likelihood: each token's label given its neighbours'."""
    k = len(LABELS)
    field = Field(np.zeros((FEATURES, k)), np.zeros((k, k)), AGREEMENT * np.eye(k))
    if not len(labels):
        field.unary[:, 0] = 1.0
        return field
    truth = np.eye(k)[labels]
    squares = [np.full_like(w, 1e-6) for w in (field.unary, field.chain)]
    for _ in range(steps):
        scores = field.unary[features].sum(axis=1)
        np.add.at(scores, chain[:, 1], field.chain[labels[chain[:, 0]]])
        np.add.at(scores, chain[:, 0], field.chain.T[labels[chain[:, 1]]])
        error = (truth - _softmax(scores)) / len(labels)
        unary = np.zeros_like(field.unary)
        for slot in features.T:
            np.add.at(unary, slot, error)
        pairs = truth[chain[:, 0]].T @ error[chain[:, 1]] + error[chain[:, 0]].T @ truth[chain[:, 1]]
        for w, g, s in zip((field.unary, field.chain), (unary, pairs), squares, strict=True):
            g -= decay * w / len(labels)
            s += g * g
            w += rate * g / np.sqrt(s)
    return field


def _pattern_labels(graph: Graph, spans: list[list[Span]]) -> np.ndarray:
    """Training labels: the pattern findings, carried over to other mentions of the same entity."""
    labels = np.zeros(len(graph.spans), np.int64)
    for t, (i, a, b) in enumerate(graph.spans):
        labels[t] = next((LABELS.index(kind) for kind, s, e in spans[i] if s < b and a < e), 0)
    for first, second in [*graph.skip, *graph.skip[::-1, ::-1]]:
        labels[second] = labels[second] or labels[first]
    return labels


def train_field(docs: DataFrame, text: str = "text", sample_documents: int = SAMPLE_DOCUMENTS) -> Field:
    """A field fitted on about ``sample_documents`` random documents that hold a digit or an ``@``.

    Executors send the sampled tokens' feature numbers and labels, not texts. Without such
    documents the field labels everything ``other``.
    """
    ship_package()
    marked = docs.select(F.col(text).alias("t")).where(F.col("t").rlike("[0-9@]"))
    fraction = min(1.0, sample_documents / max(1, marked.count()))

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for value in batch["t"]:
                graph = token_graph([value])
                yield pd.DataFrame({"features": [graph.features.ravel().tolist()],
                                    "labels": [_pattern_labels(graph, [pattern_spans(value)]).tolist()],
                                    "chain": [graph.chain.ravel().tolist()]})

    rows = marked.sample(fraction, seed=11).mapInPandas(
        tokens, "features array<int>, labels array<int>, chain array<int>").collect()
    ends = np.cumsum([0, *[len(r["labels"]) for r in rows]])
    joined = lambda name, width, shift: np.concatenate(
        [np.array(r[name], np.int64).reshape(-1, width) + shift * at for r, at in zip(rows, ends, strict=False)]
        or [np.zeros((0, width), np.int64)])
    return fit_field(joined("features", 7, 0), joined("labels", 1, 0)[:, 0], joined("chain", 2, 1))


def field_spans(texts: list[str], base: list[list[Span]], field: Field) -> list[list[Span]]:
    """For each text, spans that the field finds beside the pattern spans ``base``."""
    graph = token_graph(texts)
    found: list[list[Span]] = [[] for _ in texts]
    if not graph.spans:
        return found
    chances = label_probabilities(graph, field)
    labels = np.where(chances.max(axis=1) >= MIN_PROBABILITY, chances.argmax(axis=1), 0)
    for t in np.flatnonzero(labels):
        i, a, b = graph.spans[t]
        kind = LABELS[labels[t]]
        if a >= b or any(s < b and a < e for _, s, e in base[i]):
            continue
        if found[i] and found[i][-1][0] == kind and a - found[i][-1][2] <= 3 and labels[t - 1] == labels[t]:
            found[i][-1] = (kind, found[i][-1][1], b)
        else:
            found[i].append((kind, a, b))
    return found


def _located(batch: pd.Series, field: Field) -> Iterator[tuple[str, list[Span], list[Span]]]:
    texts = [t or "" for t in batch]
    base = [pattern_spans(t) for t in texts]
    yield from zip(texts, base, field_spans(texts, base, field), strict=True)


def _in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def find_personal_data(docs: DataFrame, text: str = "text", field: Field | None = None) -> DataFrame:
    """``docs`` plus ``pattern_spans`` and ``spans``: arrays of (kind, start, end) in code points.

    ``spans`` holds the pattern spans and those that the field adds; they never overlap a pattern span.
    Both are ordered by kind and start. Null and empty texts have none. Columns of ``docs`` with these
    names are replaced.
    """
    weights = field or train_field(docs, text)

    def locate(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(_in_order(base), _in_order(base + more)) for _, base, more in _located(batch, weights)]
            yield pd.DataFrame(rows, columns=["pattern_spans", "spans"])

    kind = "array<struct<kind: string, start: int, end: int>>"
    result = vectorized(locate, f"struct<pattern_spans: {kind}, spans: {kind}>")(F.col(text))
    return with_results(docs, result, ["pattern_spans", "spans"])


def mask_personal_data(docs: DataFrame, text: str = "text", field: Field | None = None) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, such as ``<EMAIL>``.

    Overlapping spans become one mark, of the kind that starts first. Null texts stay null.
    """
    weights = field or train_field(docs, text)

    def mask(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            masked = []
            for original, (value, base, more) in zip(batch, _located(batch, weights), strict=True):
                parts, at = [], 0
                for kind, start, end in sorted(base + more, key=lambda s: (s[1], -s[2])):
                    if start >= at:
                        parts += [value[at:start], f"<{kind.upper()}>"]
                    at = max(at, end)
                masked.append("".join([*parts, value[at:]]) if original is not None else None)
            yield pd.Series(masked, dtype=object)

    return docs.select(*[vectorized(mask, "string")(F.col(text)).alias(c) if c == text else F.col(f"`{c}`")
                         for c in docs.columns])
