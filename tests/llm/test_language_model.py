import math
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from erario.llm.language_model import DISCOUNT, ROOT_DISCOUNT, ROOT_STRENGTH, STRENGTH, score_texts, seat


def test_word_order_lowers_held_out_perplexity(spark):
    """Made-up sentences in which each word decides the next one."""
    rng = random.Random(4)
    follow = {w: rng.sample("abcdefgh", 2) for w in "abcdefgh"}
    texts = []
    for _ in range(300):
        words = [rng.choice("abcdefgh")]
        while len(words) < 40:
            words.append(rng.choice(follow[words[-1]]))
        texts.append(" ".join(words))
    texts[7:9] = [None, "never seen"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scored = {r.doc_id: r for r in score_texts(docs, held_out=F.col("doc_id") % 5 == 2).collect()}
    tokens = {i: [*(t or "").split(), ""] for i, t in enumerate(texts)}
    counts = Counter(w for i, ws in tokens.items() if i % 5 != 2 for w in ws)
    total = sum(counts.values())
    for i, r in scored.items():
        want = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens[i])
        assert math.isclose(r.base_score, want) and (r.n_tokens, r.train_tokens) == (len(tokens[i]), total) and r.score < 0
    held = [r for r in scored.values() if r.held_out]
    assert sum(r.score for r in held) > 0.6 * sum(r.base_score for r in held)


class Restaurant:
    """One table after another, one customer at a time."""

    def __init__(self, strength, discount, parent):
        self.strength, self.discount, self.parent = strength, discount, parent
        self.tables = defaultdict(list)
        self.served = self.opened = 0

    def chance(self, w):
        new = (self.strength + self.discount * self.opened) * self.parent.chance(w)
        return (sum(self.tables[w]) - self.discount * len(self.tables[w]) + new) / (self.strength + self.served)

    def add(self, w, rng):
        new = (self.strength + self.discount * self.opened) * self.parent.chance(w)
        k = rng.choices(range(len(self.tables[w]) + 1), [n - self.discount for n in self.tables[w]] + [new])[0]
        if k == len(self.tables[w]):
            self.tables[w].append(0)
            self.opened += 1
            self.parent.add(w, rng)
        self.tables[w][k] += 1
        self.served += 1

    def remove(self, w, rng):
        k = rng.choices(range(len(self.tables[w])), self.tables[w])[0]
        self.tables[w][k] -= 1
        self.served -= 1
        if not self.tables[w][k]:
            del self.tables[w][k]
            self.opened -= 1
            self.parent.remove(w, rng)


class Uniform:
    def __init__(self, kinds):
        self.chance = lambda w: 1 / kinds
        self.add = self.remove = lambda w, rng: None


def test_scores_are_near_those_of_a_plain_sampler(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(40)]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(40)], k=30)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.score for r in score_texts(docs, held_out=F.col("doc_id") >= 40).collect()}
    pairs = [list(zip(["", *t.split()], [*t.split(), ""], strict=True)) for t in texts]
    train = [p for text in pairs[:40] for p in text]
    root = Restaurant(ROOT_STRENGTH, ROOT_DISCOUNT, Uniform(len({w for _, w in train}) + 1))
    rooms = defaultdict(lambda: Restaurant(STRENGTH, DISCOUNT, root))
    for u, w in train:
        rooms[u].add(w, rng)
    chances = defaultdict(float)
    for sweep in range(30):
        for u, w in train:
            rooms[u].remove(w, rng)
            rooms[u].add(w, rng)
        if sweep >= 10:
            for u, w in {p for text in pairs for p in text}:
                chances[u, w] += rooms[u].chance(w) / 20
    for i, text in enumerate(pairs):
        assert math.isclose(found[i], sum(math.log10(chances[p]) for p in text), rel_tol=0.08)


def test_tables_follow_the_seating_law():
    """Mean number of tables against customers seated one by one."""
    n, parent, rng = 12, 0.3, np.random.default_rng(1)
    shares = {1: 1.0}      # by number of tables
    for seated in range(1, n):
        new = defaultdict(float)
        for t, share in shares.items():
            opening = (STRENGTH + DISCOUNT * t) * parent
            chance = opening / (opening + seated - DISCOUNT * t)
            new[t + 1] += share * chance
            new[t] += share * (1 - chance)
        shares = new
    ones = np.ones(20_000)
    assert abs(seat(n * ones, ones, ones, parent * ones, rng).mean() - sum(t * s for t, s in shares.items())) < 0.05


def test_rows_keep_their_own_scores_where_ids_repeat(spark):
    rows = [(1, "one two three"), (1, "four"), (None, "one two"), (None, None), (None, None), (2, "four")]
    scored = score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in scored) == [(0, 1), (0, 1), (0, 3), (1, 2), (1, 4), (2, 2)]


def test_odd_rows(odd_docs, no_docs):
    assert {r.doc_id for r in score_texts(odd_docs).collect()} == {r.doc_id for r in odd_docs.collect()}
    assert score_texts(no_docs).count() == 0
