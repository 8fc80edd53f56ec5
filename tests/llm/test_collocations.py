import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from erario.llm import collocations


def plain_collocations(rows, top, min_count):
    """The same ranking from counts of every phrase."""
    counts, totals, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(zip(*[words[k:] for k in range(size)], strict=False))
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        ranked = []
        for p, a in phrases.items():
            if any(100 * b >= 80 * a and len(q) > len(p) and f" {' '.join(p)} " in f" {' '.join(q)} " for q, b in phrases.items()):
                continue
            score, _, l, r = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def made_up_texts(seed):
    """Texts of few words, with set phrases, odd blanks and marks."""
    rng = random.Random(seed)
    phrases = ["New York City", "as well as", "once upon a time", "river bank", "a a a a", "él está aquí"]
    for i in range(400):
        parts = [rng.choice(phrases) if rng.random() < 0.3 else "w" + str(int(rng.paretovariate(0.7)) % 60) for _ in range(rng.randint(0, 40))]
        yield rng.choice(["en", "en", "es", None]), "".join(p + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\x1c "]) for p in parts)


@pytest.mark.parametrize(("top", "min_count"), [(1, 5), (7, 5), (40, 3), (2000, 8)])
def test_ranking_matches_full_counts(spark, top, min_count):
    rows = list(made_up_texts(top))
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    found = collocations.mine_collocations(docs, top=top, min_count=min_count).collect()
    assert sorted(map(tuple, found)) == plain_collocations(rows, top, min_count)


def test_shared_bits_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(collocations, "TABLE_BITS", 64)
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 100)
    rows = list(made_up_texts(3))
    found = collocations.mine_collocations(spark.createDataFrame(rows, "lang string, text string"), top=9, min_count=4).collect()
    assert sorted(map(tuple, found)) == plain_collocations(rows, 9, 4)


def test_scores_are_exact_beyond_64_bits(spark):
    big = 10**16
    score = spark.range(1).select(F.lit(big + 1).alias("a"), F.lit(3 * big + 1).alias("b")).select(collocations._score("a", "b")).first()[0]
    assert score == 2_000_000 * (big + 1) // (3 * big + 1)


def test_odd_rows(odd_docs, no_docs):
    found = collocations.mine_collocations(odd_docs, group="kept", min_count=2).collect()
    assert {r.group for r in found} == {"x"}
    assert collocations.mine_collocations(no_docs, group="kept").count() == 0
