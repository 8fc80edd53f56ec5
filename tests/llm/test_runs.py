import random

import numpy as np
import pytest

from erario.llm import jobs, runs

from .conftest import prose


def plain_runs(words, min_words):
    """Every run by comparing words at every period."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            run = words[start:start + length]
            if end > start and length >= max(min_words, 2 * period) and not any(
                    run[p:] == run[:-p] for p in range(1, period)):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("min_words", [2, 5, 12])
def test_runs_match_a_plain_search(min_words):
    rng = random.Random(min_words)
    for _ in range(800):
        words = [rng.randrange(rng.choice([1, 2, 3, 30])) for _ in range(rng.randint(0, 60))]
        if words and rng.random() < 0.5:
            at = rng.randrange(len(words))
            words[at:] = (words[at:at + rng.randint(1, 9)] * len(words))[:len(words) - at]
        assert runs.periodic_runs(np.array(words, np.int64), min_words) == plain_runs(words, min_words), words


def test_only_repeating_stretches_are_searched():
    words = list(range(100)) + [7, 8, 9] * 10 + list(range(200, 300)) + list(range(50))
    assert list(runs.repeated_stretches(np.array(words), 6)) == [(100, 130)]


def test_long_loops_end_soon(spark):
    texts = ["one " * 50_000, " ".join(map(str, range(20_000))) + " " + " ".join(map(str, range(20_000)))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [tuple(x) for x in r.runs] for r in runs.find_periodic_runs(docs).collect()}
    assert found == {0: [(0, 50_000, 1)], 1: [(0, 40_000, 20_000)]}


def test_collapsed_text_keeps_the_first_period(spark):
    docs = spark.createDataFrame([(1, "menu\thome  about contact " + "buy now! " * 8 + "end", "old")], "doc_id long, text string, runs string")
    row = runs.find_periodic_runs(docs).first()
    assert row.collapsed == "menu home about contact buy now! end"
    assert [tuple(r) for r in row.runs] == [(4, 16, 2)]


def test_digests_name_the_longest_run(spark):
    text = "a b c " * 5 + "x " + "p q " * 8 + "y " + "r s " * 8
    row = jobs.run_digests(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert row[0][1:6] == (3, 16, 16, 2, 8000)
    assert row[1][1:6] == (0, None, None, None, None)


def test_odd_rows(odd_docs, no_docs):
    found = runs.find_periodic_runs(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert all(r.runs == [] for r in found if r.doc_id in (3, 4, 5, 7))
    assert all(r.collapsed == "" for r in found if r.doc_id in (3, 4, 5))
    assert runs.find_periodic_runs(no_docs).count() == 0
