import math
from itertools import combinations

from erario.llm.decontamination import benchmark_overlaps, drop_contaminated

from .conftest import prose


def items(spark):
    return spark.createDataFrame([(1, prose(100, 30)), (1, prose(100, 30)), (2, prose(101, 9)), (3, None), (4, "too short"),
                                  (None, prose(102, 40))], "item_id long, text string")


def test_verbatim_and_substituted_passages_are_found(spark):
    passage = prose(100, 30).split()
    changed = [w if i % 9 != 4 else "other" for i, w in enumerate(passage)]
    rows = [(1, prose(1) + " " + prose(100, 30)), (2, prose(2) + "\n" + " ".join(changed).upper() + "!"),
            (3, prose(3)), (4, " ".join(passage[:8]) + " " + prose(4)), (5, " ".join(passage[7:22]) + " " + prose(5)),
            (6, prose(101, 9)), (7, prose(7) + prose(102, 40)), (8, " ".join(w + " filler" for w in passage))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.item_id): (r.agreeing, r.item_words, r.start_word) for r in benchmark_overlaps(docs, items(spark)).collect()}
    assert set(found) == {(1, 1), (2, 1), (5, 1), (6, 2), (7, None)}
    assert found[1, 1] == (30, 30, 60) and found[2, 1][0] == 27 and found[5, 1][2] == -7
    assert {r.doc_id for r in drop_contaminated(docs, items(spark)).collect()} == {3, 4, 8}


def test_blocks_find_the_same(spark, monkeypatch):
    docs = spark.createDataFrame([(i, prose(i) + " " + prose(100 + i % 3, 30)) for i in range(9)], "doc_id long, text string")
    whole = benchmark_overlaps(docs, items(spark)).collect()
    monkeypatch.setattr("erario.llm.decontamination.BLOCK_WORDS", 20)
    assert sorted(map(str, benchmark_overlaps(docs, items(spark)).collect())) == sorted(map(str, whole))


def test_odd_rows(spark, odd_docs, no_docs):
    assert benchmark_overlaps(odd_docs, items(spark)).count() == 0
    assert drop_contaminated(odd_docs, items(spark)).count() == odd_docs.count()
    assert benchmark_overlaps(no_docs, items(spark)).count() == 0
    assert benchmark_overlaps(odd_docs, items(spark).limit(0)).count() == 0


def test_short_items_are_found_for_every_allowed_replacement(spark):
    """Items of 1 to 12 words against a word-by-word comparison at every place."""
    lengths = {n: [f"w{n}x{i}" for i in range(n)] for n in (1, 2, 5, 7, 8, 9, 10, 11, 12)}
    docs, want = [], set()
    for n, words in lengths.items():
        allowed = n - math.ceil(0.8 * n) if n > 7 else 0
        for changes in range(allowed + 2):
            for at in combinations(range(n), changes):
                if changes <= allowed:
                    want.add((len(docs), n))
                docs.append((len(docs), "before it " + " ".join("other" if i in at else w for i, w in enumerate(words)) + " after it"))
    benchmark = spark.createDataFrame([(n, " ".join(words)) for n, words in lengths.items()], "item_id long, text string")
    found = benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want
