import random

import xxhash
from pyspark.sql import functions as F

from erario.llm.common import connected_components
from erario.llm.simhash import drop_near_duplicates, fingerprint_links, simhash, simhash_groups

from .conftest import prose


def plain_simhash(text, n=3):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def classes(pairs, nodes):
    root = {n: n for n in nodes}
    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_fingerprints_match_bit_counting():
    for text in (prose(1), "One", "one two", "É a É a É", "", " \n", prose(2, 500)):
        assert simhash(text) % 2**64 == plain_simhash(text)


def test_links_connect_what_all_pairs_connect(spark):
    rng = random.Random(5)
    values = {0, 1, 2**63 - 1, -2**63}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(4):
            value ^= sum(1 << rng.randrange(64) for _ in range(rng.randrange(1, 4)))
            value %= 2**64
            values.add(value - 2**64 if value >> 63 else value)
    table = spark.createDataFrame([(v,) for v in values], "fp long")
    for distance in (1, 2):
        want = [(a, b) for a in values for b in values if a < b and ((a ^ b) % 2**64).bit_count() <= distance]
        got = [(r.a, r.b) for r in fingerprint_links(table, distance).collect()]
        assert all(((a ^ b) % 2**64).bit_count() <= distance for a, b in got)
        assert classes(got, values) == classes(want, values)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(260, 259), (5, 5)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: v for k, v in classes(links, {n for link in links for n in link}).items() if k != 5}


def test_groups_of_odd_rows(odd_docs):
    rows = simhash_groups(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    ids = {r.doc_id: r.component_id for r in rows}
    assert ids[1] == ids[2] == 1 and ids[3] == ids[4] == ids[5] == 3 and ids[7] == 7 and ids[None] is None
    assert {r.fingerprint for r in rows if r.doc_id in (3, 4, 5)} == {"0" * 16}


def test_one_row_of_each_group_stays(odd_docs, no_docs):
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(str(r.doc_id) for r in kept.select(F.col("doc_id")).collect()) == ["1", "10", "11", "3", "6", "7", "9", "None"]
    assert drop_near_duplicates(no_docs).count() == 0
