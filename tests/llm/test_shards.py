from collections import defaultdict

from pyspark.sql import functions as F

from erario.llm.shards import kd_shards


def test_shards_are_even_and_slots_have_no_gaps(spark):
    rows = [(i if i % 50 else None, (i * 37) % 900 + 1, i % 3, "x") for i in range(3000)] + [(5, 100, 1, "x")] * 1500
    docs = spark.createDataFrame(rows, "doc_id long, size long, kind int, slot string").repartition(4)
    placed = kd_shards(docs, [F.col("doc_id"), F.col("kind")], F.col("size"), shards=5).collect()
    bytes_, slots = defaultdict(int), defaultdict(list)
    for r in placed:
        bytes_[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(placed) == 4500 and set(bytes_) == set(range(5))
    assert max(bytes_.values()) - min(bytes_.values()) <= 2 * 901
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_empty_table(no_docs):
    assert kd_shards(no_docs, [F.col("doc_id")], F.lit(1), shards=4).count() == 0
