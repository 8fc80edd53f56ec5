"""Column helpers: null tokens, key ids, row digests and null-safe joins."""

import re

from pyspark.sql import functions as F

from erario.functions.joins import distinct_rows, join_null_safe, key_id, row_digest
from erario.functions.nulls import normalize_nulls


def test_normalize_nulls_exact_tokens(spark):
    df = spark.createDataFrame([("", "None", "\\N", " ", "none", "x", 1)],
                               "a string, b string, c string, d string, e string, f string, n int")
    assert tuple(normalize_nulls(df).first()) == (None, None, None, " ", "none", "x", 1)


def test_code_for_a_wide_table_is_small_enough_to_be_compiled(spark, tmp_path, capsys):
    """The JVM leaves methods of over 8000 bytes uncompiled, which makes each row several times slower."""
    names = [f"c{i}" for i in range(50)]
    spark.createDataFrame([("",) * 49 + ("x,",)], names).write.parquet(f"{tmp_path}/wide")
    rows = spark.read.parquet(f"{tmp_path}/wide")
    assert tuple(normalize_nulls(rows).first()) == (None,) * 49 + ("x,",)
    normalize_nulls(rows).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_key_id_writes_null_as_empty(spark):
    df = spark.createDataFrame([("2024", None, "7")], "a string, b string, c string")
    assert df.select(key_id("a", "b", "c").alias("k")).first().k == "2024||7"


def test_digest_tells_apart_where_the_null_is(spark):
    df = spark.createDataFrame([(None, 5), (5, None), (5, None), (None, None)], "a int, b int")
    digests = [r.d for r in df.select(row_digest(df).alias("d")).collect()]
    assert digests[0] != digests[1] and digests[1] == digests[2] and digests[3] not in digests[:3]
    kept = sorted((tuple(r) for r in distinct_rows(df, ["a"]).collect()), key=str)
    assert kept == sorted([(None,), (5,), (None,)], key=str)


def test_join_null_safe_matches_null_keys(spark):
    left = spark.createDataFrame([(None, 1), ("x", 2)], "k string, v int")
    right = spark.createDataFrame([(None, 10), ("x", 20), ("y", 30)], "k string, w int")
    got = {(r.k, r.v, r.w) for r in join_null_safe(left, right, ["k"]).collect()}
    assert got == {(None, 1, 10), ("x", 2, 20)}
    assert join_null_safe(left, right, ["k"], "left").where(F.col("w").isNull()).count() == 0
