"""The corpus operators applied to the tables of a folder.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.llm import (collocations, decontamination, language_model, main_text, packing, passages, pii, quality, runs, secret_scan,
                        shards, simhash, url_rules)

URL_LIST = (
    url_rules.ListRule("allow", "com"),
    url_rules.ListRule("block", "example.com", "/en/"),
    url_rules.ListRule("allow", "www.example.com", "/en/"),
    url_rules.ListRule("block", "net", "/es/"),
    url_rules.ListRule("block", "net", "/fr/"),
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary_file(name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = quality.quality_cascade(_table(spark, tables_dir, "documents"), measures=measures)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", *measures, failed.alias("base_failed"), "kept", "rejected_by")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.simhash_groups(_table(spark, tables_dir, "documents")).drop("component")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark passages, with the items they overlap."""
    return decontamination.benchmark_overlaps(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data in every document; the patterns' own findings are counted by kind."""
    def written(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def counted(kind: str):
        return F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = pii.find_personal_data(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", *[counted(kind) for kind in pii.KINDS],
                        F.sha2(written("pattern_spans"), 256).alias("base_sha256"), written("spans").alias("spans"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), vocabulary_file())


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    texts = main_text.extract_main_text(_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen shards of all documents with near-equal bytes, close in length, language, source and id."""
    docs = _table(spark, tables_dir, "documents")
    rows = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                       F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), "lang", "source")
    placed = shards.kd_shards(rows, [F.log(F.col("size")), F.crc32(F.col("lang").cast("binary")),
                                     F.crc32(F.col("source").cast("binary")), F.col("doc_id")], F.col("size"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page's URL."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, URL_LIST).select("page_id", "host", "path", "rule", "verdict", "confidence")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that several documents share."""
    return passages.repeated_passages(_table(spark, tables_dir, "documents"))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model and word-frequency scores of every document; a seventh of them is held out."""
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) == 2, F.lit(False))
    return language_model.score_texts(_table(spark, tables_dir, "documents"), held_out=held_out)


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of secrets in every document; the patterns' own findings are counted by kind."""
    def written(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def counted(kind: str):
        return F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = secret_scan.find_secrets(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", *[counted(kind) for kind in ("assign", "access", "hex")],
                        F.sha2(written("pattern_spans"), 256).alias("base_sha256"), written("spans").alias("spans"))


def run_digests(docs: DataFrame) -> DataFrame:
    """The longest periodic run of every document, with digests of all its runs and of its collapsed text."""
    found = runs.find_periodic_runs(docs.select("doc_id", "text"))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n"))), "")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    return found.withColumn("_longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_longest.col2")).alias("start"),
        F.col("_longest.length").alias("length"), (-F.col("_longest.col3")).alias("period"),
        F.expr("1000 * _longest.length div -_longest.col3").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def collocations_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words keep together most."""
    return collocations.mine_collocations(_table(spark, tables_dir, "documents")).withColumnRenamed("group", "lang")
