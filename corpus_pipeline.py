"""From raw documents to packed training sequences, in five stages.

Every stage takes ``(spark, docs, tables_dir)``. All but the last return the columns of
``docs``. ``run`` writes each stage's result as Parquet and hands it to the next, so a failed run
loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.llm import decontamination, packing, pii, quality, simhash
from erario.llm.jobs import vocabulary_file
from erario.session import work_folder


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that every quality rule accepts."""
    return quality.quality_cascade(docs).where("kept").select(*docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def keep_unseen(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mask_private(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind; ``n_chars`` follows the new text."""
    masked = pii.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces of all documents, placed in training sequences."""
    return packing.pack_documents(docs, vocabulary_file())


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", keep_distinct),
    ("benchmark_decontamination", keep_unseen),
    ("personal_data", mask_private),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; the packed sequences."""
    folder = work_folder(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for k, (name, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{k}-{name}")
        docs = spark.read.parquet(f"{folder}/{k}-{name}")
    return docs
