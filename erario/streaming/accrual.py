"""Streaming jobs over arriving spending-movement extracts.

Rows may arrive in any order and batch split, older versions after newer ones,
and exact repeats. Results are kept in tables of a :class:`TableStore`; every
micro-batch publishes a new version that records the last batch of each streaming
checkpoint it includes, so a batch replayed after a restart is recognised and skipped. The
checkpoint (in the shared folder) resumes the source and the state, which is kept on disk.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from erario.functions.joins import row_digest
from erario.functions.nulls import normalize_nulls
from erario.operators.versions import MOVEMENT_KEY, VERSION_ORDER
from erario.sources.store import TableStore

MONEY = T.DecimalType(29, 2)

# Fields of the movement key that tell accrued movements from others.
ACCRUED = {"CICLO": "G", "FASE": "D"}


def total_deltas(movements: DataFrame) -> DataFrame:
    """What each batch of raw movement rows changes in the accrued totals.

    All versions of a movement are accrued or none is, so only accrued ones are kept in the state: their distinct
    versions, each with the time of the batch that brought it. A movement that gets a greater version takes the
    amount of its greatest earlier one back. Stale and repeated rows change nothing.
    """
    rows = normalize_nulls(movements).select(*MOVEMENT_KEY, *VERSION_ORDER)
    for name, value in ACCRUED.items():
        rows = rows.where(F.col(name) == value)
    versions = (rows.withColumns({"_digest": row_digest(rows), "batch": F.current_timestamp()}).dropDuplicates(["_digest"])
                .groupBy(*[c for c in MOVEMENT_KEY if c not in ACCRUED])
                .agg(F.collect_list(F.struct(*VERSION_ORDER, "batch")).alias("versions")))
    earlier = F.filter("versions", lambda v: v["batch"] != F.current_timestamp())
    changed = versions.select("ANO_EJE", "SEC_EJEC", F.array_max("versions").alias("new"), F.array_max(earlier).alias("old"))

    def change(value: Callable[[str], Column]) -> Column:
        return value("new") - value("old")

    return changed.select(
        F.col("ANO_EJE").alias("ano_eje"), F.col("SEC_EJEC").alias("sec_ejec"),
        change(lambda v: F.coalesce(F.col(f"{v}.MONTO_NACI"), F.lit(0))).cast(T.DecimalType(38, 2)).alias("d_amount"),
        change(lambda v: F.col(f"{v}.MONTO_NACI").isNotNull().cast("long")).alias("d_valued"),
        change(lambda v: F.col(v).isNotNull().cast("long")).alias("d_count"))


TOTALS_SCHEMA = T.StructType([
    T.StructField("ano_eje", T.StringType()),
    T.StructField("sec_ejec", T.StringType()),
    T.StructField("amount", T.DecimalType(38, 2)),
    T.StructField("valued", T.LongType()),
    T.StructField("movements", T.LongType()),
])


# Keeps streaming state on the executors' disks instead of in their memory.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process all files available now; the session's own state store setting comes back afterwards."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, DISK_STATE)
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        spark.conf.set(STATE_STORE, before)
    query.awaitTermination()


def _included(store: TableStore, table: str) -> dict[str, int]:
    """Last batch in the table, per streaming checkpoint; batches are numbered anew for each checkpoint."""
    return store.meta(table).get("batches", {})


def _apply_deltas(store: TableStore, table: str, checkpoint: str):
    def merge(deltas: DataFrame, batch_id: int) -> None:
        done = _included(store, table)
        if done.get(checkpoint, -1) >= batch_id:
            return                                   # replay of a batch already included
        spark = deltas.sparkSession
        old = store.read(table) if store.exists(table) else spark.createDataFrame([], TOTALS_SCHEMA)
        batch = deltas.groupBy("ano_eje", "sec_ejec").agg(
            F.sum("d_amount").alias("da"), F.sum("d_valued").alias("dv"),
            F.sum("d_count").alias("dc"))
        zero = F.lit(0)
        merged = (old.join(batch, ["ano_eje", "sec_ejec"], "full")
                  .select("ano_eje", "sec_ejec",
                          (F.coalesce("amount", zero) + F.coalesce("da", zero))
                          .cast(T.DecimalType(38, 2)).alias("amount"),
                          (F.coalesce("valued", zero) + F.coalesce("dv", zero)).cast("long")
                          .alias("valued"),
                          (F.coalesce("movements", zero) + F.coalesce("dc", zero)).cast("long")
                          .alias("movements")))
        store.replace(table, merged, meta={"batches": {**done, checkpoint: batch_id}})
    return merge


def run_accrual_totals(spark: SparkSession, source_dir: str, schema: T.StructType,
                       store: TableStore, checkpoint: str, table: str = "accrual_totals",
                       files_per_batch: int | None = None) -> None:
    """Process every movement file available under ``source_dir``, then stop.

    Rerun with the same store and checkpoint to pick up newly arrived files.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    deltas = total_deltas(reader.parquet(source_dir))
    _run(spark, deltas.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(_apply_deltas(store, table, checkpoint)))


def accrual_totals(store: TableStore, table: str = "accrual_totals") -> DataFrame:
    """Accrued totals per fiscal year and unit from the maintained table."""
    return (store.read(table).where(F.col("movements") > 0)
            .select("ano_eje", "sec_ejec",
                    F.when(F.col("valued") > 0, F.col("amount")).cast(MONEY).alias("monto"),
                    F.col("movements").cast("long").alias("movements")))


def run_daily_intake(spark: SparkSession, source_dir: str, schema: T.StructType,
                     store: TableStore, checkpoint: str, table: str = "daily_intake",
                     files_per_batch: int | None = None) -> None:
    """Distinct movements entered per day and unit, as rows of every file arrive.

    Exact repeats are recognised by a 128-bit digest of the whole row kept in
    the streaming state, so the seen-row set costs 16 bytes per distinct row. The
    per-day totals are small (days times units) and republished whole.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    raw = reader.parquet(source_dir)
    unique = raw.withColumn("_digest", row_digest(raw)).dropDuplicates(["_digest"])
    totals = (unique.groupBy(F.col("FECHA_ING").alias("fecha_ing"),
                             F.col("SEC_EJEC").alias("sec_ejec"))
              .agg(F.count(F.lit(1)).alias("rows"), F.sum("MONTO_NACI").alias("monto")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        done = _included(store, table)
        if done.get(checkpoint, -1) >= batch_id:
            return
        store.replace(table, batch.select("fecha_ing", "sec_ejec",
                                          F.col("rows").cast("long").alias("rows"),
                                          F.col("monto").cast(MONEY).alias("monto")),
                      meta={"batches": {**done, checkpoint: batch_id}})

    _run(spark, totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish))
