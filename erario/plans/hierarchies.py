"""Organisation tree and phase chains: roots, depths, paths and tree roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.nulls import null_if_token
from erario.operators.hierarchy import CYCLE, walk_to_root
from erario.plans.marts import DEFAULT_AREA
from erario.plans.reports import MONEY, accrued

# A parent phase number that means "no parent".
NO_PARENT_PHASE = "0000"


def area_hierarchy_paths(spark: SparkSession, area: DataFrame) -> DataFrame:
    """Root, depth and id path of every area; orphans and cycles flagged."""
    walked = walk_to_root(spark, area.select("id_area", "id_parent_area"), [], "id_area",
                          "id_parent_area", "id_area", "/")
    return walked.select(F.col("id_area").cast("long").alias("id_area"), "status",
                         F.col("root").cast("long").alias("root_id"), "depth", "path")


def _phase_nodes(phases: DataFrame, keys: list[str], label: str | None) -> DataFrame:
    """One node per phase key; its parent is the smallest parent number given for it."""
    aggs = [F.min("SECUENCIA_").alias("_p")]
    if label:
        aggs.append(F.min(label).alias("_label"))
    nodes = phases.groupBy(*keys, "SECUENCIA").agg(*aggs)
    no_parent = (F.col("_p").isNull() | (F.col("_p") == NO_PARENT_PHASE)
                 | (F.col("_p") == F.col("SECUENCIA")))
    return nodes.withColumn("_parent", F.when(~no_parent, F.col("_p")))


def certificate_phase_lineage(spark: SparkSession, certificado_fase: DataFrame) -> DataFrame:
    """Originating phase and depth of each certificate phase; null on a loop."""
    keys = ["ANO_EJE", "SEC_EJEC", "CERTIFICAD"]
    nodes = _phase_nodes(certificado_fase, keys, None)
    walked = walk_to_root(spark, nodes, keys, "SECUENCIA", "_parent", "SECUENCIA", "/",
                          missing_parent="root")
    return walked.select(F.col("ANO_EJE").alias("ano_eje"), F.col("SEC_EJEC").alias("sec_ejec"),
                         F.col("CERTIFICAD").alias("certificado"),
                         F.col("SECUENCIA").alias("secuencia"),
                         F.col("root").alias("root_secuencia"), "depth")


def expediente_phase_chain(spark: SparkSession, expediente_fase: DataFrame) -> DataFrame:
    """Start, depth and phase path of each spending phase within its file and cycle."""
    keys = ["ANO_EJE", "SEC_EJEC", "EXPEDIENTE", "CICLO"]
    nodes = _phase_nodes(expediente_fase, keys, "FASE")
    walked = walk_to_root(spark, nodes, keys, "SECUENCIA", "_parent", "_label", ">",
                          missing_parent="root")
    return walked.select(F.col("ANO_EJE").alias("ano_eje"), F.col("SEC_EJEC").alias("sec_ejec"),
                         F.col("EXPEDIENTE").alias("expediente"), F.col("CICLO").alias("ciclo"),
                         F.col("SECUENCIA").alias("secuencia"),
                         F.col("root").alias("root_secuencia"), "depth", "path")


def accrual_by_area_code(movements: DataFrame, expediente: DataFrame) -> DataFrame:
    """Accrued amount per requesting-area code (root code when a file has none)."""
    per_file = accrued(movements, []).groupBy("ANO_EJE", "EXPEDIENTE").agg(
        F.sum("MONTO_NACI").alias("s"))
    areas = expediente.select("ANO_EJE", "EXPEDIENTE",
                              null_if_token("SEC_AREA").alias("SEC_AREA")).distinct()
    return (per_file.join(areas, ["ANO_EJE", "EXPEDIENTE"], "left")
            .groupBy(F.coalesce("SEC_AREA", F.lit(DEFAULT_AREA)).alias("cod_siaf_area"))
            .agg(F.sum("s").alias("amount")))


def accrual_rollup_by_area_tree(spark: SparkSession, area: DataFrame, expediente: DataFrame,
                                movements: DataFrame) -> DataFrame:
    """Accrued spending per area, alone and with all areas below it in the tree.

    Every area adds its own amount to each area on its path to the top (the
    path from the hierarchy walk); areas on or below a cycle add only to
    themselves.
    """
    zero = F.lit(0).cast(MONEY)
    by_code = accrual_by_area_code(movements, expediente)
    direct = (area.select("id_area", "cod_siaf_area")
              .join(by_code, "cod_siaf_area", "left")
              .select("id_area", F.coalesce(F.col("amount").cast(MONEY), zero).alias("direct")))
    paths = area_hierarchy_paths(spark, area)
    contributions = (paths.where(F.col("status") != CYCLE)
                     .select("id_area", F.explode(F.split("path", "/")).alias("ancestor"))
                     .select(F.col("ancestor").cast("long").alias("ancestor"), "id_area")
                     .unionByName(paths.where(F.col("status") == CYCLE)
                                  .select(F.col("id_area").alias("ancestor"), "id_area")))
    rolled = (contributions.join(direct, "id_area")
              .groupBy(F.col("ancestor").alias("id_area"))
              .agg(F.sum("direct").alias("rolled")))
    return (direct.join(rolled, "id_area", "left")
            .select(F.col("id_area").cast("long").alias("id_area"), "direct",
                    F.coalesce(F.col("rolled").cast(MONEY), zero).alias("rolled")))
