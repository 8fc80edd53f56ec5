"""Bring the certificate and spending marts up to date after a batch of new movements.

The marts join everything by fiscal year and document, so the rows of a document depend on no
other one. A refresh rebuilds the documents that the batch names, from the whole staging, and keeps the
other rows as they are. The result equals a full rebuild. Only the fiscal years of these documents
are rewritten, and each mart is published at once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.functions.joins import join_null_safe
from erario.plans import marts
from erario.plans.ingest import FEW_YEARS, YearWindow, stage
from erario.plans.specs import SPEC_BY_KEY
from erario.session import ensure_checkpoint_dir
from erario.sources.store import TableStore

Reader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class DocumentMart:
    """A mart whose rows belong to documents, with the columns that name year, document, area and amount."""

    name: str
    movements: str          # the staging table whose rows make a document's rows new
    document: str           # the document's column in staging
    year: str
    number: str
    area: str
    amount: str
    build: Callable[[Reader, Mapping[str, DataFrame]], DataFrame]


def _certificate_area(staged: Reader, catalogs: Mapping[str, DataFrame]) -> DataFrame:
    return marts.certificate_area(catalogs["vw_certificacion"], staged("certificado"), catalogs["area"])


DOCUMENT_MARTS = (
    DocumentMart("hechos_institucional_consolidados", "certificado_secuencia", "certificado", "anio", "num_certificado",
                 "cod_siaf_area", "monto",
                 lambda staged, catalogs: marts.hechos_institucional_consolidados(
                     staged("certificado_secuencia"), _certificate_area(staged, catalogs))),
    DocumentMart("dm_certificado", "certificado_secuencia", "certificado", "ano_eje", "num_certificado", "cod_siaf_area",
                 "monto_clasificador",
                 lambda staged, catalogs: marts.dm_certificado(
                     staged("certificado_secuencia"), staged("certificado_fase"), staged("certificado_meta"), catalogs["fuente"],
                     catalogs["clasificador"], _certificate_area(staged, catalogs), catalogs.get("meta_institucional_siaf"),
                     catalogs.get("meta_institucional"))),
    DocumentMart("dm_expediente", "expediente_secuencia", "expediente", "ano_eje", "expediente", "area_siaf", "monto_nacional",
                 lambda staged, catalogs: marts.dm_expediente(
                     staged("expediente_secuencia"), staged("expediente"), staged("expediente_fase"), staged("expediente_meta"),
                     catalogs["clasificador"])),
)


def build_document_marts(staging: TableStore, catalogs: Mapping[str, DataFrame], mart_store: TableStore) -> None:
    """Replace the three marts from the staging tables, laid out by fiscal year."""
    for mart in DOCUMENT_MARTS:
        years = staging.manifest(mart.movements).get("partition_folders") or {}
        mart_store.replace(mart.name, mart.build(staging.read, catalogs), partition_by=[mart.year],
                           gathered=0 < len(years) <= FEW_YEARS)


def refresh_marts(staging: TableStore, catalogs: Mapping[str, DataFrame], mart_store: TableStore,
                  batch: Mapping[str, DataFrame], window: YearWindow, run_id: str) -> None:
    """Add a batch of raw movements to staging and bring the three marts up to date.

    ``batch`` holds raw rows of ``certificado_secuencia``, ``expediente_secuencia`` or both. Started again under the
    same ``run_id`` after a stop, it goes on with the tables that it had not published yet. Batches may overlap.
    """
    ensure_checkpoint_dir(staging.spark)
    for key, raw in batch.items():
        new = stage(raw, SPEC_BY_KEY[key], window)
        staging.append(key, new, run_id=run_id)
        concerned = [mart for mart in DOCUMENT_MARTS if mart.movements == key]
        # The documents are looked up many times, the batch is read twice.
        documents = new.select("ano_eje", concerned[0].document).distinct().checkpoint()
        for mart in concerned:
            if run_id not in mart_store.finished_runs(mart.name):
                _refresh(staging, catalogs, mart_store, mart, documents, run_id)


def _refresh(staging: TableStore, catalogs: Mapping[str, DataFrame], mart_store: TableStore, mart: DocumentMart,
             documents: DataFrame, run_id: str) -> None:
    years = [r[0] for r in documents.select("ano_eje").distinct().collect()]
    if not years:
        return
    key = ["ano_eje", mart.document]

    def touched(name: str) -> DataFrame:
        rows = staging.read(name).where(F.col("ano_eje").isin(years))
        return join_null_safe(rows, documents, key, "left_semi") if mart.document in rows.columns else rows

    def change(rows: DataFrame) -> DataFrame:
        named = documents.select(F.col("ano_eje").alias(mart.year), F.col(mart.document).alias(mart.number))
        others = join_null_safe(rows, named, [mart.year, mart.number], "left_anti")
        return others.unionByName(mart.build(touched, catalogs))

    mart_store.rewrite(mart.name, change, years, mart.year, run_id, len(years) <= FEW_YEARS)


def mart_totals(read: Reader) -> DataFrame:
    """Rows and money of the three marts per fiscal year."""
    return reduce(DataFrame.unionByName, [
        read(m.name).groupBy(F.lit(m.name).alias("mart"), F.col(m.year).alias("ano_eje")).agg(
            F.count(F.lit(1)).alias("rows"), F.sum(m.amount).cast("decimal(29,2)").alias("monto")) for m in DOCUMENT_MARTS])


def mart_change_report(before: Reader, after: Reader) -> DataFrame:
    """Documents and areas whose rows or money differ between two versions of the three marts.

    Both versions are summed in one pass per mart, so unchanged documents cost one aggregation and no join.
    """
    def version(mart: DocumentMart, read: Reader, later: bool) -> DataFrame:
        return read(mart.name).select(
            F.lit(mart.name).alias("mart"), F.col(mart.year).alias("ano_eje"), F.col(mart.number).alias("document"),
            F.col(mart.area).alias("area"), F.col(mart.amount).alias("amount"), F.lit(later).alias("later"))

    rows = reduce(DataFrame.unionByName, [version(m, *side) for m in DOCUMENT_MARTS for side in ((before, False), (after, True))])
    sides = {"before": ~F.col("later"), "after": F.col("later")}
    report = rows.groupBy("mart", "ano_eje", "document", "area").agg(
        *[F.count(F.when(side, 1)).alias(f"rows_{name}") for name, side in sides.items()],
        *[F.sum(F.when(side, F.col("amount"))).cast("decimal(29,2)").alias(f"monto_{name}") for name, side in sides.items()])
    return report.where((F.col("rows_before") != F.col("rows_after")) | ~F.col("monto_before").eqNullSafe(F.col("monto_after")))
