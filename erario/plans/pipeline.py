"""End-to-end runs: ingest every extract, rebuild every mart, or both.

Tables are loaded one after another, each published all at once. A run keeps a
log of finished tables under its run id; rerunning with the same id skips
them, so a run stopped at any point can be restarted until it completes, and
no table is ever half written or doubled.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from erario.plans import marts
from erario.plans.ingest import IngestReport, YearWindow, ingest_all, missing_columns, stage
from erario.plans.specs import SPECS
from erario.sources.extracts import read_extract
from erario.sources.store import TableStore


class RunLog:
    """Finished tables of one run, as marker files created after each publish."""

    def __init__(self, store: TableStore, run_id: str):
        self.store = store
        self.run_id = run_id

    def _marker(self, stage: str, table: str):
        return self.store._path("_runs", self.run_id, f"{stage}__{table}.json")

    def finished(self, stage: str) -> dict[str, dict]:
        folder = self.store._path("_runs", self.run_id)
        out = {}
        if not self.store._fs.exists(folder):
            return out
        for status in self.store._fs.listStatus(folder):
            name = status.getPath().getName()
            if name.startswith(f"{stage}__") and name.endswith(".json"):
                out[name[len(stage) + 2:-5]] = json.loads(self.store._read_text(status.getPath()))
        return out

    def bind(self, window: YearWindow) -> None:
        """Tie the run to its year window; a restart with another window is refused."""
        text = f"{window.first:04d}-{window.last:04d}"
        path = self.store._path("_runs", self.run_id, "window.txt")
        if not self.store._create_exclusive(path, text) and (first := self.store._read_text(path)) != text:
            raise ValueError(f"run {self.run_id!r} loads the years {first}, not {text}")

    def mark(self, stage: str, table: str, info: dict) -> None:
        self.store._create_exclusive(self._marker(stage, table), json.dumps(info))


def run_ingest(spark: SparkSession, extracts_dir: str, store: TableStore, window: YearWindow,
               run_id: str | None = None, specs=SPECS, append: bool = False) -> list[IngestReport]:
    """Ingest all extracts in order; with ``run_id``, skip those already finished.

    With ``append``, the window's rows are added to what the staging tables hold. The tables remember the
    run, so it adds nothing twice even if it was stopped right after a table was published.
    """
    if run_id is None:
        return ingest_all(spark, extracts_dir, store, window, specs, append=append)
    log = RunLog(store, run_id)
    log.bind(window)
    done = log.finished("ingest")
    ingest_all(spark, extracts_dir, store, window, specs, skip_finished=set(done),
               on_finished=lambda r: log.mark("ingest", r.table, r.__dict__), append=append, run_id=run_id)
    done = log.finished("ingest")
    return [IngestReport(**done[s.target]) for s in specs]


def backfill_years(spark: SparkSession, extracts_dir: str, store: TableStore, window: YearWindow, name: str,
                   specs=SPECS) -> list[IngestReport]:
    """Append the window to the staging tables year by year, each year as a run of its own under ``name``.

    Started again under the same name, it goes on where it stopped; a finished backfill changes nothing.
    """
    return [report for year in range(window.first, window.last + 1)
            for report in run_ingest(spark, extracts_dir, store, YearWindow(year, year), f"{name}-{year:04d}", specs, append=True)]


def load_unit_delivery(delivery: Mapping[str, DataFrame], store: TableStore, unit: str | None, window: YearWindow,
                       specs=SPECS) -> list[IngestReport]:
    """Stage one executing unit's extracts, replacing only that unit's rows of the shared staging tables.

    ``delivery`` holds the raw extracts by name. Deliveries of different units may be loaded at the same time and
    in any order. Loading one again, also after a stop, leaves the same rows. Rows of other units are ignored.
    """
    reports = []
    for spec in specs:
        start = time.time()
        raw = delivery[spec.source]
        result = store.replace_years(spec.target, stage(raw, spec, window), [unit], "sec_ejec")
        reports.append(IngestReport(spec.target, result.rows, len(missing_columns(spec, raw.schema)), time.time() - start))
    return reports


def ingest_as_load(spark: SparkSession, extracts_dir: str, store: TableStore, window: YearWindow, keep: int, specs=SPECS) -> int:
    """Replace the staging tables and record them as one load, of which the newest ``keep`` stay readable."""
    run_ingest(spark, extracts_dir, store, window, specs=specs)
    return _record(store, keep, specs)


def restore_earlier_load(store: TableStore, load: int, keep: int, specs=SPECS) -> int:
    """Bring all staging tables back to an earlier load, which becomes the newest one."""
    store.restore_load(load)
    return _record(store, keep, specs)


def _record(store: TableStore, keep: int, specs) -> int:
    number = store.record_load([s.target for s in specs], keep)
    store.free_storage()
    return number


def staging_totals(store: TableStore, specs=SPECS, read: Callable[[str], DataFrame] | None = None,
                   by: tuple[str, ...] = ("ano_eje",)) -> DataFrame:
    """Rows and amount per staging table and fiscal year; a table without amounts has null.

    ``read`` gives a table by name, such as an earlier load's; ``by`` names other columns to group by.
    """
    totals = None
    for spec in specs:
        rows = (read or store.read)(spec.target)
        amount = F.col("monto_nacional") if "monto_nacional" in rows.columns else F.lit(None)
        part = rows.groupBy(F.lit(spec.target).alias("table"), *by).agg(
            F.count(F.lit(1)).alias("rows"), F.sum(amount.cast("decimal(19,2)")).cast("decimal(29,2)").alias("monto"))
        totals = part if totals is None else totals.unionByName(part)
    return totals


def load_totals(store: TableStore, specs=SPECS) -> DataFrame:
    """Staging totals of every load that is still kept; ``current`` marks the newest."""
    kept = store.kept_loads()
    return reduce(DataFrame.unionByName, [
        staging_totals(store, specs, lambda name, load=load: store.read_load(load, name)).select(
            F.lit(load).alias("load"), "table", "ano_eje", F.lit(load == kept[-1]).alias("current"), "rows", "monto")
        for load in kept])


@dataclass(frozen=True)
class MartReport:
    table: str
    rows: int
    seconds: float


MART_REPORT_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("seconds", T.DoubleType()),
])


def _optional(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    try:
        return read_extract(spark, folder, name)
    except FileNotFoundError:
        return None


def build_marts(spark: SparkSession, staging: TableStore, catalogs_dir: str,
                mart_store: TableStore, root_name: str = marts.DEFAULT_ROOT_NAME,
                run_id: str | None = None) -> list[MartReport]:
    """Replace every mart from the staged tables and catalogs, one after another.

    The certificate-to-area attribution is computed once and shared by the
    certificate marts (persisted for the run, never stored). A failing mart
    raises and keeps its previous content; marts replaced earlier stay replaced.
    """
    area = read_extract(spark, catalogs_dir, "area")
    fuente = read_extract(spark, catalogs_dir, "fuente")
    clasificador = read_extract(spark, catalogs_dir, "clasificador")
    vw_cert = read_extract(spark, catalogs_dir, "vw_certificacion")
    stg = staging.read
    cert_area = marts.certificate_area(vw_cert, stg("certificado"), area) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    builders = [
        ("dm_area", lambda: marts.dm_area(spark, area, root_name)),
        ("dm_fuente", lambda: marts.dm_fuente(fuente)),
        ("dm_generica", lambda: marts.dm_generica(clasificador)),
        ("hechos_institucional_consolidados",
         lambda: marts.hechos_institucional_consolidados(stg("certificado_secuencia"), cert_area)),
        ("dm_certificado",
         lambda: marts.dm_certificado(stg("certificado_secuencia"), stg("certificado_fase"),
                                      stg("certificado_meta"), fuente, clasificador, cert_area,
                                      _optional(spark, catalogs_dir, "meta_institucional_siaf"),
                                      _optional(spark, catalogs_dir, "meta_institucional"))),
        ("dm_expediente",
         lambda: marts.dm_expediente(stg("expediente_secuencia"), stg("expediente"),
                                     stg("expediente_fase"), stg("expediente_meta"), clasificador)),
    ]
    vw_pim = _optional(spark, catalogs_dir, "vw_pim")
    if vw_pim is not None:
        builders.append(("hechos_pim", lambda: marts.hechos_pim(vw_pim, area, clasificador, fuente)))
    log = RunLog(mart_store, run_id) if run_id else None
    done = log.finished("marts") if log else {}
    reports = []
    try:
        for name, build in builders:
            if name in done:
                reports.append(MartReport(**done[name]))
                continue
            start = time.time()
            result = mart_store.replace(name, build())
            report = MartReport(name, result.rows, time.time() - start)
            if log:
                log.mark("marts", name, report.__dict__)
            reports.append(report)
    finally:
        cert_area.unpersist()
    return reports


NIGHTLY_SCHEMA = T.StructType([
    T.StructField("stage", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("rows", T.LongType()),
])


def nightly(spark: SparkSession, extracts_dir: str, store: TableStore, window: YearWindow,
            root_name: str = marts.DEFAULT_ROOT_NAME,
            run_id: str | None = None) -> list[tuple[str, str, int]]:
    """Ingest every extract, then rebuild every mart from that staging, in one session.

    If the ingest fails no mart is rebuilt and the error propagates. With
    ``run_id`` a stopped run restarts where it stopped.
    """
    ingest_reports = run_ingest(spark, extracts_dir, store, window, run_id)
    mart_reports = build_marts(spark, store, extracts_dir, store, root_name, run_id)
    return ([("ingest", r.table, int(r.rows_loaded)) for r in ingest_reports]
            + [("marts", r.table, int(r.rows)) for r in mart_reports])


def mart_reports_frame(spark: SparkSession, reports: list[MartReport]) -> DataFrame:
    return spark.createDataFrame([(r.table, int(r.rows), float(r.seconds)) for r in reports],
                                 MART_REPORT_SCHEMA)
