"""Job entry points: ``job(spark, extracts_dir, ...) -> DataFrame``.

Each job reads the raw extracts and catalogs of one folder, runs its plan, and
returns the result. Jobs that load tables write them to a :class:`TableStore`
(by default a fresh folder under ``spark.checkpoint.dir``) and return the
published content read back.

Jobs that load staging tables default to the nightly window, two years before today's
year through today's year. Pass any ``YearWindow`` as ``window``; ``ALL_YEARS`` reloads every
four-digit fiscal year in the extracts. Reports and single marts cover all years.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.joins import broadcast_if_small
from erario.functions.nulls import normalize_nulls
from erario.operators import filters
from erario.operators.versions import current_movements, latest_in_key_order, merge_latest
from erario.plans import audits, hierarchies, integrity, learning, marts, pipeline, reports
from erario.plans.ingest import ALL_YEARS, YearWindow, ingest_extract, reports_frame, stage, year_window
from erario.plans.spec_files import read_specs
from erario.plans.specs import SPEC_BY_KEY
from erario.session import work_folder
from erario.sources import loads
from erario.sources.extracts import EXTRACTS, read_extract
from erario.sources.store import TableStore


def open_store(spark: SparkSession, store_root: str | None, purpose: str) -> TableStore:
    return TableStore(spark, store_root or work_folder(spark, purpose))


def staged(spark: SparkSession, extracts_dir: str, key: str,
           window: YearWindow = ALL_YEARS) -> DataFrame:
    """Staging rows of one extract as a plan, without writing them."""
    return stage(read_extract(spark, extracts_dir, SPEC_BY_KEY[key].source),
                 SPEC_BY_KEY[key], window)


def catalog(spark: SparkSession, extracts_dir: str, name: str) -> DataFrame:
    return read_extract(spark, extracts_dir, name)


# -- ingest -----------------------------------------------------------------
def _ingest_one(spark, extracts_dir, key, window, store_root) -> DataFrame:
    store = open_store(spark, store_root, "staging")
    ingest_extract(spark, extracts_dir, store, SPEC_BY_KEY[key], window or year_window())
    return store.read(SPEC_BY_KEY[key].target)


def ingest_certificado(spark: SparkSession, extracts_dir: str, window: YearWindow | None = None,
                       store_root: str | None = None) -> DataFrame:
    """Stage certificate headers (approved, type 2) and return the staging table."""
    return _ingest_one(spark, extracts_dir, "certificado", window, store_root)


def ingest_certificado_fase(spark: SparkSession, extracts_dir: str,
                            window: YearWindow | None = None,
                            store_root: str | None = None) -> DataFrame:
    """Stage certificate phases and return the staging table."""
    return _ingest_one(spark, extracts_dir, "certificado_fase", window, store_root)


def ingest_certificado_secuencia(spark: SparkSession, extracts_dir: str,
                                 window: YearWindow | None = None,
                                 store_root: str | None = None) -> DataFrame:
    """Stage certificate movements and return the staging table."""
    return _ingest_one(spark, extracts_dir, "certificado_secuencia", window, store_root)


def ingest_certificado_meta(spark: SparkSession, extracts_dir: str,
                            window: YearWindow | None = None,
                            store_root: str | None = None) -> DataFrame:
    """Stage certificate lines and return the staging table."""
    return _ingest_one(spark, extracts_dir, "certificado_meta", window, store_root)


def ingest_expediente(spark: SparkSession, extracts_dir: str, window: YearWindow | None = None,
                      store_root: str | None = None) -> DataFrame:
    """Stage spending-file headers and return the staging table."""
    return _ingest_one(spark, extracts_dir, "expediente", window, store_root)


def ingest_expediente_fase(spark: SparkSession, extracts_dir: str,
                           window: YearWindow | None = None,
                           store_root: str | None = None) -> DataFrame:
    """Stage spending phases and return the staging table."""
    return _ingest_one(spark, extracts_dir, "expediente_fase", window, store_root)


def ingest_expediente_secuencia(spark: SparkSession, extracts_dir: str,
                                window: YearWindow | None = None,
                                store_root: str | None = None) -> DataFrame:
    """Stage spending movements and return the staging table."""
    return _ingest_one(spark, extracts_dir, "expediente_secuencia", window, store_root)


def ingest_expediente_meta(spark: SparkSession, extracts_dir: str,
                           window: YearWindow | None = None,
                           store_root: str | None = None) -> DataFrame:
    """Stage spending lines and return the staging table."""
    return _ingest_one(spark, extracts_dir, "expediente_meta", window, store_root)


# -- marts ------------------------------------------------------------------
def _publish(spark, name: str, df: DataFrame, store_root: str | None) -> DataFrame:
    store = open_store(spark, store_root, "marts")
    store.replace(name, df)
    return store.read(name)


def certificate_area(spark: SparkSession, extracts_dir: str,
                     window: YearWindow = ALL_YEARS) -> DataFrame:
    """Approved certificates and their requesting areas (shared, not stored)."""
    return marts.certificate_area(catalog(spark, extracts_dir, "vw_certificacion"),
                                  staged(spark, extracts_dir, "certificado", window),
                                  catalog(spark, extracts_dir, "area"))


def dm_area(spark: SparkSession, extracts_dir: str, root_name: str = marts.DEFAULT_ROOT_NAME,
            store_root: str | None = None) -> DataFrame:
    """Build and replace the organisation dimension."""
    return _publish(spark, "dm_area",
                    marts.dm_area(spark, catalog(spark, extracts_dir, "area"), root_name),
                    store_root)


def dm_fuente(spark: SparkSession, extracts_dir: str, store_root: str | None = None) -> DataFrame:
    """Build and replace the funding-source dimension."""
    return _publish(spark, "dm_fuente", marts.dm_fuente(catalog(spark, extracts_dir, "fuente")),
                    store_root)


def dm_generica(spark: SparkSession, extracts_dir: str,
                store_root: str | None = None) -> DataFrame:
    """Build and replace the generica dimension."""
    return _publish(spark, "dm_generica",
                    marts.dm_generica(catalog(spark, extracts_dir, "clasificador")), store_root)


def hechos_institucional_consolidados(spark: SparkSession, extracts_dir: str,
                                      window: YearWindow = ALL_YEARS,
                                      store_root: str | None = None) -> DataFrame:
    """Build and replace the certified-amount fact per year, certificate and area."""
    df = marts.hechos_institucional_consolidados(
        staged(spark, extracts_dir, "certificado_secuencia", window),
        certificate_area(spark, extracts_dir, window))
    return _publish(spark, "hechos_institucional_consolidados", df, store_root)


def hechos_pim(spark: SparkSession, extracts_dir: str, store_root: str | None = None) -> DataFrame:
    """Build and replace the budget fact from the institution's budget view."""
    df = marts.hechos_pim(*(catalog(spark, extracts_dir, name) for name in ("vw_pim", "area", "clasificador", "fuente")))
    return _publish(spark, "hechos_pim", df, store_root)


def dm_certificado(spark: SparkSession, extracts_dir: str, window: YearWindow = ALL_YEARS,
                   store_root: str | None = None) -> DataFrame:
    """Build and replace the certificate-line mart (goal columns when goal tables exist)."""
    goals = {}
    for name in ("meta_institucional_siaf", "meta_institucional"):
        try:
            goals[name] = catalog(spark, extracts_dir, name)
        except FileNotFoundError:
            goals[name] = None
    df = marts.dm_certificado(
        staged(spark, extracts_dir, "certificado_secuencia", window),
        staged(spark, extracts_dir, "certificado_fase", window),
        staged(spark, extracts_dir, "certificado_meta", window),
        catalog(spark, extracts_dir, "fuente"), catalog(spark, extracts_dir, "clasificador"),
        certificate_area(spark, extracts_dir, window),
        goals["meta_institucional_siaf"], goals["meta_institucional"])
    return _publish(spark, "dm_certificado", df, store_root)


def dm_expediente(spark: SparkSession, extracts_dir: str, window: YearWindow = ALL_YEARS,
                  store_root: str | None = None) -> DataFrame:
    """Build and replace the accrued-spending-line mart."""
    df = marts.dm_expediente(
        staged(spark, extracts_dir, "expediente_secuencia", window),
        staged(spark, extracts_dir, "expediente", window),
        staged(spark, extracts_dir, "expediente_fase", window),
        staged(spark, extracts_dir, "expediente_meta", window),
        catalog(spark, extracts_dir, "clasificador"))
    return _publish(spark, "dm_expediente", df, store_root)


# -- reports over the raw extracts ------------------------------------------
def _raw(spark: SparkSession, extracts_dir: str, *names: str) -> list[DataFrame]:
    return [read_extract(spark, extracts_dir, n) for n in names]


def latest_movement_version(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Current version of every spending movement."""
    return current_movements(read_extract(spark, extracts_dir, "expediente_secuencia"))


def certificate_balance(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Certified, accrued and remaining balance per certificate."""
    return reports.certificate_balance(*_raw(spark, extracts_dir, "certificado_secuencia",
                                             "expediente_secuencia", "expediente_fase"))


def execution_by_generica(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Certified versus accrued amounts and execution rate per year and generica."""
    return reports.execution_by_generica(*_raw(spark, extracts_dir, "certificado_meta",
                                               "expediente_meta", "clasificador"))


def monthly_accrual_by_area(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Accrued spending per year, authorisation month and requesting area."""
    return reports.monthly_accrual_by_area(*_raw(spark, extracts_dir, "expediente_secuencia",
                                                 "expediente"))


def cumulative_accrual_by_unit(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Monthly accrued spending per unit with its running yearly total."""
    return reports.cumulative_accrual_by_unit(read_extract(spark, extracts_dir,
                                                           "expediente_secuencia"))


def top_suppliers_by_accrual(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Ten suppliers with the most accrued spending per year."""
    return reports.top_suppliers_by_accrual(*_raw(spark, extracts_dir, "expediente_secuencia",
                                                  "expediente_fase"))


def supplier_concentration(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Supplier concentration of accrued spending per unit and year."""
    return reports.supplier_concentration(*_raw(spark, extracts_dir, "expediente_secuencia",
                                                "expediente_fase"))


def classifier_rollup(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Accrued line amounts rolled up the classifier hierarchy."""
    return reports.classifier_rollup(*_raw(spark, extracts_dir, "expediente_meta",
                                           "clasificador"))


def phase_funnel(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Spending funnel per year and phase."""
    return reports.phase_funnel(read_extract(spark, extracts_dir, "expediente_fase"))


def fase_amount_reconciliation(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Spending phases whose amount differs from their movements."""
    return reports.fase_amount_reconciliation(*_raw(spark, extracts_dir, "expediente_fase",
                                                    "expediente_secuencia"))


def certificate_line_reconciliation(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Certificate phases whose movements differ from their lines."""
    return reports.certificate_line_reconciliation(*_raw(spark, extracts_dir,
                                                         "certificado_secuencia",
                                                         "certificado_meta"))


def certified_by_funding_source(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Certified amount per year and funding source."""
    return reports.certified_by_funding_source(*_raw(spark, extracts_dir, "certificado_fase",
                                                     "certificado_secuencia", "fuente"))


def payment_lag_by_unit(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Accrual-to-payment lag per unit and year."""
    return reports.payment_lag_by_unit(read_extract(spark, extracts_dir, "expediente_fase"))


def user_activity_by_month(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Movements created and modified per operator and month."""
    return reports.user_activity_by_month(read_extract(spark, extracts_dir,
                                                       "expediente_secuencia"))


def late_modifications_report(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Current movements modified outside their fiscal year."""
    return reports.late_modifications_report(read_extract(spark, extracts_dir,
                                                          "expediente_secuencia"))


# -- data-quality checks ------------------------------------------------------
def _extracts(spark: SparkSession, extracts_dir: str) -> dict[str, DataFrame]:
    return {name: read_extract(spark, extracts_dir, name) for name in EXTRACTS}


def staging_key_duplicates(spark: SparkSession, extracts_dir: str,
                           store_root: str | None = None) -> DataFrame:
    """Repeated natural keys of the eight extracts, written next to the staging tables."""
    report = integrity.staging_key_duplicates(_extracts(spark, extracts_dir))
    return _publish(spark, "staging_key_duplicates", report, store_root)


def orphan_references(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Child rows without a parent, per relation between the extracts."""
    return integrity.orphan_references(spark, _extracts(spark, extracts_dir))


def unknown_classifier_codes(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Classifier codes on lines that the catalog does not know."""
    return integrity.unknown_classifier_codes(*_raw(spark, extracts_dir, "certificado_meta",
                                                    "expediente_meta", "clasificador"))


def currency_consistency_check(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Movements whose national amount disagrees with the exchange rate."""
    return integrity.currency_consistency_check(read_extract(spark, extracts_dir,
                                                             "expediente_secuencia"))


def schema_drift_report(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Fields of each extract compared with what its ingest spec reads."""
    schemas = {name: read_extract(spark, extracts_dir, name).schema for name in EXTRACTS}
    return integrity.schema_drift_report(spark, schemas)


def quarantine_bad_rows(spark: SparkSession, extracts_dir: str,
                        store_root: str | None = None) -> DataFrame:
    """Stage valid spending movements and return the quarantined rows with a reason."""
    store = open_store(spark, store_root, "quarantine")
    valid, quarantine = integrity.split_valid(read_extract(spark, extracts_dir,
                                                           "expediente_secuencia"))
    spec = SPEC_BY_KEY["expediente_secuencia"]
    store.replace(spec.target, stage(valid, spec, ALL_YEARS), partition_by=["ano_eje"])
    store.replace("expediente_secuencia_quarantine", quarantine)
    return store.read("expediente_secuencia_quarantine")


# -- end-to-end runs ----------------------------------------------------------
def ingest_all_extracts(spark: SparkSession, extracts_dir: str, window: YearWindow | None = None,
                        store_root: str | None = None, run_id: str | None = None) -> DataFrame:
    """Load the eight extracts in order under one window; one report row per extract."""
    store = open_store(spark, store_root, "staging")
    reports = pipeline.run_ingest(spark, extracts_dir, store, window or year_window(), run_id)
    return reports_frame(spark, reports)


def build_marts(spark: SparkSession, extracts_dir: str, window: YearWindow | None = None,
                store_root: str | None = None, root_name: str = marts.DEFAULT_ROOT_NAME,
                run_id: str | None = None) -> DataFrame:
    """Stage the extracts, then replace every mart from that staging; rows per mart."""
    store = open_store(spark, store_root, "warehouse")
    pipeline.run_ingest(spark, extracts_dir, store, window or year_window(), run_id)
    reports = pipeline.build_marts(spark, store, extracts_dir, store, root_name, run_id)
    return pipeline.mart_reports_frame(spark, reports)


def nightly_run(spark: SparkSession, extracts_dir: str, window: YearWindow | None = None,
                store_root: str | None = None, root_name: str = marts.DEFAULT_ROOT_NAME,
                run_id: str | None = None) -> DataFrame:
    """Raw extracts to marts in one session; one report row per table written."""
    store = open_store(spark, store_root, "warehouse")
    rows = pipeline.nightly(spark, extracts_dir, store, window or year_window(), root_name, run_id)
    return spark.createDataFrame(rows, pipeline.NIGHTLY_SCHEMA)


# The money column of each table that a daily run writes; the other staging tables hold monto_nacional or none.
MONEY_COLUMNS = {"hechos_institucional_consolidados": "monto", "dm_certificado": "monto_clasificador", "hechos_pim": "monto_pim"}


def nightly_totals(spark: SparkSession, extracts_dir: str, window: YearWindow | None = None,
                   store_root: str | None = None, run_id: str | None = None) -> DataFrame:
    """The daily run, reported as rows and money per table written; tables without money have null."""
    store = open_store(spark, store_root, "warehouse")
    written = pipeline.nightly(spark, extracts_dir, store, window or year_window(), run_id=run_id)
    totals = []
    for stage_name, table, rows in written:
        content = store.read(table)
        money = MONEY_COLUMNS.get(table, "monto_nacional")
        total = F.sum(money) if money in content.columns else F.lit(None)
        totals.append(content.agg(F.lit(stage_name).alias("stage"), F.lit(table).alias("table"),
                                  F.lit(rows).cast("long").alias("rows"), total.cast("decimal(38,2)").alias("monto")))
    return reduce(DataFrame.unionByName, totals)


def year_partitioned_write(spark: SparkSession, extracts_dir: str,
                           store_root: str | None = None) -> DataFrame:
    """Stage spending movements as one folder per fiscal year; rows and amount per year."""
    store = open_store(spark, store_root, "staging")
    spec = SPEC_BY_KEY["expediente_secuencia"]
    store.replace(spec.target, staged(spark, extracts_dir, spec.key), partition_by=["ano_eje"])
    return loads.year_summary(store.read(spec.target))


# -- incremental loads --------------------------------------------------------
def reload_years(spark: SparkSession, extracts_dir: str, store: TableStore, key: str,
                 window: YearWindow):
    """Reload only the window's years of one staging table; other years stay as they were."""
    spec = SPEC_BY_KEY[key]
    return store.replace_years(spec.target, staged(spark, extracts_dir, key, window),
                               window.years)


def load_current_movements(store: TableStore, name: str, raw: DataFrame):
    """Replace a keyed table, laid out by fiscal year, with the current version of every raw movement."""
    return store.replace(name, latest_in_key_order(normalize_nulls(raw)), partition_by=["ANO_EJE"], gathered=True)


def merge_movement_batch(store: TableStore, name: str, batch: DataFrame):
    """Merge a batch of raw movement rows into a keyed table of current movements.

    Newer versions replace, new keys insert, stale rows change nothing. Only the
    fiscal years present in the batch are read and rewritten (a table laid out
    by year keeps its other years' folders), and the result is published at
    once, so replaying a batch or restarting mid-merge leaves the same table. Batches
    may be merged at the same time: one that finds a year changed merges again.
    """
    rows = normalize_nulls(batch)
    years = [r[0] for r in rows.select("ANO_EJE").distinct().collect()]   # a handful of years
    return store.rewrite(name, lambda touched: merge_latest(touched, rows), years, "ANO_EJE", gathered=True)


# -- hierarchies --------------------------------------------------------------
def area_hierarchy_paths(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Root, depth and path of every area of the organisation."""
    return hierarchies.area_hierarchy_paths(spark, read_extract(spark, extracts_dir, "area"))


def certificate_phase_lineage(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Originating phase of every certificate phase."""
    return hierarchies.certificate_phase_lineage(
        spark, read_extract(spark, extracts_dir, "certificado_fase"))


def expediente_phase_chain(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Phase chain of every spending phase."""
    return hierarchies.expediente_phase_chain(
        spark, read_extract(spark, extracts_dir, "expediente_fase"))


def accrual_rollup_by_area_tree(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Accrued spending per area including its descendant areas."""
    return hierarchies.accrual_rollup_by_area_tree(
        spark, *_raw(spark, extracts_dir, "area", "expediente", "expediente_secuencia"))


# -- filters of the loaders ---------------------------------------------------
# The allow-list spec of certificate headers used as the example filter.
HEADER_ALLOW_LIST = {"TIPO_CERTI": ["2", 2], "ESTADO_REG": ["A"], "ANO_EJE": ["2023", "2024"]}
# Fields a certificate phase must hold (the not-null form of a spec).
PHASE_REQUIRED = {"FUENTE_FIN": None, "SEC_AREA": None}


def filter_allow_lists(spark: SparkSession, extracts_dir: str,
                       spec: dict | None = None) -> DataFrame:
    """Certificate headers kept by an allow-list spec on raw values."""
    return filters.allow_list_filter(read_extract(spark, extracts_dir, "certificado"),
                                     HEADER_ALLOW_LIST if spec is None else spec)


def filter_required(spark: SparkSession, extracts_dir: str, spec: dict | None = None) -> DataFrame:
    """Certificate phases whose listed fields are present in the raw data."""
    return filters.allow_list_filter(read_extract(spark, extracts_dir, "certificado_fase"),
                                     PHASE_REQUIRED if spec is None else spec)


def urgent_large_phase(row: dict) -> bool:
    """Example row predicate as plain Python: above 1000.00 and URGENTE in the description."""
    return row["MONTO_NACI"] > 1000 and "URGENTE" in row["GLOSA"]


def urgent_large_phase_column():
    """The same predicate as a Column, evaluated inside the JVM with the scan."""
    return (F.col("MONTO_NACI") > 1000) & F.col("GLOSA").contains("URGENTE")


def filter_custom(spark: SparkSession, extracts_dir: str, predicate=None) -> DataFrame:
    """Certificate phases kept by any row predicate (a Column or a Python function).

    A Column stays in generated code; a Python function runs in Arrow batches.
    """
    return filters.custom_filter(read_extract(spark, extracts_dir, "certificado_fase"),
                                 urgent_large_phase_column() if predicate is None else predicate)


def filter_remap_result(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Active sources with the abbreviation column filled from the source code."""
    return filters.filter_and_remap(read_extract(spark, extracts_dir, "fuente"),
                                    F.col("esta_fuente") == "1", {"abrev_fuente": "siaf_codigo"})


def join_trimmed_key(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Certificate phases matched to active sources on the space-trimmed source code."""
    phases, fuente = _raw(spark, extracts_dir, "certificado_fase", "fuente")
    sources = broadcast_if_small(marts.active_sources(fuente).select("siaf_codigo", "desc_fuente"))
    return (phases.join(sources, F.trim(F.col("FUENTE_FIN")) == F.col("siaf_codigo"))
            .select("CERTIFICAD", "SECUENCIA", "FUENTE_FIN", "siaf_codigo", "desc_fuente"))


# -- audits -------------------------------------------------------------------
def amount_outliers(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Movements with extreme amounts for their unit, year and document type."""
    return audits.amount_outliers(read_extract(spark, extracts_dir, "expediente_secuencia"))


def duplicate_payment_candidates(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Same-supplier, same-amount payments within a week in different files."""
    return audits.duplicate_payment_candidates(*_raw(spark, extracts_dir, "expediente_secuencia",
                                                     "expediente_fase"))


def audit_sample_movements(spark: SparkSession, extracts_dir: str, p: float = 0.01,
                           seed: int = 7) -> DataFrame:
    """Reproducible stratified random sample of current movements."""
    return audits.audit_sample_movements(read_extract(spark, extracts_dir, "expediente_secuencia"),
                                         p, seed)


def approx_distinct_suppliers(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Distinct suppliers per year and unit (exact, which is within any error bound)."""
    return reports.approx_distinct_suppliers(read_extract(spark, extracts_dir, "expediente_fase"))


def approx_amount_quantiles(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Approximate median and high percentiles of certificate line amounts per generica."""
    return reports.approx_amount_quantiles(*_raw(spark, extracts_dir, "certificado_meta",
                                                 "clasificador"))


def glosa_near_duplicates(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Near-copy descriptions of certificate phases of different certificates."""
    return audits.glosa_near_duplicates(read_extract(spark, extracts_dir, "certificado_fase"))


# -- models -------------------------------------------------------------------
def predict_generica_from_glosa(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Predicted generica of held-out certificate phases from their descriptions."""
    return learning.predict_generica_from_glosa(*_raw(spark, extracts_dir, "certificado_fase",
                                                      "certificado_meta", "clasificador"))


def accrual_forecast_by_unit(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Forecast of each unit's remaining monthly accrued spending in its latest year."""
    return learning.accrual_forecast_by_unit(read_extract(spark, extracts_dir,
                                                         "expediente_secuencia"))


def supplier_segmentation(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Supplier segments by volume, frequency, units served and expense mix."""
    return learning.supplier_segmentation(*_raw(spark, extracts_dir, "expediente_secuencia",
                                                "expediente_fase", "expediente_meta",
                                                "clasificador"))


def execution_by_area(spark: SparkSession, extracts_dir: str,
                      window: YearWindow = ALL_YEARS) -> DataFrame:
    """Budget execution per fiscal year and requesting area: certified, accrued, rate."""
    fact = marts.hechos_institucional_consolidados(
        staged(spark, extracts_dir, "certificado_secuencia", window),
        certificate_area(spark, extracts_dir, window))
    lines = marts.dm_expediente(
        staged(spark, extracts_dir, "expediente_secuencia", window),
        staged(spark, extracts_dir, "expediente", window),
        staged(spark, extracts_dir, "expediente_fase", window),
        staged(spark, extracts_dir, "expediente_meta", window),
        catalog(spark, extracts_dir, "clasificador"))
    return marts.execution_by_area(fact, lines)


def uncertified_accrual_by_unit(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Accrued spending without a budget certificate per year and unit."""
    return reports.uncertified_accrual_by_unit(*_raw(spark, extracts_dir, "expediente_secuencia",
                                                     "expediente_fase"))


def budget_execution_by_source(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Opening, modified, certified and accrued budget per fiscal year and funding source."""
    return reports.budget_execution_by_source(*_raw(
        spark, extracts_dir, "vw_pim", "fuente", "certificado_secuencia", "certificado_fase", "expediente_secuencia",
        "expediente_fase"))


def split_purchase_candidates(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Small commitments to one supplier that together pass the purchase limit within a month."""
    return reports.split_purchase_candidates(read_extract(spark, extracts_dir, "expediente_fase"))


def budget_execution_cube(spark: SparkSession, extracts_dir: str, window: YearWindow = ALL_YEARS,
                          store_root: str | None = None) -> DataFrame:
    """Rebuild the budget, certificate and spending marts, then total them by every choice of dimensions."""
    return marts.budget_execution_cube(
        hechos_pim(spark, extracts_dir, store_root), dm_certificado(spark, extracts_dir, window, store_root),
        dm_expediente(spark, extracts_dir, window, store_root), catalog(spark, extracts_dir, "clasificador"))


def mart_key_coverage(spark: SparkSession, extracts_dir: str, window: YearWindow = ALL_YEARS,
                      store_root: str | None = None) -> DataFrame:
    """Rebuild every mart, then report what joins with the dimension marts would lose or double."""
    return marts.mart_key_coverage({
        "dm_area": dm_area(spark, extracts_dir, store_root=store_root),
        "dm_fuente": dm_fuente(spark, extracts_dir, store_root),
        "dm_generica": dm_generica(spark, extracts_dir, store_root),
        "hechos_institucional_consolidados": hechos_institucional_consolidados(spark, extracts_dir, window, store_root),
        "dm_certificado": dm_certificado(spark, extracts_dir, window, store_root),
        "dm_expediente": dm_expediente(spark, extracts_dir, window, store_root),
        "hechos_pim": hechos_pim(spark, extracts_dir, store_root)})


def ingest_from_specs(spark: SparkSession, extracts_dir: str, spec_file: str, window: YearWindow | None = None,
                      store_root: str | None = None) -> DataFrame:
    """Load the tables that a spec file describes; one report row per table."""
    store = open_store(spark, store_root, "staging")
    specs, append = read_specs(spark, spec_file)
    return reports_frame(spark, pipeline.run_ingest(spark, extracts_dir, store, window or year_window(), specs=specs, append=append))


def unpaid_accruals(spark: SparkSession, extracts_dir: str, as_of: str = "2025-12-31") -> DataFrame:
    """Accrued spending not fully paid at a closing date."""
    return reports.unpaid_accruals(read_extract(spark, extracts_dir, "expediente_fase"), as_of)


def accrued_as_reported(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Accrued totals per unit and year as they stood at past month ends."""
    return reports.accrued_as_reported(read_extract(spark, extracts_dir, "expediente_secuencia"))


def funding_cases(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Certificates and spending files that fund one another, with certified and accrued money per case."""
    return reports.funding_cases(*_raw(spark, extracts_dir, "certificado_secuencia", "expediente_secuencia", "expediente_fase"))


def accrual_mart_reconciliation(spark: SparkSession, extracts_dir: str, window: YearWindow = YearWindow(2019, 2025)) -> DataFrame:
    """Why the accrued-spending mart's total differs from the accrued lines."""
    return marts.accrual_mart_reconciliation(
        *(staged(spark, extracts_dir, key, window) for key in ("expediente_secuencia", "expediente", "expediente_fase", "expediente_meta")),
        catalog(spark, extracts_dir, "clasificador"))


def extract_profile(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Types, nulls, distinct values, range and length of every raw field."""
    return integrity.extract_profile(spark, _extracts(spark, extracts_dir))
