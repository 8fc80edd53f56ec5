"""Spec-driven ingest of the raw extracts into staging tables.

One ingest is a single plan: scan the raw extract, filter on raw
field names and values (year window and allow lists), project and rename by the
spec, turn null tokens into null, cast to the staging types, and replace the
staging table in one step. A window of a few years needs no shuffle: every task writes its rows of each
year. For longer ones, a shuffle first brings the kept rows of a year together. The order matters: filters
see the raw values, so a ``''`` still counts as present for a not-null filter.
"""

from __future__ import annotations

import datetime as _dt
import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from erario.functions.nulls import cast_columns, normalize_nulls
from erario.operators.filters import allow_list_predicate
from erario.plans.specs import SPECS, YEARS_TOKEN, IngestSpec, staging_schema
from erario.sources.extracts import read_extract
from erario.sources.store import LoadResult, TableStore


# Windows of up to this many years are filtered by a list of their years.
LISTED_YEARS = 100
# Up to this many years, every task writes a file for each year it holds; a shuffle of wide rows costs more than these files.
FEW_YEARS = 10


@dataclass(frozen=True)
class YearWindow:
    """Inclusive window of fiscal years, matched against four-digit year text."""

    first: int
    last: int

    def __post_init__(self):
        if self.first > self.last:
            raise ValueError(f"year window starts after it ends: {self.first} > {self.last}")

    @classmethod
    def default(cls, today: _dt.date | None = None) -> "YearWindow":
        """Two years before today's year through today's year."""
        year = (today or _dt.date.today()).year
        return cls(year - 2, year)

    @property
    def years(self) -> list[str]:
        return [f"{y:04d}" for y in range(self.first, self.last + 1)]

    def predicate(self, column: Column) -> Column:
        """``column`` is four-digit text within the window. Null stays null, which a filter drops."""
        if self.last - self.first < LISTED_YEARS:
            return column.isin(self.years)      # a plain list is pushed down to the scan
        return (column.rlike(r"^[0-9]{4}\z") & (column >= F.lit(f"{self.first:04d}"))
                & (column <= F.lit(f"{self.last:04d}")))


# Every four-digit fiscal year: the window of a full-history reload.
ALL_YEARS = YearWindow(0, 9999)


def year_window(from_year: int | None = None, to_year: int | None = None,
                today: _dt.date | None = None) -> YearWindow:
    """The window FROM..TO; a missing bound takes the default window's bound."""
    default = YearWindow.default(today)
    return YearWindow(default.first if from_year is None else int(from_year),
                      default.last if to_year is None else int(to_year))


def window_predicate(spec: IngestSpec, schema: T.StructType, window: YearWindow) -> Column:
    """The spec's whole filter: year window on its year field and the allow lists."""
    names = {f.name for f in schema.fields}
    rest = {}
    predicate = F.lit(True)
    for name, values in (spec.filters or {}).items():
        if values == YEARS_TOKEN:
            predicate = predicate & (window.predicate(F.col(name)) if name in names
                                     else F.lit(False))
        else:
            rest[name] = values
    return predicate & allow_list_predicate(schema, rest)


def listed_texts(spec: IngestSpec, window: YearWindow) -> dict[str, list[str]]:
    """Per field that the spec filters by a list: the texts that pass. Long windows are left out."""
    listed = {}
    for name, values in (spec.filters or {}).items():
        if values == YEARS_TOKEN:
            if window.last - window.first < LISTED_YEARS:
                listed[name] = window.years
        elif values is not None:
            listed[name] = [v for v in values if isinstance(v, str)]
    return listed


def missing_columns(spec: IngestSpec, raw_schema: T.StructType) -> list[str]:
    """Staging columns whose raw field does not exist and so load as null."""
    present = {f.name for f in raw_schema.fields}
    return [c for c in spec.columns if spec.source_field(c) not in present]


def stage(raw: DataFrame, spec: IngestSpec, window: YearWindow) -> DataFrame:
    """The staging rows of one extract: filter raw, project, normalise, cast."""
    predicate = window_predicate(spec, raw.schema, window)
    present = {f.name for f in raw.schema.fields}
    target = staging_schema(spec, raw.schema)
    projected = raw.where(predicate).selectExpr(*[
        f"`{spec.source_field(f.name)}` AS `{f.name}`" if spec.source_field(f.name) in present
        else f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in target.fields])
    return cast_columns(normalize_nulls(projected), target)


@dataclass(frozen=True)
class IngestReport:
    table: str
    rows_loaded: int
    null_columns: int
    seconds: float


def ingest_extract(spark: SparkSession, extracts_dir: str, store: TableStore,
                   spec: IngestSpec, window: YearWindow,
                   partition_by_year: bool = True, strict: bool = False,
                   append: bool = False, run_id: str | None = None) -> IngestReport:
    """Load one extract into its staging table, replacing all of its rows or adding to them.

    The table's version keeps the report: rows, seconds, and the columns loaded as null. With ``strict``, an
    extract lacking a field its spec reads, or holding it with another type, fails before anything is written.
    A run named by ``run_id`` appends its rows once, also when it is started again.
    """
    start = time.time()
    needed = {spec.source_field(c) for c in spec.columns} | set(spec.filters or {})
    raw = read_extract(spark, extracts_dir, spec.source, needed, listed_texts(spec, window))
    if strict:
        from erario.plans.integrity import check_schema
        check_schema(spec, raw.schema)
    staged = stage(raw, spec, window)
    absent = missing_columns(spec, raw.schema)
    layout = ["ano_eje"] if partition_by_year and "ano_eje" in spec.columns else None
    meta = {"null_columns": absent}
    few_years = window.last - window.first < FEW_YEARS and (spec.filters or {}).get(spec.source_field("ano_eje")) == YEARS_TOKEN
    result: LoadResult = (store.append(spec.target, staged, layout, meta, run_id, gathered=few_years) if append
                          else store.replace(spec.target, staged, layout, meta, gathered=few_years))
    return IngestReport(spec.target, result.rows, len(absent), time.time() - start)


INGEST_REPORT_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("null_columns", T.IntegerType()),
    T.StructField("seconds", T.DoubleType()),
])


def ingest_all(spark: SparkSession, extracts_dir: str, store: TableStore,
               window: YearWindow, specs: tuple[IngestSpec, ...] = SPECS,
               skip_finished: set[str] | None = None,
               on_finished=None, append: bool = False, run_id: str | None = None) -> list[IngestReport]:
    """Run every spec in order under one year window.

    A failing extract raises (its staging table keeps its previous version);
    extracts already loaded in this run stay loaded. ``skip_finished`` and
    ``on_finished`` let a restarted run skip tables a stopped run completed.
    """
    reports = []
    for spec in specs:
        if skip_finished and spec.target in skip_finished:
            continue
        report = ingest_extract(spark, extracts_dir, store, spec, window, append=append, run_id=run_id)
        reports.append(report)
        if on_finished is not None:
            on_finished(report)
    return reports


def reports_frame(spark: SparkSession, reports: list[IngestReport]) -> DataFrame:
    rows = [(r.table, int(r.rows_loaded), int(r.null_columns), float(r.seconds)) for r in reports]
    return spark.createDataFrame(rows, INGEST_REPORT_SCHEMA)
