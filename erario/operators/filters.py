"""Row filters of the ingest and query loaders.

* ``allow_list_filter``: a declarative ``{field: [values]}`` spec, where each field
  must hold one of its values (an empty list keeps nothing, an empty spec keeps
  everything) and a ``None`` list means "must not be null".
* ``custom_filter``: any predicate, given either as a Column (stays in the JVM)
  or as a Python function of one row (evaluated in Arrow batches).
* ``filter_and_remap``: filter a query result and fill columns from others.

All of them are plain ``where``/``select`` steps, so Catalyst pushes them down
to the scan where it can.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from numbers import Integral, Real

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from erario.functions.nulls import normalize_nulls
from erario.session import ship_package

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
            T.DoubleType, T.DecimalType)


def _same_family(value, data_type: T.DataType) -> bool:
    """Whether a spec value may equal a column of ``data_type``.

    Text matches only text columns and numbers only numeric columns, so a text
    ``'2'`` never equals a number ``2`` and a value of the other family is
    ignored instead of raising a cast error.
    """
    if isinstance(value, bool):
        return isinstance(data_type, T.BooleanType)
    if isinstance(value, str):
        return isinstance(data_type, (T.StringType, T.CharType, T.VarcharType))
    if isinstance(value, (Integral, Real)):
        return isinstance(data_type, _NUMERIC)
    return False


def allow_list_predicate(schema: T.StructType, spec: Mapping[str, list | None] | None) -> Column:
    """AND over the spec's fields of ``field IN values`` (or ``IS NOT NULL``).

    A field the schema lacks rejects every row. Null never matches a list.
    """
    predicate = F.lit(True)
    if not spec:
        return predicate
    types = {f.name: f.dataType for f in schema.fields}
    for name, values in spec.items():
        if name not in types:
            return F.lit(False)
        column = F.col(name)
        if values is None:
            term = column.isNotNull()
        else:
            usable = [v for v in values if _same_family(v, types[name])]
            term = column.isin(*usable) if usable else F.lit(False)
        predicate = predicate & term
    return predicate


def allow_list_filter(df: DataFrame, spec: Mapping[str, list | None] | None) -> DataFrame:
    """Keep rows whose fields each hold one of the allowed values."""
    return df.where(allow_list_predicate(df.schema, spec))


def required_filter(df: DataFrame, fields: list[str]) -> DataFrame:
    """Keep rows whose listed fields are not null (the ``None`` form of a spec)."""
    return allow_list_filter(df, {name: None for name in fields})


def custom_filter(df: DataFrame, predicate: Column | Callable[[dict], bool]) -> DataFrame:
    """Keep rows where ``predicate`` is true; false or unknown drops the row.

    A Column predicate is evaluated by Spark itself. A Python callable receives
    each row as a dict and runs inside a vectorised pandas UDF over batches of
    rows; an exception or a non-true result drops the row.
    """
    if isinstance(predicate, Column):
        return df.where(F.coalesce(predicate, F.lit(False)))
    ship_package()
    names = df.columns

    @F.pandas_udf(T.BooleanType())
    def _keep(rows: pd.DataFrame) -> pd.Series:
        out = []
        for record in rows.to_dict("records"):
            clean = {k: (None if _is_missing(v) else v) for k, v in record.items()}
            try:
                out.append(bool(predicate(clean)) is True)
            except Exception:
                # A row with a null in it may be undecidable; any other error is the predicate's own.
                if all(v is not None for v in clean.values()):
                    raise
                out.append(False)
        return pd.Series(out, dtype=bool)

    flag = "__keep"
    return df.withColumn(flag, _keep(F.struct(*[F.col(n) for n in names]))) \
        .where(F.col(flag)).drop(flag)


def _is_missing(value) -> bool:
    try:
        return value is None or bool(pd.isna(value))
    except (TypeError, ValueError):
        return False


def filter_and_remap(df: DataFrame, predicate: Column | None = None,
                     field_map: Mapping[str, str] | None = None,
                     normalize: bool = True) -> DataFrame:
    """Filter a result, then fill target columns from source columns of the same result.

    Column names and order do not change. A source column the result lacks
    yields null. Afterwards null tokens in string columns become null.
    """
    out = df.where(F.coalesce(predicate, F.lit(False))) if predicate is not None else df
    mapping = dict(field_map or {})
    if mapping:
        types = {f.name: f.dataType for f in out.schema.fields}
        cols = []
        for name in out.columns:
            if name in mapping:
                src = mapping[name]
                value = F.col(src) if src in types else F.lit(None)
                cols.append(value.cast(types[name]).alias(name))
            else:
                cols.append(F.col(name))
        out = out.select(*cols)
    return normalize_nulls(out) if normalize else out
