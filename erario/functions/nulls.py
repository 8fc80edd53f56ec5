"""Null tokens of the extracts and their normalisation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text values that mean "no value" in the extracts and in bulk-load files:
# the empty string, Python's "None" written as text, and the COPY null marker.
NULL_TOKENS = ("", "None", "\\N")

# The tokens as ``find_in_set`` reads them. One call per column keeps the code that Spark generates for a wide
# table small enough for the JVM to compile; a list of comparisons per column does not.
_TOKEN_SET = ",".join(NULL_TOKENS)


def null_if_token(col: Column | str) -> Column:
    """``col`` with the null tokens turned into null; other values unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.find_in_set(c, F.lit(_TOKEN_SET)) == 0, c)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def null_if_token_sql(name: str) -> str:
    """:func:`null_if_token` of the column ``name`` as a SQL expression."""
    tokens = _TOKEN_SET.replace("\\", "\\\\")
    return f"CASE WHEN find_in_set({_quoted(name)}, '{tokens}') = 0 THEN {_quoted(name)} END"


def normalize_nulls(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn null tokens into null in every string column (or those listed).

    Non-string columns pass through; names and order are kept. Matching is
    exact, so ``' '`` and ``'none'`` stay as they are. Wide tables are projected
    by SQL text, which takes one call to Spark where columns take several each.
    """
    wanted = set(columns) if columns is not None else None
    return df.selectExpr(*[
        f"{null_if_token_sql(f.name)} AS {_quoted(f.name)}"
        if isinstance(f.dataType, T.StringType) and (wanted is None or f.name in wanted) else _quoted(f.name)
        for f in df.schema.fields])


def cast_columns(df: DataFrame, target: T.StructType) -> DataFrame:
    """The columns of ``target`` by name and in its order, cast to its types."""
    return df.selectExpr(*[f"CAST({_quoted(f.name)} AS {f.dataType.simpleString()}) AS {_quoted(f.name)}" for f in target.fields])
