"""Loading rows into targets: by column name, from a query, as bulk CSV, over JDBC.

* ``load_by_name``: align a DataFrame to a fixed target schema by column name,
  casting to the target types under ANSI rules (a bad value fails the load) and
  filling absent columns with their defaults.
* ``query_to_table``: run Spark SQL, filter and remap its rows, replace a table or append to it.
* ``write_bulk_csv`` / ``read_bulk_csv``: the bulk-load CSV dialect, without loss.
* ``jdbc_load``: truncate-and-insert into an existing database table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
import pyarrow.csv as pa_csv
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from erario.operators.filters import custom_filter, filter_and_remap
from erario.session import ship_package
from erario.sources.store import LoadResult, TableStore

MONEY = T.DecimalType(29, 2)


def load_by_name(df: DataFrame, target: T.StructType,
                 defaults: Mapping[str, object] | None = None) -> DataFrame:
    """``df``'s columns matched to ``target`` by name, cast, in target order.

    A target column absent from ``df`` takes its default (null unless given).
    Casts follow ANSI rules, so a value that cannot be cast fails the job that
    writes the result, and a table replaced with it keeps its old content.
    """
    present = set(df.columns)
    defaults = dict(defaults or {})
    cols = []
    for field in target.fields:
        if field.name in present:
            value = F.col(field.name)
        else:
            value = F.lit(defaults.get(field.name))
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def query_to_table(spark: SparkSession, store: TableStore, target: str, query: str,
                   predicate: Column | Callable[[dict], bool] | None = None,
                   field_map: Mapping[str, str] | None = None, append: bool = False) -> LoadResult:
    """Run ``query`` and replace ``target`` with its rows, or append them.

    The query may read the target's current rows under the target's name, unless the session
    has a table or view of that name. ``predicate`` sees the query's own values; then
    ``field_map`` fills columns from others; then null tokens in text become null. The new
    rows are published only after all of them are written, so a failure keeps the old ones.
    """
    own_view = store.exists(target) and not spark.catalog.tableExists(target)
    if own_view:
        store.read(target).createOrReplaceTempView(target)
    try:
        rows = spark.sql(query)
        if predicate is not None:
            rows = custom_filter(rows, predicate)
        rows = filter_and_remap(rows, field_map=field_map)
        return store.append(target, rows) if append else store.replace(target, rows)
    finally:
        if own_view:
            spark.catalog.dropTempView(target)


NULL_MARK = "\\N"
FILE_ROWS = 50_000


def write_bulk_csv(df: DataFrame, path: str, file_rows: int = FILE_ROWS) -> None:
    """Write ``df`` as a folder of bulk-load CSV files of up to ``file_rows`` rows, each with a header line.

    UTF-8, line feeds, commas; null is a bare ``\\N`` and empty text an empty field. Fields that hold a comma, a
    quote, a line break or the text ``\\N`` itself are quoted, with inner quotes doubled.
    """
    def field(text: Column) -> Column:
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        return (F.when(text.isNull(), NULL_MARK)
                .when(text.rlike('[,"\\r\\n]') | (text == NULL_MARK), quoted).otherwise(text))

    line = F.concat_ws(",", *[field(F.col(f"`{c}`").cast("string")) for c in df.columns])
    header = F.concat_ws(",", *[field(F.lit(c)) for c in df.columns])
    # The lower 33 bits of this id count the rows of a partition, which is written to one file after another.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) % file_rows == 0
    written = Observation()
    (df.select(F.when(first, F.concat(header, F.lit("\n"), line)).otherwise(line).alias("value"))
     .observe(written, F.count(F.lit(1)).alias("rows"))
     .write.mode("errorifexists").option("lineSep", "\n").option("maxRecordsPerFile", file_rows).text(path))
    if not written.get.get("rows"):
        df.sparkSession.range(1, numPartitions=1).select(header).write.mode("append").text(path)


def read_bulk_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read bulk-load CSV files back with the table's own schema; a task holds one file of limited rows at a time.

    Spark's own CSV reader takes a quoted ``\\N`` for null too, so the files are parsed with Arrow.
    """
    names = schema.fieldNames()
    text_schema = T.StructType([T.StructField(n, T.StringType()) for n in names])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                data = content.as_buffer()
                if data.size:
                    yield from pa_csv.read_csv(
                        pa.BufferReader(data),
                        read_options=pa_csv.ReadOptions(use_threads=False, block_size=data.size),
                        parse_options=pa_csv.ParseOptions(newlines_in_values=True, ignore_empty_lines=False),
                        convert_options=pa_csv.ConvertOptions(
                            column_types={n: pa.string() for n in names}, include_columns=names, null_values=[NULL_MARK],
                            strings_can_be_null=True, quoted_strings_can_be_null=False)).to_batches(10_000)

    ship_package()
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return (files.select("content").mapInArrow(parse, text_schema)
            .select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields]))


def jdbc_load(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
              batch_size: int = 10000) -> None:
    """Replace the rows of an existing database table, keeping its definition.

    ``truncate`` keeps the table's columns, types and constraints. Spark commits
    per partition, so a failure mid-load can leave part of the rows; load a
    staging table first where all-or-nothing matters.
    """
    (df.write.mode("overwrite").option("truncate", "true").option("batchsize", str(batch_size))
     .jdbc(url, table, properties=dict(properties or {})))


def year_summary(df: DataFrame, year: str = "ano_eje", amount: str = "monto_nacional") -> DataFrame:
    """Rows and amount per fiscal year of a staged table."""
    return df.groupBy(F.col(year).alias("ano_eje")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"), F.sum(amount).cast(MONEY).alias("monto"))


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None,
                    num_partitions: int = 1, properties: Mapping[str, str] | None = None
                    ) -> DataFrame:
    """Read a database table or view, split into ranges of a numeric column.

    With ``partition_column`` and bounds, Spark issues ``num_partitions``
    range queries in parallel; filters and column choices are pushed into them.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in dict(properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()
