"""Readers of raw extracts and catalog tables.

An extracts folder holds one table per extract or catalog. Parquet files or
folders named ``<name>.parquet`` (or just ``<name>``) are read directly;
``<name>.dbf`` files go through the dBASE source of this package.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

EXTRACTS = ("certificado", "certificado_fase", "certificado_secuencia", "certificado_meta",
            "expediente", "expediente_fase", "expediente_secuencia", "expediente_meta")
CATALOGS = ("area", "fuente", "clasificador", "vw_certificacion")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_extract(spark: SparkSession, folder: str, name: str, fields: set[str] | None = None,
                 keep: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Read table ``name`` from ``folder`` (Parquet, or a dBASE file).

    Of a dBASE file, only those of ``fields`` that it has are read, and records whose fields hold other texts
    than ``keep`` lists may be left out. Parquet scans are pruned by Spark.
    """
    base = folder.rstrip("/")
    parquet = f"{base}/{name}.parquet"
    if _exists(spark, parquet):
        return spark.read.parquet(parquet)
    dbf = f"{base}/{name}.dbf"
    if _exists(spark, dbf):
        from erario.sources.dbf import read_dbf, read_header
        present = [f.name for f in read_header(dbf).fields]
        return read_dbf(spark, dbf, fields=[f for f in present if fields is None or f in fields],
                        keep={f: values for f, values in (keep or {}).items() if f in present})
    plain = f"{base}/{name}"
    if _exists(spark, plain):
        return spark.read.parquet(plain)
    raise FileNotFoundError(f"no extract {name!r} in {folder}")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Alias of :func:`read_extract` for catalog tables."""
    return read_extract(spark, folder, name)
