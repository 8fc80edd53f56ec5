"""Data-quality checks of the raw extracts: keys, references, codes, currency, schema.

Each check is an aggregation; child tables are reduced to their join keys with
counts before they meet their parents, so no check carries whole rows through
a join.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from erario.functions.joins import broadcast_if_small, key_id, row_digest
from erario.functions.nulls import NULL_TOKENS, normalize_nulls, null_if_token
from erario.plans.specs import SPECS, IngestSpec, staging_type

MONEY = T.DecimalType(29, 2)

# Natural keys of the extracts.
NATURAL_KEYS = {
    "certificado": ("ANO_EJE", "SEC_EJEC", "CERTIFICAD"),
    "certificado_fase": ("ANO_EJE", "SEC_EJEC", "CERTIFICAD", "SECUENCIA"),
    "certificado_secuencia": ("ANO_EJE", "SEC_EJEC", "CERTIFICAD", "SECUENCIA", "CORRELATIV"),
    "certificado_meta": ("ANO_EJE", "SEC_EJEC", "CERTIFICAD", "SECUENCIA", "CORRELATIV"),
    "expediente": ("ANO_EJE", "SEC_EJEC", "EXPEDIENTE"),
    "expediente_fase": ("ANO_EJE", "SEC_EJEC", "EXPEDIENTE", "CICLO", "FASE", "SECUENCIA"),
    "expediente_secuencia": ("ANO_EJE", "SEC_EJEC", "EXPEDIENTE", "CICLO", "FASE", "SECUENCIA",
                             "CORRELATIV"),
    "expediente_meta": ("ANO_EJE", "SEC_EJEC", "EXPEDIENTE", "CICLO", "FASE", "SECUENCIA",
                        "CORRELATIV"),
}

# Child-to-parent relations between the extracts: (name, child, parent, key, child filter).
RELATIONS = (
    ("sec_cert", "certificado_secuencia", "certificado_fase",
     ("ANO_EJE", "SEC_EJEC", "CERTIFICAD", "SECUENCIA"), None),
    ("meta_cert", "certificado_meta", "certificado_fase",
     ("ANO_EJE", "SEC_EJEC", "CERTIFICAD", "SECUENCIA"), None),
    ("fase_cert", "certificado_fase", "certificado", ("ANO_EJE", "SEC_EJEC", "CERTIFICAD"), None),
    ("sec_exp", "expediente_secuencia", "expediente_fase",
     ("ANO_EJE", "SEC_EJEC", "EXPEDIENTE", "CICLO", "FASE", "SECUENCIA"), None),
    ("meta_exp", "expediente_meta", "expediente_fase",
     ("ANO_EJE", "SEC_EJEC", "EXPEDIENTE", "CICLO", "FASE", "SECUENCIA"), None),
    ("fase_exp", "expediente_fase", "expediente", ("ANO_EJE", "SEC_EJEC", "EXPEDIENTE"), None),
    ("fase_exp_cert", "expediente_fase", "certificado", ("ANO_EJE", "SEC_EJEC", "CERTIFICAD"),
     "CERTIFICAD"),
)


def key_duplicates(name: str, df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Key values held by two or more rows, with copies and distinct row versions.

    Rows are first grouped by key and row digest (one row per distinct version
    with its count), then by key; both steps aggregate map-side and shuffle
    only the key and the digest.
    """
    versions = (df.select(*key, row_digest(df).alias("_row"))
                .groupBy(*key, "_row").agg(F.count(F.lit(1)).alias("_n")))
    per_key = (versions.groupBy(*key)
               .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions"))
               .where(F.col("copies") >= 2))
    return per_key.select(F.lit(name).alias("table"), key_id(*key).alias("key_value"),
                          F.col("copies").cast("long").alias("copies"),
                          F.col("versions").cast("long").alias("versions"))


def staging_key_duplicates(tables: dict[str, DataFrame]) -> DataFrame:
    """Every repeated natural-key value across the eight extracts."""
    parts = [key_duplicates(name, tables[name], NATURAL_KEYS[name]) for name in NATURAL_KEYS]
    return reduce(DataFrame.unionAll, parts)


def orphan_references(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows per relation and those whose parent row is missing."""
    parts = []
    for relation, child, parent, key, required in RELATIONS:
        rows = tables[child]
        if required:
            rows = rows.where(F.col(required).isNotNull())
        per_key = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
        # A null key field never matches, so such keys cannot find a parent.
        parents = (tables[parent].select(*key).distinct()
                   .withColumn("_parent", F.lit(True)))
        joined = per_key.join(parents, list(key), "left")
        parts.append(joined.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("child_rows"),
            F.coalesce(F.sum(F.when(F.col("_parent").isNull(), F.col("n"))), F.lit(0))
            .cast("long").alias("orphan_rows"))
            .select(F.lit(relation).alias("relation"), "child_rows", "orphan_rows"))
    return reduce(DataFrame.unionAll, parts)


def unknown_classifier_codes(certificado_meta: DataFrame, expediente_meta: DataFrame,
                             clasificador: DataFrame) -> DataFrame:
    """Classifier codes on certificate and spending lines the catalog does not know."""
    known = broadcast_if_small(clasificador.where(F.col("codigo_siaf").isNotNull())
                               .select(F.col("codigo_siaf").alias("id_clasificador")).distinct())

    def side(name: str, lines: DataFrame) -> DataFrame:
        per_code = (lines.groupBy(null_if_token("ID_CLASIFI").alias("id_clasificador"))
                    .agg(F.count(F.lit(1)).alias("lines"), F.sum("MONTO_NACI").alias("monto")))
        return (per_code.join(known, "id_clasificador", "left_anti")
                .select(F.lit(name).alias("table"), "id_clasificador",
                        F.col("lines").cast("long").alias("lines"),
                        F.col("monto").cast(MONEY).alias("monto")))

    return side("certificado_meta", certificado_meta).unionAll(
        side("expediente_meta", expediente_meta))


def currency_consistency_check(movements: DataFrame) -> DataFrame:
    """Movements whose national amount disagrees with amount times exchange rate."""
    rows = movements.where(F.col("MONTO").isNotNull() & F.col("MONTO_NACI").isNotNull()
                           & F.col("TIPO_CAMBI").isNotNull())
    # These types keep all eight decimals of the product, so it is rounded only once.
    product = F.col("MONTO").cast(T.DecimalType(19, 2)) * F.col("TIPO_CAMBI").cast(T.DecimalType(18, 6))
    converted = F.round(product, 2)
    expected = F.when(F.col("MONEDA") == "1", F.col("MONTO").cast(T.DecimalType(38, 2))) \
        .otherwise(converted.cast(T.DecimalType(38, 2)))
    out = rows.withColumn("expected", expected)
    return (out.where(F.abs(F.col("MONTO_NACI") - F.col("expected")) > F.lit(0.01).cast("decimal(3,2)"))
            .select("ANO_EJE", "SEC_EJEC", "EXPEDIENTE", "CICLO", "FASE", "SECUENCIA",
                    "CORRELATIV", "MONEDA", "MONTO", "TIPO_CAMBI", "MONTO_NACI", "expected"))


def _type_name(data_type: T.DataType) -> str:
    return data_type.simpleString()


def _family(data_type: T.DataType) -> str:
    if isinstance(data_type, T.DecimalType):
        return "decimal"
    if isinstance(data_type, T.DateType):
        return "date"
    if isinstance(data_type, (T.StringType, T.VarcharType, T.CharType)):
        return "text"
    return data_type.simpleString()


def expected_fields(spec: IngestSpec) -> dict[str, str]:
    """Raw fields an ingest spec reads, with their type family.

    Spec columns longer than a dBASE field name and without a mapping are not
    expected: they load as null by design.
    """
    out = {}
    for column in spec.columns:
        field = spec.source_field(column)
        if column not in spec.field_map and len(field) > 10:
            continue
        out[field] = _family(staging_type(column))
    return out


DRIFT_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("found_type", T.StringType()),
])


def drift_rows(spec: IngestSpec, raw_schema: T.StructType) -> list[tuple]:
    expected = expected_fields(spec)
    found = {f.name: f.dataType for f in raw_schema.fields}
    rows = []
    for name in list(expected) + [n for n in found if n not in expected]:
        if name not in found:
            rows.append((spec.target, name, "missing", None))
        elif name not in expected:
            rows.append((spec.target, name, "extra", _type_name(found[name])))
        elif _family(found[name]) != expected[name]:
            rows.append((spec.target, name, "type", _type_name(found[name])))
        else:
            rows.append((spec.target, name, "ok", _type_name(found[name])))
    return rows


def schema_drift_report(spark: SparkSession, raw_schemas: dict[str, T.StructType],
                        specs: tuple[IngestSpec, ...] = SPECS) -> DataFrame:
    """Missing, unexpected and mistyped fields of each extract against its spec.

    Only the file schemas are read (no data), so the report is cheap at any size.
    """
    rows = []
    for spec in specs:
        rows.extend(drift_rows(spec, raw_schemas[spec.source]))
    return spark.createDataFrame(rows, DRIFT_SCHEMA)


class SchemaDriftError(ValueError):
    """An extract lacks a field its spec reads, or holds it with another type."""


def check_schema(spec: IngestSpec, raw_schema: T.StructType) -> None:
    """Raise :class:`SchemaDriftError` on a missing or mistyped field."""
    bad = [r for r in drift_rows(spec, raw_schema) if r[2] in ("missing", "type")]
    if bad:
        raise SchemaDriftError(f"{spec.source}: " + ", ".join(f"{r[1]} {r[2]}" for r in bad))


# -- quarantine ---------------------------------------------------------------
MOVEMENT_KEY = ("ANO_EJE", "SEC_EJEC", "EXPEDIENTE", "CICLO", "FASE", "SECUENCIA", "CORRELATIV")


def quarantine_reason(df: DataFrame) -> DataFrame:
    """``df`` (null tokens already null) with the first failed rule, or null."""
    key_missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in MOVEMENT_KEY])
    bad_year = ~F.coalesce(F.col("ANO_EJE").rlike(r"^[0-9]{4}\z"), F.lit(False))
    return df.withColumn("_reason", F.when(key_missing, "key").when(bad_year, "year")
                         .when(F.col("MONTO_NACI").isNull(), "amount"))


def split_valid(raw_movements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid raw rows, quarantine rows) of the spending movements.

    The checks run on values with null tokens turned into null; each raw row
    lands in exactly one of the two outputs.
    """
    flagged = quarantine_reason(normalize_nulls(raw_movements))
    valid = flagged.where(F.col("_reason").isNull()).drop("_reason")
    quarantine = flagged.where(F.col("_reason").isNotNull()).select(
        *MOVEMENT_KEY, F.col("NUM_RECORD").alias("num_record"), F.col("_reason").alias("reason"))
    return valid, quarantine


PROFILE_SCHEMA = "table string, field string, type string"


def extract_profile(spark: SparkSession, extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Counts, exact distinct values, range and length of every field of the extracts; empty extracts list theirs too.

    Each field's values are counted before anything else, so a value costs one row however often it occurs, and
    the range and length come from the same pass. Text orders by code point, numbers by value.
    """
    fields = [(table, f.name, f.dataType.simpleString()) for table, rows in extracts.items() for f in rows.schema.fields]
    counted = []
    for table, rows in extracts.items():
        values = F.array(*[F.struct(
            F.lit(f.name).alias("field"), F.col(f.name).cast("string").alias("value"),
            (F.col(f.name) if isinstance(f.dataType, T.NumericType) else F.lit(None)).cast("decimal(38,18)").alias("number"))
            for f in rows.schema.fields])
        counted.append(rows.select(F.inline(values)).groupBy(F.lit(table).alias("table"), "field", "value", "number").agg(
            F.count(F.lit(1)).alias("n")))
    present = F.when(F.col("value").isNotNull(), F.struct("number", "value"))
    found = reduce(DataFrame.unionByName, counted).groupBy("table", "field").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
        F.sum(F.when(F.col("value").isin(*NULL_TOKENS), F.col("n"))).alias("tokens"), F.count("value").alias("distinct_values"),
        F.min(present)["value"].alias("min_value"), F.max(present)["value"].alias("max_value"), F.max(F.length("value")).alias("max_length"))
    text = F.col("type") == "string"
    return (spark.createDataFrame(fields, PROFILE_SCHEMA).join(found, ["table", "field"], "left")
            .fillna(0, ["rows", "nulls", "tokens", "distinct_values"])
            .withColumn("max_length", F.when(text, F.col("max_length"))))
