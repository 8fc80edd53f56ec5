"""The star schema over budget execution: dimensions and facts.

Every mart is a function from staged DataFrames (lower-case staging columns)
and catalog DataFrames to one DataFrame. None reads another mart; the
certificate-to-area attribution is one shared function.

Join rules that change totals are kept on purpose: a certificate attributed to
several areas repeats its full amount for each, documents of different units
can match because ``sec_ejec`` is not a join key, and lines without a goal drop
out when goal tables are joined.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from erario.functions.joins import broadcast_if_small

# Area codes and ids the organisation dimension is built around.
DEFAULT_AREA = "0000"            # code of the root; unattributed money lands here
EXCLUDED_AREA_CODES = ("0000", "0001")
FACULTIES_ID = 10468             # parent of the faculties
CENTRAL_ID = 11327               # central administration, parent of all other areas
CENTRAL_OFFICES_PARENT = 10030   # parent of central offices with 5-character names
CENTRAL_OFFICE_IDS = (10383, 10390, 10395, 10385)
ROOT_ID = 10000
DEFAULT_ROOT_NAME = "INSTITUCION"
# Document codes of certificate movements that count as certified: '086' certifies, '000' adjusts.
CERTIFIED_DOC_CODES = ("086", "000")
# A source code that marks spending outside the budget sources.
EXCLUDED_SOURCE = "88"
MAX_SOURCE_ID = 6                # sources with a lower id are the active budget sources

DM_AREA_SCHEMA = T.StructType([
    T.StructField("id_area", T.LongType()),
    T.StructField("area_name", T.StringType()),
    T.StructField("cod_siaf_area", T.StringType()),
    T.StructField("area_display_name", T.StringType()),
    T.StructField("nivel", T.IntegerType()),
    T.StructField("idsuperior", T.LongType()),
])


def certificate_area(vw_certificacion: DataFrame, certificado: DataFrame,
                     area: DataFrame) -> DataFrame:
    """Approved certificates and the areas of their requesting memos.

    Distinct ``(siaf_certificado, ano_eje, cod_siaf_area)``; a null area code is
    kept. Each side is reduced to distinct keys before it is joined.
    """
    approved = (vw_certificacion
                .where((F.col("esta_cert") == "A") & (F.col("tipo_cert") == "DP"))
                .select("siaf_certificado", F.col("id_anio").cast("string").alias("ano_eje"),
                        "id_area")
                .distinct())
    headers = certificado.select(F.col("certificado").alias("siaf_certificado"),
                                 "ano_eje").distinct()
    areas = broadcast_if_small(area.select("id_area", "cod_siaf_area"))
    return (approved.join(headers, ["siaf_certificado", "ano_eje"])
            .join(areas, "id_area")
            .select("siaf_certificado", "ano_eje", "cod_siaf_area")
            .distinct())


def dm_area(spark: SparkSession, area: DataFrame, root_name: str = DEFAULT_ROOT_NAME) -> DataFrame:
    """Three-level organisation dimension: root, two level-1 groups, level-2 areas."""
    parent = (F.when(F.col("id_parent_area") == FACULTIES_ID, F.lit(FACULTIES_ID))
              .otherwise(F.lit(CENTRAL_ID)).cast("long"))
    cols = ["id_area", "area_name", "cod_siaf_area", "area_display_name"]
    level2 = (area.where((F.length("area_name") == 3)
                         & ~F.col("cod_siaf_area").isin(*EXCLUDED_AREA_CODES))
              .select(*cols, F.lit(2).alias("nivel"), parent.alias("idsuperior")))
    offices = (area.where((F.col("id_parent_area") == CENTRAL_OFFICES_PARENT)
                          & (F.length("area_name") == 5)
                          & F.col("id_area").isin(*CENTRAL_OFFICE_IDS))
               .select(*cols, F.lit(2).alias("nivel"), parent.alias("idsuperior")))
    seeds = spark.createDataFrame([
        (ROOT_ID, "000", DEFAULT_AREA, root_name, 0, None),
        (CENTRAL_ID, "D65", "0001", "ADMINISTRACION CENTRAL", 1, ROOT_ID),
        (FACULTIES_ID, "F", "1000", "FACULTADES", 1, ROOT_ID),
    ], DM_AREA_SCHEMA)
    cast = [F.col(f.name).cast(f.dataType).alias(f.name) for f in DM_AREA_SCHEMA.fields]
    return level2.select(*cast).union(offices.select(*cast)).union(seeds).distinct()


def active_sources(fuente: DataFrame) -> DataFrame:
    """Sources with ``esta_fuente='1'`` and an id below the budget-source limit."""
    return fuente.where((F.col("esta_fuente") == "1") & (F.col("id_fuente") < MAX_SOURCE_ID))


def dm_fuente(fuente: DataFrame) -> DataFrame:
    """Active funding sources with upper-cased descriptions (no de-duplication)."""
    return active_sources(fuente).select(F.col("siaf_codigo").alias("fuente_siaf"),
                                         F.upper("desc_fuente").alias("desc_fuente"))


def dm_generica(clasificador: DataFrame) -> DataFrame:
    """Level-2 expense classifiers; inactive ones stay."""
    return clasificador.where(F.col("id_nivel") == 2).select(
        F.col("id_clasificador").cast("long").alias("id_generica"),
        F.col("cod_clasif").alias("cod_generica"),
        F.col("nomb_clasif").alias("nomb_generica"))


def certified_movements(certificado_secuencia: DataFrame) -> DataFrame:
    """Staged certificate movements whose document code counts as certified."""
    return certificado_secuencia.where(F.col("cod_doc").isin(*CERTIFIED_DOC_CODES))


def hechos_institucional_consolidados(certificado_secuencia: DataFrame,
                                      cert_area: DataFrame) -> DataFrame:
    """Certified amount per year, certificate and requesting area.

    Movements are summed per ``(ano_eje, sec_ejec, certificado)`` before the
    join (partial aggregation, so a hot certificate never reaches one task
    whole); certificates without an attributed area fall on the root code.
    """
    sums = (certified_movements(certificado_secuencia)
            .groupBy("ano_eje", "sec_ejec", "certificado")
            .agg(F.sum("monto_nacional").alias("monto")))
    areas = cert_area.select(F.col("siaf_certificado").alias("certificado"), "ano_eje",
                             "cod_siaf_area")
    return (sums.join(areas, ["certificado", "ano_eje"], "left")
            .select(F.col("ano_eje").alias("anio"),
                    F.col("certificado").alias("num_certificado"),
                    F.coalesce("cod_siaf_area", F.lit(DEFAULT_AREA)).alias("cod_siaf_area"),
                    F.col("monto").cast(T.DecimalType(29, 2)).alias("monto")))


def dm_certificado(certificado_secuencia: DataFrame, certificado_fase: DataFrame,
                   certificado_meta: DataFrame, fuente: DataFrame, clasificador: DataFrame,
                   cert_area: DataFrame, meta_institucional_siaf: DataFrame | None = None,
                   meta_institucional: DataFrame | None = None) -> DataFrame:
    """Certificate lines with area, funding source, classifier, generica and goal.

    Movements are reduced to distinct rows of their key and the columns the
    mart shows, then joined to the attributed areas (left, default root), the
    phase, the active sources on the trimmed code, the line and the active
    classifier. When goal tables are given, lines join them on ``sec_func`` and
    year; a line without a goal then drops out.
    """
    moves = (certified_movements(certificado_secuencia)
             .select("ano_eje", "sec_ejec", "certificado", "secuencia", "correlativo",
                     "cod_doc", "num_doc", "estado_envio", "estado_registro",
                     "fecha_creacion_clt")
             .distinct())
    areas = cert_area.select(F.col("siaf_certificado").alias("certificado"), "ano_eje",
                             "cod_siaf_area")
    phases = certificado_fase.select("certificado", "ano_eje", "secuencia", "fuente_financ",
                                     "glosa")
    sources = broadcast_if_small(active_sources(fuente).select("siaf_codigo"))
    lines = certificado_meta.select(
        "certificado", "ano_eje", "secuencia", "correlativo",
        F.col("id_clasificador").alias("line_clasificador"), "sec_func",
        F.col("monto_nacional").alias("monto_clasificador"))
    classifiers = broadcast_if_small(
        clasificador.where(F.col("activo_clasif") == 1).select("codigo_siaf", "cod_clasif"))
    out = (moves.join(areas, ["certificado", "ano_eje"], "left")
           .join(phases, ["certificado", "ano_eje", "secuencia"])
           .join(sources, F.trim(F.col("fuente_financ")) == F.col("siaf_codigo"))
           .join(lines, ["certificado", "ano_eje", "secuencia", "correlativo"])
           .join(classifiers, F.col("line_clasificador") == F.col("codigo_siaf")))
    if meta_institucional_siaf is not None and meta_institucional is not None:
        goals = (meta_institucional_siaf
                 .select("id_meta_institucional", "sec_func",
                         F.col("id_anio").cast("string").alias("ano_eje"))
                 .join(meta_institucional.select("id_meta_institucional", "nomb_met_ins"),
                       "id_meta_institucional"))
        out = out.join(goals, ["sec_func", "ano_eje"])
    else:
        out = (out.withColumn("id_meta_institucional", F.lit(None).cast("long"))
               .withColumn("nomb_met_ins", F.lit(None).cast("string")))
    return out.select(
        "ano_eje", F.col("certificado").alias("num_certificado"),
        F.coalesce("cod_siaf_area", F.lit(DEFAULT_AREA)).alias("cod_siaf_area"),
        "secuencia", "sec_ejec", "monto_clasificador",
        F.col("siaf_codigo").alias("siaf_id_fuente"), "glosa", "correlativo",
        F.col("line_clasificador").alias("siaf_id_clasificador"),
        F.col("cod_clasif").alias("clasificador"),
        F.substring("cod_clasif", 1, 2).alias("generica"),
        "cod_doc", "num_doc", "estado_envio", "estado_registro", "fecha_creacion_clt",
        F.col("id_meta_institucional").cast("long").alias("idmeta"),
        F.col("sec_func").alias("codmeta"), "nomb_met_ins")


def dm_expediente(expediente_secuencia: DataFrame, expediente: DataFrame,
                  expediente_fase: DataFrame, expediente_meta: DataFrame,
                  clasificador: DataFrame) -> DataFrame:
    """Accrued spending lines tied to a certificate.

    Accrued movements take the area of their file header (root code when there
    is none), are reduced to distinct rows, and keep only those last modified
    within their own fiscal year. Each then joins its phase (budget sources
    only, certificate present), its classifier line, and the classifier codes.
    """
    accrued = expediente_secuencia.where((F.col("ciclo") == "G") & (F.col("fase") == "D"))
    headers = expediente.select("ano_eje", "expediente",
                                F.coalesce("sec_area", F.lit(DEFAULT_AREA)).alias("area_siaf")).distinct()
    key = ["ano_eje", "sec_ejec", "expediente", "ciclo", "fase", "secuencia", "correlativo"]
    mod_year = F.coalesce(F.year("fecha_mod"), F.col("ano_eje").try_cast("int"))
    # Both sides are distinct before they meet, so a file with very many movements can be split in the join.
    moves = (accrued.where(mod_year == F.col("ano_eje").try_cast("int"))
             .select(*key, "cod_doc", "num_doc", "fecha_autorizacion").distinct()
             .join(headers, ["ano_eje", "expediente"], "left")
             .withColumn("area_siaf", F.coalesce("area_siaf", F.lit(DEFAULT_AREA))))
    phases = (expediente_fase
              .where((F.col("fuente_financ") != EXCLUDED_SOURCE) & F.col("certificado").isNotNull())
              .select("ano_eje", "expediente", "secuencia", "certificado",
                      "certificado_secuencia", F.col("fuente_financ").alias("fuente_siaf")))
    lines = (expediente_meta.where((F.col("ciclo") == "G") & (F.col("fase") == "D"))
             .select("ano_eje", "expediente", "secuencia", "correlativo", "monto_nacional",
                     F.col("estado_envio").alias("line_estado_envio"),
                     F.col("id_clasificador").alias("siaf_id_clasificador")))
    codes = broadcast_if_small(clasificador.select("cod_clasif", "codigo_siaf").distinct())
    out = (moves.join(phases, ["ano_eje", "expediente", "secuencia"])
           .join(lines, ["ano_eje", "expediente", "secuencia", "correlativo"])
           .join(codes, F.col("siaf_id_clasificador") == F.col("codigo_siaf"), "left"))
    return out.select(
        "ano_eje", "sec_ejec", "area_siaf", "expediente", "fase", "secuencia", "correlativo",
        "ciclo", "certificado", "certificado_secuencia", "fecha_autorizacion", "fuente_siaf",
        F.col("cod_clasif").alias("clasificador"),
        F.substring("cod_clasif", 1, 2).alias("generica"),
        "monto_nacional", "cod_doc", "num_doc",
        F.col("line_estado_envio").alias("estado_envio"), "siaf_id_clasificador")


def hechos_pim(vw_pim: DataFrame, area: DataFrame, clasificador: DataFrame,
               fuente: DataFrame) -> DataFrame:
    """Opening and modified budget with the codes of its dimensions (inner joins)."""
    return (vw_pim
            .join(broadcast_if_small(area.select("id_area", "cod_siaf_area")), "id_area")
            .join(broadcast_if_small(clasificador.select("id_clasificador", "nomb_clasif")),
                  "id_clasificador")
            .join(broadcast_if_small(fuente.select("id_fuente", "siaf_codigo")), "id_fuente")
            .select("id_periodo_pla", "id_fuente", F.col("siaf_codigo").alias("fuente_siaf"),
                    "id_area", "cod_siaf_area",
                    F.col("id_clasificador").alias("id_generica"),
                    F.col("nomb_clasif").alias("generica"), "monto_pia", "monto_pim"))


def execution_by_area(fact_certified: DataFrame, accrued_lines: DataFrame) -> DataFrame:
    """Certified versus accrued amounts per fiscal year and requesting area.

    ``fact_certified`` is the certified-amount fact (a certificate attributed
    to several areas counts under each, unattributed money under the root);
    ``accrued_lines`` the accrued-spending lines mart. Both are summed to
    (year, area) before they meet, so the join is between two small tables.
    """
    certified = fact_certified.groupBy(F.col("anio").alias("ano_eje"),
                                       F.col("cod_siaf_area").alias("area")) \
        .agg(F.sum("monto").alias("certified"))
    spent = accrued_lines.groupBy("ano_eje", F.col("area_siaf").alias("area")) \
        .agg(F.sum("monto_nacional").alias("accrued"))
    rate = F.when(F.col("certified").isNull() | (F.col("certified") == 0), F.lit(None)) \
        .otherwise(F.col("accrued").cast("double") / F.col("certified").cast("double"))
    return (certified.join(spent, ["ano_eje", "area"], "full")
            .select("ano_eje", "area", F.col("certified").cast(T.DecimalType(29, 2)).alias("certified"),
                    F.col("accrued").cast(T.DecimalType(29, 2)).alias("accrued"), rate.alias("rate")))


def budget_execution_cube(pim: DataFrame, certified: DataFrame, accrued: DataFrame,
                          clasificador: DataFrame) -> DataFrame:
    """Modified, certified and accrued budget per year with every subtotal by area, source and generica.

    Takes the budget, certificate-line and accrued-line marts. ``level`` is 4 where area is kept, plus 2 for source, plus 1
    for generica. Each fact is summed to its finest level first, so the subtotals expand a small table.
    """
    def fact(mart: DataFrame, year: Column, area: str, source: str, generica: str, amount: str, name: str) -> DataFrame:
        return (mart.groupBy(year.cast("string").alias("ano_eje"), F.coalesce(area, F.lit(DEFAULT_AREA)).alias("area"),
                             F.trim(source).alias("fuente"), F.col(generica).alias("generica"))
                .agg(F.sum(amount).alias(name)))

    codes = broadcast_if_small(clasificador.select(F.col("id_clasificador").alias("id_generica"),
                                                   F.substring("cod_clasif", 1, 2).alias("prefix")))
    rows = (fact(pim.join(codes, "id_generica", "left"), F.col("id_periodo_pla"), "cod_siaf_area", "fuente_siaf", "prefix",
                 "monto_pim", "pim")
            .unionByName(fact(certified, F.col("ano_eje"), "cod_siaf_area", "siaf_id_fuente", "generica",
                              "monto_clasificador", "certified"), allowMissingColumns=True)
            .unionByName(fact(accrued, F.col("ano_eje"), "area_siaf", "fuente_siaf", "generica",
                              "monto_nacional", "accrued"), allowMissingColumns=True))
    dimensions = ["area", "fuente", "generica"]
    kept = [["ano_eje", *(d for k, d in enumerate(dimensions) if level >> (2 - k) & 1)] for level in range(8)]
    dropped = [F.grouping(d).cast("int") for d in dimensions]
    return (rows.groupingSets(kept, "ano_eje", *dimensions)
            .agg((F.lit(7) - dropped[0] * 4 - dropped[1] * 2 - dropped[2]).cast("int").alias("level"),
                 *[F.sum(c).cast(T.DecimalType(29, 2)).alias(c) for c in ("pim", "certified", "accrued")])
            .select("ano_eje", "level", *dimensions, "pim", "certified", "accrued"))


# Columns of the fact marts that reports match with a column of a dimension mart.
MART_KEYS = (
    ("hechos_institucional_consolidados", "cod_siaf_area", "dm_area", "cod_siaf_area"),
    ("dm_certificado", "cod_siaf_area", "dm_area", "cod_siaf_area"),
    ("dm_certificado", "siaf_id_fuente", "dm_fuente", "fuente_siaf"),
    ("dm_certificado", "generica", "dm_generica", "cod_generica"),
    ("dm_expediente", "area_siaf", "dm_area", "cod_siaf_area"),
    ("dm_expediente", "fuente_siaf", "dm_fuente", "fuente_siaf"),
    ("dm_expediente", "generica", "dm_generica", "cod_generica"),
    ("hechos_pim", "fuente_siaf", "dm_fuente", "fuente_siaf"),
    ("hechos_pim", "id_generica", "dm_generica", "id_generica"),
    ("hechos_pim", "id_area", "dm_area", "id_area"),
)
MART_AMOUNTS = {"hechos_institucional_consolidados": "monto", "dm_certificado": "monto_clasificador",
                "dm_expediente": "monto_nacional", "hechos_pim": "monto_pim"}


def mart_key_coverage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """How many fact rows, and how much money, a join with a dimension mart would lose or double.

    ``tables`` holds the marts by name. Facts are summed per key value before they meet the dimension.
    """
    report = None
    for mart, field, dimension, column in MART_KEYS:
        facts = tables[mart].groupBy(F.col(field).alias("value")).agg(
            F.count(F.lit(1)).alias("n"), F.sum(MART_AMOUNTS[mart]).alias("monto"))
        found = tables[dimension].groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("matches"))
        lost = F.col("matches").isNull()
        part = facts.join(found, "value", "left").agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.coalesce(F.sum(F.when(lost, F.col("n"))), F.lit(0)).alias("lost"),
            F.coalesce(F.sum(F.when(F.col("matches") > 1, F.col("n"))), F.lit(0)).alias("doubled"),
            F.sum(F.when(lost, F.col("monto"))).cast("decimal(38,2)").alias("monto_lost")) \
            .select(F.lit(mart).alias("mart"), F.lit(field).alias("field"), "*")
        report = part if report is None else report.union(part)
    return report


def accrual_mart_reconciliation(expediente_secuencia: DataFrame, expediente: DataFrame, expediente_fase: DataFrame,
                                expediente_meta: DataFrame, clasificador: DataFrame) -> DataFrame:
    """Accrued lines per fiscal year by what becomes of them in the accrued-spending mart, and the rows they make there.

    Takes the mart's own inputs. Every join partner is reduced to counts per key, so no line is multiplied.
    """
    in_accrual = (F.col("ciclo") == "G") & (F.col("fase") == "D")
    year = F.col("ano_eje").try_cast("int")
    timely = F.coalesce(F.year("fecha_mod"), year) == year
    file, phase, line = ["ano_eje", "expediente"], ["ano_eje", "expediente", "secuencia"], ["ano_eje", "expediente", "secuencia", "correlativo"]
    moves = (expediente_secuencia.where(in_accrual)
             .select(*line, "sec_ejec", "cod_doc", "num_doc", "fecha_autorizacion", timely.alias("timely")).distinct()
             .groupBy(*line).agg(F.count(F.when(F.col("timely"), 1)).alias("moves")))
    areas = expediente.groupBy(*file).agg(F.count_distinct(F.coalesce("sec_area", F.lit(DEFAULT_AREA))).alias("areas"))
    budget = F.coalesce(F.col("fuente_financ") != EXCLUDED_SOURCE, F.lit(False))
    phases = expediente_fase.groupBy(*phase).agg(
        F.count(F.when(budget, 1)).alias("budget"), F.count(F.when(budget, F.col("certificado"))).alias("certified"))
    codes = broadcast_if_small(clasificador.groupBy(F.col("codigo_siaf").alias("id_clasificador")).agg(
        F.count_distinct(F.struct("cod_clasif")).alias("codes")))
    lines = expediente_meta.where(in_accrual).groupBy(*line, "id_clasificador").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("monto_nacional").alias("monto"))
    made = F.col("moves") * F.coalesce("areas", F.lit(1)) * F.col("certified") * F.coalesce("codes", F.lit(1))
    outcome = (F.when(F.col("moves").isNull(), "no movement").when(F.col("moves") == 0, "late")
               .when(F.col("budget").isNull(), "no phase").when(F.col("budget") == 0, "source")
               .when(F.col("certified") == 0, "certificate").when(made == 1, "once").otherwise("repeated"))
    rows = (lines.join(moves, line, "left").join(phases, phase, "left").join(areas, file, "left").join(codes, "id_clasificador", "left")
            .withColumn("outcome", outcome).withColumn("made", F.when(F.col("outcome").isin("once", "repeated"), made)))
    return rows.groupBy("ano_eje", "outcome").agg(
        F.sum("lines").alias("lines"), F.sum("monto").cast(T.DecimalType(29, 2)).alias("monto"),
        F.coalesce(F.sum(F.col("made") * F.col("lines")), F.lit(0)).alias("mart_rows"),
        F.sum(F.col("monto") * F.col("made").cast("decimal(9,0)")).cast(T.DecimalType(29, 2)).alias("mart_monto"))
