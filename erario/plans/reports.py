"""Budget-execution reports over the raw extracts.

Reports that follow spending take the *current* movements (latest version per
movement key). Wherever a movement joins a header, phase or catalog, the
movements are first aggregated to the join key, so a file holding a large share
of all movements arrives at the join as a handful of partial sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from erario.functions.joins import broadcast_if_small, distinct_rows
from erario.functions.nulls import normalize_nulls, null_if_token
from erario.operators.graph import connected_components
from erario.operators.versions import MOVEMENT_KEY, VERSION_ORDER, current_movements
from erario.plans.marts import CERTIFIED_DOC_CODES, DEFAULT_AREA

PHASE_KEY = ["ANO_EJE", "SEC_EJEC", "EXPEDIENTE", "CICLO", "FASE", "SECUENCIA"]
CERT_PHASE_KEY = ["ANO_EJE", "SEC_EJEC", "CERTIFICAD", "SECUENCIA"]
MONEY = T.DecimalType(29, 2)
DIFF = T.DecimalType(30, 2)


def accrued(movements: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Current accrued spending movements (cycle 'G', phase 'D').

    ``columns`` names the columns a report needs beyond the key and the
    ordering columns, so the scan reads only those.
    """
    cur = current_movements(movements, columns)
    return cur.where((F.col("CICLO") == "G") & (F.col("FASE") == "D"))


def generica_map(clasificador: DataFrame) -> DataFrame:
    """Distinct ``(codigo_siaf, generica)``: a classifier code and its generica prefix."""
    return (clasificador.where(F.col("codigo_siaf").isNotNull())
            .select("codigo_siaf", F.substring("cod_clasif", 1, 2).alias("generica"))
            .distinct())


def _with_generica(lines_by_code: DataFrame, clasificador: DataFrame) -> DataFrame:
    """Attach genericas to per-code partial sums; unknown or null codes get null."""
    codes = broadcast_if_small(generica_map(clasificador))
    return lines_by_code.join(codes, F.col("ID_CLASIFI") == F.col("codigo_siaf"), "left")


def execution_by_generica(certificado_meta: DataFrame, expediente_meta: DataFrame,
                          clasificador: DataFrame) -> DataFrame:
    """Certified versus accrued line amounts per fiscal year and generica."""
    def side(lines: DataFrame, name: str) -> DataFrame:
        by_code = lines.groupBy("ANO_EJE", "ID_CLASIFI").agg(F.sum("MONTO_NACI").alias("s"))
        return (_with_generica(by_code, clasificador)
                .groupBy("ANO_EJE", "generica").agg(F.sum("s").alias(name)))

    certified = side(certificado_meta, "certified").alias("c")
    spent = side(expediente_meta.where((F.col("CICLO") == "G") & (F.col("FASE") == "D")),
                 "accrued").alias("a")
    # The null generica (unknown codes) is one group, so it must match itself.
    both = certified.join(spent, (F.col("c.ANO_EJE") == F.col("a.ANO_EJE"))
                          & F.col("c.generica").eqNullSafe(F.col("a.generica")), "full")
    rate = F.when(F.col("certified").isNull() | (F.col("certified") == 0), F.lit(None)) \
        .otherwise(F.col("accrued").cast("double") / F.col("certified").cast("double"))
    present = F.col("c.ANO_EJE").isNotNull()
    return both.select(F.coalesce("c.ANO_EJE", "a.ANO_EJE").alias("ano_eje"),
                       F.when(present, F.col("c.generica")).otherwise(F.col("a.generica"))
                       .alias("generica"),
                       F.col("certified").cast(MONEY).alias("certified"),
                       F.col("accrued").cast(MONEY).alias("accrued"),
                       rate.alias("rate"))


def monthly_accrual_by_area(movements: DataFrame, expediente: DataFrame) -> DataFrame:
    """Accrued spending per fiscal year, authorisation month and requesting area."""
    per_file = (accrued(movements, ["FECHA_AUTO"])
                .groupBy("ANO_EJE", "EXPEDIENTE", F.month("FECHA_AUTO").alias("month"))
                .agg(F.count(F.lit(1)).alias("n"), F.sum("MONTO_NACI").alias("s")))
    areas = (expediente.select("ANO_EJE", "EXPEDIENTE", null_if_token("SEC_AREA").alias("SEC_AREA"))
             .distinct())
    joined = per_file.join(areas, ["ANO_EJE", "EXPEDIENTE"], "left")
    return (joined.groupBy(F.col("ANO_EJE").alias("ano_eje"), "month",
                           F.coalesce("SEC_AREA", F.lit(DEFAULT_AREA)).alias("area"))
            .agg(F.sum("n").cast("long").alias("movements"),
                 F.sum("s").cast(MONEY).alias("monto")))


def cumulative_accrual_by_unit(movements: DataFrame) -> DataFrame:
    """Monthly accrued spending per unit with its running total within the year."""
    monthly = (accrued(movements, ["FECHA_DOC"]).where(F.col("FECHA_DOC").isNotNull())
               .groupBy(F.col("ANO_EJE").alias("ano_eje"), F.col("SEC_EJEC").alias("sec_ejec"),
                        F.month("FECHA_DOC").alias("month"))
               .agg(F.sum("MONTO_NACI").cast(MONEY).alias("monto")))
    # At most twelve rows per (year, unit) reach the window.
    window = (Window.partitionBy("ano_eje", "sec_ejec").orderBy("month")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumn(
        "running", F.sum(F.coalesce("monto", F.lit(0).cast(MONEY))).over(window).cast(MONEY))


def _supplier_movements(movements: DataFrame, expediente_fase: DataFrame) -> DataFrame:
    """Accrued amounts per phase key and distinct supplier of that phase.

    Movements are summed per phase key before meeting the phases, and each
    phase key keeps its distinct non-null suppliers, so a movement counts once
    per supplier.
    """
    per_phase = (accrued(movements, []).groupBy(*PHASE_KEY)
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("MONTO_NACI").alias("s")))
    suppliers = expediente_fase.where(F.col("RUC").isNotNull()).select(*PHASE_KEY, "RUC").distinct()
    return per_phase.join(suppliers, PHASE_KEY)


def top_suppliers_by_accrual(movements: DataFrame, expediente_fase: DataFrame,
                             top: int = 10) -> DataFrame:
    """The ``top`` suppliers by accrued amount in each fiscal year."""
    totals = (_supplier_movements(movements, expediente_fase)
              .groupBy("ANO_EJE", "RUC")
              .agg(F.sum("s").alias("monto"), F.sum("n").alias("movements")))
    # row_number <= k lets Spark cut each partition to its top rows before the
    # shuffle (window group limit), so a year never gathers all its suppliers.
    window = Window.partitionBy("ANO_EJE").orderBy(F.col("monto").desc_nulls_last(),
                                                    F.col("RUC").asc())
    return (totals.withColumn("rank", F.row_number().over(window))
            .where(F.col("rank") <= top)
            .select(F.col("ANO_EJE").alias("ano_eje"), F.col("rank").cast("int").alias("rank"),
                    F.col("RUC").alias("ruc"), F.col("monto").cast(MONEY).alias("monto"),
                    F.col("movements").cast("long").alias("movements")))


def supplier_concentration(movements: DataFrame, expediente_fase: DataFrame) -> DataFrame:
    """Number of suppliers, top share and Herfindahl index per unit and year."""
    per_supplier = (_supplier_movements(movements, expediente_fase)
                    .groupBy("ANO_EJE", "SEC_EJEC", "RUC").agg(F.sum("s").alias("t"))
                    .where(F.col("t") > 0))
    # sum of squared shares = sum of squared totals / squared group total
    group = (per_supplier.groupBy("ANO_EJE", "SEC_EJEC")
             .agg(F.count(F.lit(1)).alias("suppliers"), F.sum("t").alias("total"),
                  F.max("t").alias("top"),
                  F.sum(F.pow(F.col("t").cast("double"), 2)).alias("sq")))
    total = F.col("total").cast("double")
    return group.select(F.col("ANO_EJE").alias("ano_eje"), F.col("SEC_EJEC").alias("sec_ejec"),
                        F.col("suppliers").cast("long").alias("suppliers"),
                        F.col("total").cast(MONEY).alias("total"),
                        (F.col("top").cast("double") / total).alias("top_share"),
                        (F.col("sq") / (total * total)).alias("hhi"))


def classifier_rollup(expediente_meta: DataFrame, clasificador: DataFrame) -> DataFrame:
    """Accrued line amounts per catalog code, including all codes below it.

    A catalog code ``c`` is an ancestor of a line when ``c`` is a text prefix of
    one of the line's own codes. Ancestors are found by an equi-join of every
    prefix of each own code with the catalog codes (no pairwise comparison).
    """
    catalog_codes = clasificador.where(F.col("cod_clasif").isNotNull()) \
        .select(F.col("cod_clasif").alias("ancestor")).distinct()
    own = clasificador.where(F.col("codigo_siaf").isNotNull() & F.col("cod_clasif").isNotNull()) \
        .select("codigo_siaf", "cod_clasif").distinct()
    prefixes = own.select("codigo_siaf", F.explode(F.expr(
        "transform(sequence(1, length(cod_clasif)), k -> substring(cod_clasif, 1, k))"))
        .alias("ancestor"))
    ancestors = prefixes.join(catalog_codes, "ancestor").select("codigo_siaf", "ancestor").distinct()
    lines = (expediente_meta.where((F.col("CICLO") == "G") & (F.col("FASE") == "D"))
             .groupBy("ID_CLASIFI")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("MONTO_NACI").alias("s")))
    return (lines.join(broadcast_if_small(ancestors), F.col("ID_CLASIFI") == F.col("codigo_siaf"))
            .groupBy(F.col("ancestor").alias("cod_clasif"))
            .agg(F.sum("n").cast("long").alias("lines"), F.sum("s").cast(MONEY).alias("monto")))


def phase_funnel(expediente_fase: DataFrame) -> DataFrame:
    """Files, phases and phase amounts per fiscal year and phase of the spending cycle."""
    per_file = (distinct_rows(expediente_fase.where(F.col("CICLO") == "G"),
                              ["ANO_EJE", "FASE", "SEC_EJEC", "EXPEDIENTE", "MONTO_NACI"])
                .groupBy("ANO_EJE", "FASE", "SEC_EJEC", "EXPEDIENTE")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("MONTO_NACI").alias("s")))
    return (per_file.groupBy(F.col("ANO_EJE").alias("ano_eje"), F.col("FASE").alias("fase"))
            .agg(F.count(F.lit(1)).cast("long").alias("files"),
                 F.sum("n").cast("long").alias("phases"),
                 F.sum("s").cast(MONEY).alias("monto")))


def _differences(left: DataFrame, right: DataFrame, key: list[str], left_name: str,
                 right_name: str) -> DataFrame:
    """Keys whose two sums differ, where one is null, or where one side has no rows."""
    a = left.withColumn("_l", F.lit(True))
    b = right.withColumn("_r", F.lit(True))
    both = a.join(b, key, "full")
    lv, rv = F.col(left_name), F.col(right_name)
    report = (F.col("_l").isNull() | F.col("_r").isNull()
              | (lv.isNull() != rv.isNull())
              | (lv.isNotNull() & rv.isNotNull() & (lv != rv)))
    zero = F.lit(0).cast(MONEY)
    return (both.where(report)
            .select(*[F.col(k).alias(k.lower()) for k in key],
                    lv.cast(MONEY).alias(left_name), rv.cast(MONEY).alias(right_name),
                    (F.coalesce(lv, zero) - F.coalesce(rv, zero)).cast(DIFF).alias("difference")))


def fase_amount_reconciliation(expediente_fase: DataFrame, movements: DataFrame) -> DataFrame:
    """Spending phases whose amount differs from the sum of their current movements."""
    phases = (distinct_rows(expediente_fase, [*PHASE_KEY, "MONTO_NACI"]).groupBy(*PHASE_KEY)
              .agg(F.sum("MONTO_NACI").alias("phase_amount")))
    moves = (current_movements(movements, []).groupBy(*PHASE_KEY)
             .agg(F.sum("MONTO_NACI").alias("movement_amount")))
    return _differences(phases, moves, PHASE_KEY, "phase_amount", "movement_amount")


def certificate_line_reconciliation(certificado_secuencia: DataFrame,
                                    certificado_meta: DataFrame) -> DataFrame:
    """Certificate phases whose certified movements differ from their line total."""
    moves = (distinct_rows(certificado_secuencia.where(F.col("COD_DOC").isin(*CERTIFIED_DOC_CODES)),
                           [*CERT_PHASE_KEY, "MONTO_NACI"])
             .groupBy(*CERT_PHASE_KEY).agg(F.sum("MONTO_NACI").alias("movements")))
    lines = (distinct_rows(certificado_meta, [*CERT_PHASE_KEY, "MONTO_NACI"]).groupBy(*CERT_PHASE_KEY)
             .agg(F.sum("MONTO_NACI").alias("lines")))
    out = _differences(moves, lines, CERT_PHASE_KEY, "movements", "lines")
    return out.withColumnRenamed("certificad", "certificado")


def certificate_balance(certificado_secuencia: DataFrame, movements: DataFrame,
                        expediente_fase: DataFrame) -> DataFrame:
    """Certified amount, accrued spending against it, and the remaining balance."""
    key = ["ANO_EJE", "SEC_EJEC", "CERTIFICAD"]
    certified = (certificado_secuencia.where(F.col("COD_DOC").isin(*CERTIFIED_DOC_CODES))
                 .groupBy(*key).agg(F.sum("MONTO_NACI").alias("certified")))
    per_phase = accrued(movements, []).groupBy(*PHASE_KEY).agg(F.sum("MONTO_NACI").alias("s"))
    links = (expediente_fase.where(F.col("CERTIFICAD").isNotNull())
             .select(*PHASE_KEY, "CERTIFICAD").distinct())
    spent = (per_phase.join(links, PHASE_KEY).groupBy(*key).agg(F.sum("s").alias("accrued")))
    zero = F.lit(0).cast(MONEY)
    return (certified.join(spent, key, "full")
            .select(F.col("ANO_EJE").alias("ano_eje"), F.col("SEC_EJEC").alias("sec_ejec"),
                    F.col("CERTIFICAD").alias("certificado"),
                    F.col("certified").cast(MONEY).alias("certified"),
                    F.col("accrued").cast(MONEY).alias("accrued"),
                    (F.coalesce("certified", zero) - F.coalesce("accrued", zero))
                    .cast(DIFF).alias("balance")))


def certified_by_funding_source(certificado_fase: DataFrame, certificado_secuencia: DataFrame,
                                fuente: DataFrame) -> DataFrame:
    """Certified amount per fiscal year and funding source (trimmed source codes)."""
    moves = (certificado_secuencia.where(F.col("COD_DOC").isin(*CERTIFIED_DOC_CODES))
             .groupBy(*CERT_PHASE_KEY)
             .agg(F.count(F.lit(1)).alias("n"), F.sum("MONTO_NACI").alias("s")))
    phases = (distinct_rows(certificado_fase, [*CERT_PHASE_KEY, "FUENTE_FIN"])
              .select(*CERT_PHASE_KEY, F.trim(F.col("FUENTE_FIN")).alias("fuente")))
    sources = broadcast_if_small(
        fuente.where(F.col("esta_fuente") == "1")
        .select(F.col("siaf_codigo").alias("fuente"), F.upper("desc_fuente").alias("desc_fuente")))
    with_source = (moves.join(phases, CERT_PHASE_KEY, "left")
                   .join(sources, "fuente", "left"))
    return (with_source.groupBy(F.col("ANO_EJE").alias("ano_eje"), "fuente", "desc_fuente")
            .agg(F.sum("s").cast(MONEY).alias("monto"),
                 F.sum("n").cast("long").alias("movements")))


def payment_lag_by_unit(expediente_fase: DataFrame) -> DataFrame:
    """Days from accrual to payment of linked phases per unit and year."""
    phases = distinct_rows(expediente_fase.where(F.col("MEJOR_FECH").isNotNull()),
                           ["ANO_EJE", "SEC_EJEC", "EXPEDIENTE", "CICLO", "FASE", "SECUENCIA",
                            "SECUENCIA_", "MEJOR_FECH"])
    group = ["ANO_EJE", "SEC_EJEC", "EXPEDIENTE", "CICLO"]
    accruals = phases.where(F.col("FASE") == "D").select(
        *group, F.col("SECUENCIA").alias("link"), F.col("MEJOR_FECH").alias("d_date"))
    payments = phases.where(F.col("FASE") == "G").select(
        *group, F.col("SECUENCIA_").alias("link"), F.col("MEJOR_FECH").alias("g_date"))
    pairs = accruals.join(payments, group + ["link"]).withColumn(
        "lag", F.datediff("g_date", "d_date"))
    return (pairs.groupBy(F.col("ANO_EJE").alias("ano_eje"), F.col("SEC_EJEC").alias("sec_ejec"))
            .agg(F.count(F.lit(1)).cast("long").alias("pairs"),
                 F.avg(F.col("lag").cast("double")).alias("avg_lag"),
                 F.max("lag").cast("int").alias("max_lag"),
                 F.sum(F.when(F.col("lag") < 0, 1).otherwise(0)).cast("long").alias("negative")))


def user_activity_by_month(movements: DataFrame) -> DataFrame:
    """Movements created and modified per operator and month."""
    unique = distinct_rows(movements, ["USUARIO_IN", "FECHA_ING", "USUARIO_MO", "FECHA_MOD"])

    def event(user: str, day: str, kind: str) -> F.Column:
        valid = null_if_token(user).isNotNull() & F.col(day).isNotNull()
        return F.when(valid, F.struct(F.col(user).alias("usuario"),
                                      F.date_format(day, "yyyy-MM").alias("month"),
                                      F.lit(kind).alias("kind")))

    # Each distinct row yields its creation and its modification event; one
    # aggregation counts both.
    events = unique.select(F.explode(F.array(event("USUARIO_IN", "FECHA_ING", "created"),
                                             event("USUARIO_MO", "FECHA_MOD", "modified")))
                           .alias("e")).where(F.col("e").isNotNull()).select("e.*")
    return (events.groupBy("usuario", "month")
            .agg(F.sum(F.when(F.col("kind") == "created", 1).otherwise(0)).cast("long")
                 .alias("created"),
                 F.sum(F.when(F.col("kind") == "modified", 1).otherwise(0)).cast("long")
                 .alias("modified")))


def late_modifications_report(movements: DataFrame) -> DataFrame:
    """Current movements last modified in another year than their fiscal year."""
    cur = current_movements(movements, [])
    mod_year = F.year("FECHA_MOD")
    late = cur.where(F.col("FECHA_MOD").isNotNull() & F.col("ANO_EJE").rlike(r"^[0-9]{4}\z")
                     & (mod_year != F.col("ANO_EJE").cast("int")))
    is_accrued = (F.col("CICLO") == "G") & (F.col("FASE") == "D")
    return (late.groupBy(F.col("ANO_EJE").alias("ano_eje"), F.col("SEC_EJEC").alias("sec_ejec"),
                         mod_year.alias("mod_year"))
            .agg(F.count(F.lit(1)).cast("long").alias("movements"),
                 F.sum("MONTO_NACI").cast(MONEY).alias("monto"),
                 F.sum(F.when(is_accrued, 1).otherwise(0)).cast("long").alias("accrued")))


QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000


def approx_distinct_suppliers(expediente_fase: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct suppliers per fiscal year and unit, within 2% of the exact count.

    A HyperLogLog sketch cannot promise 2% for every group: in a group of 50
    suppliers a single register collision is already off by 2%. So by default
    the count is exact, as a two-level aggregation: distinct (year, unit,
    supplier) triples are removed map-side before the shuffle, then counted per
    group; nothing per group is held in memory. With ``rsd`` the mergeable
    sketch is used instead, for groups large enough that its error is safe.
    """
    ruc = null_if_token("RUC")
    rows = expediente_fase.where(ruc.isNotNull()).select(
        F.col("ANO_EJE").alias("ano_eje"), F.col("SEC_EJEC").alias("sec_ejec"), "RUC")
    if rsd is not None:
        return (rows.groupBy("ano_eje", "sec_ejec")
                .agg(F.approx_count_distinct("RUC", rsd).cast("double").alias("suppliers")))
    return (rows.distinct().groupBy("ano_eje", "sec_ejec")
            .agg(F.count(F.lit(1)).cast("double").alias("suppliers")))


def approx_amount_quantiles(certificado_meta: DataFrame, clasificador: DataFrame,
                            quantiles=QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate percentiles of certificate line amounts per generica.

    Lines are summarised per classifier code first (one quantile sketch per
    code, merged map-side); the sketches are then merged per generica, so no
    generica's lines are ever gathered in one place.
    """
    lines = certificado_meta.where(F.col("MONTO_NACI").isNotNull()).select("ID_CLASIFI", "MONTO_NACI")
    with_generica = _with_generica(lines, clasificador)
    sketch = (with_generica.groupBy("generica")
              .agg(F.percentile_approx("MONTO_NACI", list(quantiles), accuracy).alias("_v")))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return (sketch.select("generica", F.explode(F.arrays_zip(qs.alias("q"), F.col("_v").alias("value")))
                          .alias("_z"))
            .select("generica", F.col("_z.q").alias("q"),
                    F.col("_z.value").cast(T.DecimalType(19, 2)).alias("value")))


def uncertified_accrual_by_unit(movements: DataFrame, expediente_fase: DataFrame) -> DataFrame:
    """Accrued spending not backed by a budget certificate, per fiscal year and unit.

    A current accrued movement is uncertified when none of its phases (rows
    equal on the phase key) names a certificate, a movement without any phase
    included. Spending accrued without a prior certificate is a budget-control
    exception, so the report lists where it happens and how much it is.
    """
    per_phase = accrued(movements, []).groupBy(*PHASE_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.sum("MONTO_NACI").alias("s"))
    certified = expediente_fase.where(F.col("CERTIFICAD").isNotNull()).select(*PHASE_KEY).distinct()
    return (per_phase.join(certified, PHASE_KEY, "left_anti")
            .groupBy(F.col("ANO_EJE").alias("ano_eje"), F.col("SEC_EJEC").alias("sec_ejec"))
            .agg(F.sum("n").cast("long").alias("movements"), F.sum("s").cast(MONEY).alias("monto")))


def budget_execution_by_source(vw_pim: DataFrame, fuente: DataFrame, certificado_secuencia: DataFrame,
                               certificado_fase: DataFrame, movements: DataFrame,
                               expediente_fase: DataFrame) -> DataFrame:
    """Opening, modified, certified and accrued budget per fiscal year and funding source.

    Source codes are compared without outer spaces, and a missing code is a group of its own. A movement counts
    once under each source of its phases. Movements are summed per phase before they meet the phases' codes.
    """
    def code(column: str):
        return null_if_token(F.trim(column)).alias("fuente")

    def per_source(sums: DataFrame, phases: DataFrame, key: list[str], name: str) -> DataFrame:
        codes = phases.select(*key, code("FUENTE_FIN")).distinct()
        return sums.join(codes, key, "left").select(F.col("ANO_EJE").alias("ano_eje"), "fuente", F.col("s").alias(name))

    budget = (vw_pim.groupBy("id_periodo_pla", "id_fuente").agg(F.sum("monto_pia").alias("pia"), F.sum("monto_pim").alias("pim"))
              .join(broadcast_if_small(fuente.select("id_fuente", code("siaf_codigo"))), "id_fuente", "left")
              .select(F.col("id_periodo_pla").cast("string").alias("ano_eje"), "fuente", "pia", "pim"))
    certified = (certificado_secuencia.where(F.col("COD_DOC").isin(*CERTIFIED_DOC_CODES))
                 .groupBy(*CERT_PHASE_KEY).agg(F.sum("MONTO_NACI").alias("s")))
    spent = accrued(movements, []).groupBy(*PHASE_KEY).agg(F.sum("MONTO_NACI").alias("s"))
    rows = (budget.unionByName(per_source(certified, certificado_fase, CERT_PHASE_KEY, "certified"), allowMissingColumns=True)
            .unionByName(per_source(spent, expediente_fase, PHASE_KEY, "accrued"), allowMissingColumns=True))
    totals = rows.groupBy("ano_eje", "fuente").agg(
        *[F.sum(c).cast(MONEY).alias(c) for c in ("pia", "pim", "certified", "accrued")])
    rate = F.when(F.col("pim") != 0, F.col("accrued").cast("double") / F.col("pim").cast("double"))
    return totals.withColumn("rate", rate)


def split_purchase_candidates(expediente_fase: DataFrame, limit: str = "40000.00", days: int = 30) -> DataFrame:
    """Small commitments to one supplier that together pass the purchase limit within ``days``.

    Commitments are first summed per unit, supplier and day. The window then runs over days, so a supplier with
    very many commitments never has them sorted in one task.
    """
    amount = F.col("MONTO_NACI")
    most = F.lit(limit).cast("decimal(19,2)")
    small = distinct_rows(
        expediente_fase.where((F.col("CICLO") == "G") & (F.col("FASE") == "C") & (amount > 0) & (amount <= most)
                              & F.col("MEJOR_FECH").isNotNull() & null_if_token("RUC").isNotNull()),
        ["ANO_EJE", "SEC_EJEC", "EXPEDIENTE", "SECUENCIA", "RUC", "MEJOR_FECH", "MONTO_NACI"])
    key = ["SEC_EJEC", "RUC", "MEJOR_FECH"]
    daily = small.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.sum("MONTO_NACI").alias("s"))
    window = Window.partitionBy("SEC_EJEC", "RUC").orderBy(F.unix_date("MEJOR_FECH")).rangeBetween(-days, 0)
    passed = (daily.select(*key, F.sum("n").over(window).alias("purchases"), F.sum("s").over(window).cast(MONEY).alias("total"))
              .where(F.col("total") > most))
    return small.join(passed, key).select(
        F.col("ANO_EJE").alias("ano_eje"), F.col("SEC_EJEC").alias("sec_ejec"), F.col("EXPEDIENTE").alias("expediente"),
        F.col("SECUENCIA").alias("secuencia"), F.col("RUC").alias("ruc"), F.col("MEJOR_FECH").alias("fecha"),
        F.col("MONTO_NACI").alias("monto"), "purchases", "total")


def unpaid_accruals(expediente_fase: DataFrame, as_of: str = "2025-12-31") -> DataFrame:
    """Accrued spending that payments up to a closing date do not cover, with its supplier and age in days."""
    phases = distinct_rows(
        expediente_fase.where((F.col("CICLO") == "G") & F.coalesce(F.col("MEJOR_FECH") <= F.lit(as_of).cast("date"), F.lit(True))),
        ["ANO_EJE", "SEC_EJEC", "EXPEDIENTE", "SECUENCIA", "SECUENCIA_", "FASE", "RUC", "MEJOR_FECH", "MONTO_NACI"])
    document = ["ANO_EJE", "SEC_EJEC", "EXPEDIENTE"]
    owed = phases.where("FASE = 'D'").groupBy(*document, "SECUENCIA").agg(
        F.min(null_if_token("RUC")).alias("ruc"), F.sum("MONTO_NACI").alias("accrued"), F.min("MEJOR_FECH").alias("since"))
    payments = phases.where("FASE = 'G'").groupBy(*document, F.col("SECUENCIA_").alias("SECUENCIA")).agg(F.sum("MONTO_NACI").alias("paid"))
    zero = F.lit(0).cast(MONEY)
    both = (owed.join(payments, [*document, "SECUENCIA"], "left")
            .withColumn("accrued", F.coalesce(F.col("accrued").cast(MONEY), zero))
            .withColumn("paid", F.coalesce(F.col("paid").cast(MONEY), zero)).where("accrued > paid"))
    return both.select(
        F.col("ANO_EJE").alias("ano_eje"), F.col("SEC_EJEC").alias("sec_ejec"), F.col("EXPEDIENTE").alias("expediente"),
        F.col("SECUENCIA").alias("secuencia"), "ruc", "accrued", "paid", (F.col("accrued") - F.col("paid")).cast(DIFF).alias("unpaid"),
        F.date_diff(F.lit(as_of).cast("date"), "since").alias("days"))


def accrued_as_reported(movements: DataFrame) -> DataFrame:
    """Accrued totals per unit and fiscal year as they stood at the end of each month that brought new rows.

    A movement's version that wins a month is compared with the one before, so each month holds only
    changes, and running sums over the months give the totals.
    """
    rows = normalize_nulls(movements.where("CICLO = 'G' AND FASE = 'D'").select(
        *MOVEMENT_KEY, "FECHA_CREA", *VERSION_ORDER))
    month = F.last_day(F.coalesce("FECHA_MODI", "FECHA_CREA")).alias("month_end")
    won = rows.groupBy(*MOVEMENT_KEY, month).agg(F.max(F.struct(*VERSION_ORDER)).alias("best"))
    upto = Window.partitionBy(*MOVEMENT_KEY).orderBy(F.col("month_end").asc_nulls_first())
    won = won.withColumn("best", F.max("best").over(upto.rowsBetween(Window.unboundedPreceding, 0)))
    won = won.withColumn("now", F.col("best.MONTO_NACI")).withColumn("was", F.lag("now").over(upto)).withColumn(
        "new", (F.row_number().over(upto) == 1).cast("long"))
    zero = F.lit(0).cast("decimal(19,2)")
    changes = won.groupBy("ANO_EJE", "SEC_EJEC", "month_end").agg(
        F.sum("new").alias("movements"), F.sum(F.coalesce("now", zero) - F.coalesce("was", zero)).alias("monto"),
        F.sum(F.col("now").isNotNull().cast("long") - F.col("was").isNotNull().cast("long")).alias("amounts"))
    before = Window.partitionBy("ANO_EJE", "SEC_EJEC").orderBy(F.col("month_end").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    total = {c: F.sum(c).over(before) for c in ("movements", "monto", "amounts")}
    return (changes.select("ANO_EJE", "SEC_EJEC", "month_end", total["movements"].alias("movements"),
                           F.when(total["amounts"] > 0, total["monto"]).cast(MONEY).alias("monto"))
            .where("month_end IS NOT NULL")
            .select(F.col("ANO_EJE").alias("ano_eje"), F.col("SEC_EJEC").alias("sec_ejec"), "month_end", "movements", "monto"))


def funding_cases(certificado_secuencia: DataFrame, movements: DataFrame, expediente_fase: DataFrame) -> DataFrame:
    """Certificates and spending files that fund one another, as closed cases with certified and accrued money.

    Documents are summed one by one before they meet their case.
    """
    unit = ["ANO_EJE", "SEC_EJEC"]
    links = normalize_nulls(expediente_fase.select(*unit, "CERTIFICAD", "EXPEDIENTE")).distinct()
    certified = (normalize_nulls(certificado_secuencia.select(*unit, "CERTIFICAD", "COD_DOC", "MONTO_NACI"))
                 .groupBy(*unit, F.col("CERTIFICAD").alias("code")).agg(
                     F.sum(F.when(F.col("COD_DOC").isin(*CERTIFIED_DOC_CODES), F.col("MONTO_NACI"))).alias("certified")))
    spent = (current_movements(movements, []).groupBy(*unit, F.col("EXPEDIENTE").alias("code")).agg(
        F.sum(F.when((F.col("CICLO") == "G") & (F.col("FASE") == "D"), F.col("MONTO_NACI"))).alias("accrued")))

    def node(kind: str, code: str) -> Column:
        """Text that orders nothing but tells documents apart; lengths keep parts from running together."""
        parts = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in (*unit, code)]
        return F.concat(F.lit(kind), *parts)

    def documents(kind: str, field: str, sums: DataFrame, amount: str) -> DataFrame:
        linked = links.select(*unit, F.col(field).alias("code"), F.lit(None).cast("decimal(29,2)").alias(amount))
        return (sums.unionByName(linked).where("code IS NOT NULL").groupBy(*unit, "code").agg(F.sum(amount).alias(amount))
                .withColumn("node", node(kind, "code")).withColumn("kind", F.lit(kind)))

    found = (documents("certificate", "CERTIFICAD", certified, "certified")
             .unionByName(documents("file", "EXPEDIENTE", spent, "accrued"), allowMissingColumns=True))
    edges = links.where("CERTIFICAD IS NOT NULL AND EXPEDIENTE IS NOT NULL").select(
        node("certificate", "CERTIFICAD").alias("a"), node("file", "EXPEDIENTE").alias("b"))
    code = {kind: F.when(F.col("kind") == kind, F.col("code")) for kind in ("certificate", "file")}
    cases = (found.join(connected_components(edges), "node", "left")
             .groupBy(*unit, F.coalesce("root", "node").alias("case")).agg(
                 F.min(code["certificate"]).alias("first_certificado"), F.min(code["file"]).alias("first_expediente"),
                 F.count(code["certificate"]).alias("certificates"), F.count(code["file"]).alias("files"),
                 F.sum("certified").cast(MONEY).alias("certified"), F.sum("accrued").cast(MONEY).alias("accrued")))
    zero = F.lit(0).cast(MONEY)
    return cases.select(F.col("ANO_EJE").alias("ano_eje"), F.col("SEC_EJEC").alias("sec_ejec"), "first_certificado", "first_expediente",
                        "certificates", "files", "certified", "accrued",
                        (F.coalesce("certified", zero) - F.coalesce("accrued", zero)).cast(DIFF).alias("balance"))
