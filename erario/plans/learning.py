"""Models over the extracts: generica from description, accrual forecast, supplier segments.

Features are built with DataFrame aggregations; training uses Spark ML
estimators, which fit from partitioned data without collecting it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (HashingTF, IndexToString, RegexTokenizer, StandardScaler,
                                StringIndexer, VectorAssembler)
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from erario.plans.reports import MONEY, PHASE_KEY, _with_generica, accrued
from erario.session import ensure_checkpoint_dir

CERT_PHASE = ["ANO_EJE", "SEC_EJEC", "CERTIFICAD", "SECUENCIA"]
# Held-out phases: certificates whose number ends in one of these digits.
HELD_OUT_DIGITS = ("0", "1")
HASHED_FEATURES = 1 << 14
# Weight of the lasso penalty: words that say little about the generica get no weight at all.
PENALTY = 0.05


def phase_labels(certificado_fase: DataFrame, certificado_meta: DataFrame,
                 clasificador: DataFrame) -> DataFrame:
    """Phases with a description and, when known, the generica holding most of their money."""
    phases = (certificado_fase.where(F.col("GLOSA").isNotNull())
              .groupBy(*CERT_PHASE).agg(F.min("GLOSA").alias("glosa")))
    per_code = certificado_meta.groupBy(*CERT_PHASE, "ID_CLASIFI").agg(
        F.sum("MONTO_NACI").alias("s"))
    totals = (_with_generica(per_code, clasificador).where(F.col("generica").isNotNull())
              .groupBy(*CERT_PHASE, "generica").agg(F.sum("s").alias("total")))
    best = Window.partitionBy(*CERT_PHASE).orderBy(F.col("total").desc_nulls_last(),
                                                   F.col("generica").asc())
    labels = (totals.withColumn("_k", F.row_number().over(best)).where(F.col("_k") == 1)
              .select(*CERT_PHASE, F.col("generica").alias("label")))
    return phases.join(labels, CERT_PHASE, "left")


def _text_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="label", outputCol="y"),
        RegexTokenizer(inputCol="glosa", outputCol="words", pattern="(?U)\\W+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="features", numFeatures=HASHED_FEATURES, binary=True),
        LogisticRegression(featuresCol="features", labelCol="y", family="multinomial",
                           regParam=PENALTY, elasticNetParam=1.0, maxIter=30),
    ])


def predict_generica_from_glosa(certificado_fase: DataFrame, certificado_meta: DataFrame,
                                clasificador: DataFrame) -> DataFrame:
    """Train a text classifier on labelled phases and predict the held-out ones.

    Words of the description are hashed to features of a multinomial logistic regression. Its
    intercepts carry the classes' shares and the penalty drops words without signal, so
    descriptions that say nothing get the most frequent generica.
    """
    ensure_checkpoint_dir(certificado_fase.sparkSession)
    labelled = (phase_labels(certificado_fase, certificado_meta, clasificador)
                .where(F.col("label").isNotNull()).checkpoint())
    held = F.substring(F.col("CERTIFICAD"), -1, 1).isin(*HELD_OUT_DIGITS)
    model = _text_pipeline().fit(labelled.where(~held))
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=model.stages[0].labels)
    # The held-out labels are left out: one that training never saw has no index.
    test = labelled.where(held).drop("label")
    return back.transform(model.transform(test)).select(
        F.col("ANO_EJE").alias("ano_eje"), F.col("SEC_EJEC").alias("sec_ejec"),
        F.col("CERTIFICAD").alias("certificado"), F.col("SECUENCIA").alias("secuencia"), "predicted")


def monthly_accrual(movements: DataFrame) -> DataFrame:
    """Accrued amount per unit, fiscal year and document month (current movements)."""
    return (accrued(movements, ["FECHA_DOC"]).where(F.col("FECHA_DOC").isNotNull()
                                     & F.col("ANO_EJE").rlike(r"^[0-9]{4}\z"))
            .groupBy("SEC_EJEC", F.col("ANO_EJE").cast("int").alias("year"),
                     F.month("FECHA_DOC").alias("month"))
            .agg(F.coalesce(F.sum("MONTO_NACI"), F.lit(0)).cast("double").alias("amount")))


def accrual_forecast_by_unit(movements: DataFrame) -> DataFrame:
    """Forecast each unit's remaining months of its latest fiscal year.

    For a unit whose latest year has data up to month m, each later month is
    forecast as the mean of that month over the unit's earlier years, scaled by
    how this year's total up to m compares with the earlier years' mean total
    up to m ('seasonal'). Without earlier years the forecast is this year's
    mean month so far ('run_rate').
    """
    ensure_checkpoint_dir(movements.sparkSession)
    monthly = monthly_accrual(movements).checkpoint()     # read five times below
    latest = monthly.groupBy("SEC_EJEC").agg(F.max("year").alias("year"))
    current = monthly.join(latest, ["SEC_EJEC", "year"])
    cut = current.groupBy("SEC_EJEC", "year").agg(F.max("month").alias("last_month"),
                                                  F.sum("amount").alias("ytd"))
    past = (monthly.join(latest.withColumnRenamed("year", "target"), "SEC_EJEC")
            .where(F.col("year") < F.col("target")))
    years = past.groupBy("SEC_EJEC").agg(F.countDistinct("year").alias("past_years"))
    past_cut = past.join(cut.select("SEC_EJEC", "last_month"), "SEC_EJEC")
    past_ytd = (past_cut.where(F.col("month") <= F.col("last_month"))
                .groupBy("SEC_EJEC").agg(F.sum("amount").alias("past_ytd_total")))
    season = past.groupBy("SEC_EJEC", "month").agg(F.sum("amount").alias("month_total"))
    months = F.sequence(F.col("last_month") + 1, F.lit(12))
    todo = (cut.where(F.col("last_month") < 12)
            .select("SEC_EJEC", "year", "last_month", "ytd", F.explode(months).alias("month")))
    joined = (todo.join(years, "SEC_EJEC", "left").join(past_ytd, "SEC_EJEC", "left")
              .join(season, ["SEC_EJEC", "month"], "left"))
    n = F.col("past_years")
    mean_month = F.coalesce(F.col("month_total"), F.lit(0.0)) / n
    mean_ytd = F.col("past_ytd_total") / n
    level = F.when(mean_ytd > 0, F.col("ytd") / mean_ytd).otherwise(F.lit(1.0))
    seasonal = n.isNotNull() & (n > 0)
    forecast = F.when(seasonal, mean_month * level).otherwise(F.col("ytd") / F.col("last_month"))
    return joined.select(
        F.format_string("%04d", F.col("year")).alias("ano_eje"), F.col("SEC_EJEC").alias("sec_ejec"),
        F.col("month").cast("int").alias("month"),
        F.round(forecast, 2).cast(MONEY).alias("forecast"),
        F.when(seasonal, F.lit("seasonal")).otherwise(F.lit("run_rate")).alias("method"))


SEGMENTS = 4


def supplier_features(movements: DataFrame, expediente_fase: DataFrame,
                      expediente_meta: DataFrame, clasificador: DataFrame) -> DataFrame:
    """Per supplier: accrued volume, movements, units served and expense-mix concentration."""
    per_phase = accrued(movements, []).groupBy(*PHASE_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.sum("MONTO_NACI").alias("s"))
    suppliers = expediente_fase.where(F.col("RUC").isNotNull()).select(*PHASE_KEY, "RUC").distinct()
    volume = (per_phase.join(suppliers, PHASE_KEY)
              .groupBy("RUC").agg(F.sum("s").alias("monto"), F.sum("n").alias("movements"),
                                  F.countDistinct("SEC_EJEC").alias("units")))
    lines = (expediente_meta.where((F.col("CICLO") == "G") & (F.col("FASE") == "D"))
             .groupBy(*PHASE_KEY, "ID_CLASIFI").agg(F.sum("MONTO_NACI").alias("s")))
    mix = (_with_generica(lines, clasificador).join(suppliers, PHASE_KEY)
           .groupBy("RUC", "generica").agg(F.sum("s").alias("g_amount")))
    top = Window.partitionBy("RUC").orderBy(F.col("g_amount").desc_nulls_last(),
                                            F.col("generica").asc_nulls_last())
    mix_total = mix.groupBy("RUC").agg(F.sum("g_amount").alias("mix_total"))
    top_mix = (mix.withColumn("_k", F.row_number().over(top)).where(F.col("_k") == 1)
               .join(mix_total, "RUC")
               .select("RUC", F.col("generica").alias("top_generica"),
                       F.when(F.col("mix_total") > 0, F.col("g_amount") / F.col("mix_total"))
                       .cast("double").alias("top_share")))
    return volume.join(top_mix, "RUC", "left")


def supplier_segmentation(movements: DataFrame, expediente_fase: DataFrame,
                          expediente_meta: DataFrame, clasificador: DataFrame,
                          segments: int = SEGMENTS, seed: int = 1) -> DataFrame:
    """K-means segments of suppliers on standardised volume, frequency, reach and mix."""
    feats = supplier_features(movements, expediente_fase, expediente_meta, clasificador)
    numeric = feats.select(
        "*",
        F.log1p(F.greatest(F.coalesce(F.col("monto").cast("double"), F.lit(0.0)), F.lit(0.0)))
        .alias("f_volume"),
        F.log1p(F.col("movements").cast("double")).alias("f_frequency"),
        F.log1p(F.col("units").cast("double")).alias("f_units"),
        F.coalesce("top_share", F.lit(0.0)).alias("f_mix"))
    ensure_checkpoint_dir(movements.sparkSession)
    numeric = numeric.checkpoint()       # k-means passes over the features many times
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["f_volume", "f_frequency", "f_units", "f_mix"],
                        outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=segments, seed=seed),
    ])
    model = pipeline.fit(numeric)
    return model.transform(numeric).select(
        F.col("RUC").alias("ruc"), F.col("segment").cast("int").alias("segment"),
        F.col("monto").cast(MONEY).alias("monto"), F.col("movements").cast("long").alias("movements"),
        F.col("units").cast("long").alias("units"), "top_generica",
        F.col("top_share").cast(T.DoubleType()).alias("top_share"))
