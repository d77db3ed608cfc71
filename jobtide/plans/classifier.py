"""Seniority-level classifier: learn ``job_level`` from the training table to fill missing levels.

Features are the posting's technologies (binary hashed term vector), search
term, board code, company tier and remote flag; the model is a multinomial
logistic regression fitted on the rows whose level is known. Everything runs
as a Spark ML pipeline: hashing needs no vocabulary pass, the categorical
indexers see only the distinct values of low-cardinality columns, and the
optimiser works on distributed aggregates of the training rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABEL = "job_level"
NUM_TECH_FEATURES = 1 << 12


def _prepared(df: DataFrame) -> DataFrame:
    cols = df.columns
    out = df.withColumns({
        "f_tech": F.coalesce(F.col("technologies"), F.array().cast("array<string>")) if "technologies" in cols
        else F.array().cast("array<string>"),
        "f_query": F.coalesce(F.col("search_query"), F.lit("?")) if "search_query" in cols else F.lit("?"),
        "f_site": F.coalesce(F.col("site_code"), F.lit(-1)).cast("string") if "site_code" in cols else F.lit("?"),
        "f_tier": F.coalesce(F.col("company_tier"), F.lit(1)).cast("string") if "company_tier" in cols else F.lit("?"),
        "f_remote": (F.when(F.col("is_remote"), 1.0).when(~F.col("is_remote"), 0.0).otherwise(0.5)
                     if "is_remote" in cols else F.lit(0.5)),
    })
    return out


def level_pipeline(max_iter: int = 50, reg: float = 0.01) -> Pipeline:
    cats = ["f_query", "f_site", "f_tier"]
    return Pipeline(stages=[
        StringIndexer(inputCol=LABEL, outputCol="label", handleInvalid="skip"),
        *[StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in cats],
        OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats],
                      handleInvalid="keep"),
        HashingTF(inputCol="f_tech", outputCol="f_tech_v", numFeatures=NUM_TECH_FEATURES, binary=True),
        VectorAssembler(inputCols=["f_tech_v", *[f"{c}_v" for c in cats], "f_remote"], outputCol="features"),
        LogisticRegression(family="multinomial", maxIter=max_iter, regParam=reg, featuresCol="features",
                           labelCol="label", predictionCol="pred_index"),
    ])


def fit_level_model(training: DataFrame, **kw) -> PipelineModel:
    known = _prepared(training.where(F.col(LABEL).isNotNull()))
    return level_pipeline(**kw).fit(known)


def predict_levels(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``predicted_level`` (and keep the known level) for every row."""
    labels = model.stages[0].labels
    scored = model.transform(_prepared(rows).withColumn(LABEL, F.coalesce(F.col(LABEL), F.lit(labels[0]))))
    named = IndexToString(inputCol="pred_index", outputCol="predicted_level", labels=labels).transform(scored)
    return named.drop("f_tech", "f_query", "f_site", "f_tier", "f_remote", "label", "features", "rawPrediction",
                      "probability", "pred_index", "f_query_i", "f_site_i", "f_tier_i", "f_query_v", "f_site_v",
                      "f_tier_v", "f_tech_v")


def fill_levels(training: DataFrame, seed: int = 5, holdout: float = 0.2):
    """Fit on known levels (holding out a share to measure accuracy) and fill the missing ones.

    Returns ``(filled, accuracy)``: ``filled`` has ``master_seq, job_level,
    predicted_level, level_filled`` for every row; ``accuracy`` is measured on
    the held-out known rows (None when there are none).
    """
    if LABEL not in training.columns:
        training = training.withColumn(LABEL, F.lit(None).cast("string"))
    known = training.where(F.col(LABEL).isNotNull())
    train, test = known.randomSplit([1 - holdout, holdout], seed=seed)
    if train.isEmpty():
        none = F.lit(None).cast("string")
        return training.select("master_seq", LABEL, none.alias("predicted_level"), F.col(LABEL).alias("level_filled")), None
    model = fit_level_model(train)
    held = predict_levels(model, test)
    acc_row = held.agg(F.avg((F.col("predicted_level") == F.col(LABEL)).cast("double")).alias("a")).first()
    original = training.select("master_seq", F.col(LABEL).alias("__known"))
    preds = predict_levels(model, training).select("master_seq", "predicted_level")
    filled = (original.join(preds, "master_seq")
              .select("master_seq", F.col("__known").alias(LABEL), "predicted_level",
                      F.coalesce("__known", "predicted_level").alias("level_filled")))
    return filled, acc_row.a
