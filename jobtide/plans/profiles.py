"""Typical role profiles: postings grouped by the technologies they ask for."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def role_profiles(df: DataFrame, folder: str, row_key: str = "master_seq", tech_col: str = "technologies",
                  profiles: int = 6, starts: int = 4, seed: int = 7) -> DataFrame:
    """``row_key, profile, typical`` for every row with a technology list.

    Rows go to the nearest of ``profiles`` k-means centres over the technologies they
    name, the best of several ``starts``. ``typical`` lists what at least half of a
    profile's rows name. Equal lists are learnt from once, weighted by their rows.
    Rows' lists are kept in ``folder``, a shared folder, so that each is made once. The driver holds the dictionary's
    terms and one share per profile and term.
    """
    spark = df.sparkSession
    rows = df.where(F.col(tech_col).isNotNull()).select(row_key, F.array_sort(F.array_distinct(tech_col)).alias("techs"))
    rows.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    path = f"{folder}/technology-lists"
    rows.groupBy("techs").agg(F.count(F.lit(1)).alias("n")).write.parquet(path)
    lists = spark.read.parquet(path)
    terms = sorted(r[0] for r in lists.select(F.explode("techs")).distinct().collect())
    groups = min(profiles, lists.count())

    def placed(of: DataFrame) -> DataFrame:
        if groups < 2:
            return of.withColumn("centre", F.lit(0))
        return model.transform(named.transform(of)).drop("named")

    if groups > 1:
        # Sparse vectors: a list names a few of the dictionary's terms.
        named = CountVectorizerModel.from_vocabulary(terms, inputCol="techs", outputCol="named").setBinary(True)
        points = named.transform(lists).select("named", F.col("n").cast("double").alias("n"))
        learner = KMeans(k=groups, featuresCol="named", predictionCol="centre", weightCol="n", initMode="random", maxIter=100, tol=0.0)
        model = min((learner.setSeed(seed + i).fit(points) for i in range(starts)), key=lambda m: m.summary.trainingCost)
    sizes = placed(lists).groupBy("centre").agg(F.sum("n").alias("size"))
    half = (placed(lists).select("centre", "n", F.explode("techs").alias("tech")).groupBy("centre", "tech").agg(F.sum("n").alias("n"))
            .join(sizes, "centre").where("2 * n >= size").groupBy("centre").agg(F.sort_array(F.collect_list("tech")).alias("typical")))
    typical = {r.centre: r.typical or [] for r in sizes.join(half, "centre", "left").collect()}
    about = spark.createDataFrame([(c, i + 1, typical[c]) for i, c in enumerate(sorted(typical))],
                                  "centre int, profile int, typical array<string>")
    return placed(rows).join(F.broadcast(about), "centre").select(row_key, "profile", "typical")
