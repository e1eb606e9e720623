"""Which factors raise or lower a film's odds of making a profit.

A logistic regression with a small ridge penalty, whose optimum is unique. Its
numeric factors are scaled by their quartile range. Ratings and genres enter as
0/1 indicators, however rare they are, so each has an effect of its own.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from marquee.operators.features import CATEGORY, MULTI, NUMERIC_FEATURES, genre_tokens, vocabulary_list
from marquee.plans.catalog import modelling_films
from marquee.plans.modelling import numeric_quartiles
from marquee.session import scratch_path


def factor_effects(films: DataFrame, penalty: float = 0.005, model_path: str | None = None) -> DataFrame:
    """(feature, films, odds_ratio) of every factor: the rows where it is not 0, and the change of the odds by one unit of it.

    The model minimises the mean log loss plus ``penalty`` times the sum of the
    squared coefficients, the intercept's left out. The fitted stages and model
    are saved under ``model_path``. Without rows, every number has no effect.
    """
    spark = films.sparkSession
    films = films.withColumn("label", (F.col("revenue") > F.col("budget")).cast("double")).persist(StorageLevel.MEMORY_AND_DISK)
    scales = {r["feature"]: r["scale"] for r in numeric_quartiles(films).collect()}
    ratings = [r[0] for r in films.select(CATEGORY).distinct().orderBy(CATEGORY).collect()]
    genres = vocabulary_list(films)
    names = NUMERIC_FEATURES + [f"{CATEGORY}={x}" for x in ratings] + [f"{MULTI}={x}" for x in genres]
    if not ratings:
        films.unpersist()
        return spark.createDataFrame([(name, 0, 1.0) for name in names], "feature string, films bigint, odds_ratio double")

    rows = films.select(
        "label", *[(F.col(c) * F.lit(scales[c])).alias(c) for c in NUMERIC_FEATURES], F.array(CATEGORY).alias("_rating"), genre_tokens().alias("_genres")
    )
    encoder = Pipeline(stages=[
        CountVectorizerModel.from_vocabulary(ratings, inputCol="_rating", outputCol="_ratings", binary=True),
        CountVectorizerModel.from_vocabulary(genres, inputCol="_genres", outputCol="_tokens", binary=True),
        VectorAssembler(inputCols=[*NUMERIC_FEATURES, "_ratings", "_tokens"], outputCol="features"),
        # MLlib halves the penalty.
        LogisticRegression(regParam=2 * penalty, elasticNetParam=0.0, standardization=False, maxIter=1000, tol=1e-10, family="binomial"),
    ])
    fitted = encoder.fit(rows)
    fitted.write().save(model_path or scratch_path(spark, "profit-factor-effects"))
    held = fitted.transform(rows).select(Summarizer.numNonZeros(F.col("features"))).first()[0]
    films.unpersist()
    effects = [(name, int(n), math.exp(c)) for name, n, c in zip(names, held, fitted.stages[-1].coefficients.toArray().tolist(), strict=True)]
    return spark.createDataFrame(effects, "feature string, films bigint, odds_ratio double")


def profit_factor_effects(spark: SparkSession, folder: str, output_path: str | None = None, model_path: str | None = None) -> DataFrame:
    """Which factors raise or lower a film's odds of making a profit, and by how much. The table and the model are saved."""
    effects = factor_effects(modelling_films(spark, folder), model_path=model_path)
    effects.write.parquet(output_path or scratch_path(spark, "profit-factor-effects"))
    return effects
