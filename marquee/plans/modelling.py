"""Profit models: features, split, fits, hold-out metrics and explanations.

Rows are the graded catalogue. Features are the twelve numeric columns, a
one-hot content-rating block and a 0/1 genre block, scaled by inverse
inter-quartile range and L1-normalised. Encoders and the scaler are fitted on
training rows only; the split is a seeded hash of the film id, so all copies
of a film land on one side whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, OneVsRest, RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from marquee.operators import evaluation, features
from marquee.operators.features import CATEGORY, MULTI, NUMERIC_FEATURES, PROFIT_FEATURES, FeatureColumns, FeatureLayout
from marquee.operators.positions import global_position
from marquee.operators.quantiles import values_at_ranks
from marquee.plans.catalog import graded_catalog, modelling_films
from marquee.session import path_exists, scratch_path
from marquee.sources.tables import Sources

SEED = 42
TEST_FRACTION = 0.2
GRADES = ["A", "B", "C", "D", "E"]


def modelling_table(spark: SparkSession, folder: str) -> DataFrame:
    """Graded rows with the binary label and the train/test side."""
    graded = graded_catalog(spark, folder).withColumn(
        "profitable", (F.col("revenue") > F.col("budget")).cast("int")
    )
    return features.assign_side(graded, "movie_id", SEED, TEST_FRACTION)


def train_test_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded, repeatable 80/20 side per film id."""
    return modelling_table(spark, folder).select("position", "movie_id", "side")


# ---------------------------------------------------------------------------
# Feature descriptions over the whole graded table


def genre_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Genre tokens with occurrences, films and slot, most frequent first."""
    return features.token_vocabulary(modelling_films(spark, folder, reused=True))


def genre_vocabulary_from(graded: DataFrame) -> DataFrame:
    """Genre tokens of graded rows with occurrences, films and slot."""
    return features.token_vocabulary(graded)


def genre_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Per graded row: the distinct vocabulary slots of its genres and the vocabulary width."""
    return genre_indicators_from(graded_catalog(spark, folder))


def genre_indicators_from(graded: DataFrame) -> DataFrame:
    """Per graded row: the distinct vocabulary slots of its genres and the vocabulary width."""
    vocabulary = features.token_vocabulary(graded)
    tokens = graded.select("position", F.explode(F.array_distinct(features.genre_tokens())).alias("token"))
    slots = tokens.join(vocabulary.select("token", "slot"), "token").groupBy("position").agg(F.array_sort(F.collect_list("slot")).alias("genre_slots"))
    return graded.select("position", "movie_id").join(slots, "position", "left").select(
        "position", "movie_id", F.coalesce("genre_slots", F.array().cast("array<int>")).alias("genre_slots"), F.lit(vocabulary.count()).cast("int").alias("width")
    )


def content_rating_index(spark: SparkSession, folder: str) -> DataFrame:
    """Content ratings with films, frequency index and one-hot slot."""
    return features.category_index(modelling_films(spark, folder))


def content_rating_index_from(graded: DataFrame) -> DataFrame:
    """Content ratings of graded rows with films, frequency index and one-hot slot."""
    return features.category_index(graded)


def grade_label_index(spark: SparkSession, folder: str) -> DataFrame:
    """Each grade's row count and its frequency-ordered label index."""
    return grade_label_index_from(graded_catalog(spark, folder))


def grade_label_index_from(graded: DataFrame) -> DataFrame:
    """Each grade's row count and its frequency-ordered label index."""
    idx = features.category_index(graded, "profit_grade")
    return idx.select("profit_grade", "films", F.col("category_index").cast("double").alias("label_index"))


def _indicator_slots(graded: DataFrame) -> tuple[DataFrame, int]:
    """(column, value, slot, films) of every content rating and genre slot, and the number of all slots."""
    first = len(NUMERIC_FEATURES)
    ratings = features.category_index(graded).filter(F.col("one_hot_slot").isNotNull())
    genres = features.token_vocabulary(graded)
    width = first + ratings.count()
    slots = ratings.select(F.lit(CATEGORY).alias("column"), F.col(CATEGORY).alias("value"), (F.col("one_hot_slot") + first).alias("slot"), "films")
    return slots.union(genres.select(F.lit(MULTI), "token", F.col("slot") + width, "films")), width + genres.count()


def _with_scale(quartiles: DataFrame) -> DataFrame:
    """Adds ``scale``, by which a feature is multiplied: the inverse of its quartile range, or 0 if that is empty."""
    return quartiles.withColumn("scale", F.when(F.col("q3") == F.col("q1"), F.lit(0.0)).otherwise(1.0 / (F.col("q3") - F.col("q1"))))


def numeric_quartiles(graded: DataFrame, exact: bool = True) -> DataFrame:
    """(slot, feature, q1, q3, scale) of the twelve numbers."""
    long = graded.select(F.posexplode(F.array(*[F.col(c).cast("double") for c in NUMERIC_FEATURES])).alias("slot", "value"))
    if exact:
        numeric = values_at_ranks(long, ["slot"], "value", {"q1": 0.25, "q3": 0.75})
    else:
        numeric = long.groupBy("slot").agg(
            F.percentile_approx("value", 0.25, 10_000).alias("q1"), F.percentile_approx("value", 0.75, 10_000).alias("q3")
        )
    names = F.array(*[F.lit(n) for n in NUMERIC_FEATURES])
    return _with_scale(numeric.select(F.col("slot").cast("int"), F.element_at(names, F.col("slot") + 1).alias("feature"), "q1", "q3"))


def _quartiles(graded: DataFrame, slots: DataFrame, exact: bool) -> DataFrame:
    """(slot, feature, q1, q3, scale) of every slot.

    An indicator's quartiles follow from the number of rows that have it, so only
    the twelve numbers of each row are looked at.
    """
    rows = graded.count()
    at = lambda p: (F.greatest(F.lit(1), F.ceil(F.lit(p) * rows)) > rows - F.col("films")).cast("double")
    indicators = slots.select(F.col("slot").cast("int"), F.concat("column", F.lit("="), "value").alias("feature"), at(0.25).alias("q1"), at(0.75).alias("q3"))
    return numeric_quartiles(graded, exact).union(_with_scale(indicators))


def feature_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact lower and upper quartile and scale of every feature slot."""
    return feature_quartiles_from(modelling_films(spark, folder, reused=True))


def feature_quartiles_from(graded: DataFrame, exact: bool = True) -> DataFrame:
    """Lower and upper quartile and scale of every feature slot of graded rows."""
    return _quartiles(graded, _indicator_slots(graded)[0], exact)


def feature_quartiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles (rank error about n/10000) and scale of every feature slot."""
    return feature_quartiles_from(modelling_films(spark, folder, reused=True), exact=False)


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each graded row's features scaled by inverse quartile range, then L1-normalised."""
    return feature_vectors_from(graded_catalog(spark, folder))


def feature_vectors_from(graded: DataFrame) -> DataFrame:
    """Each graded row's features scaled by inverse quartile range, then L1-normalised."""
    slots, width = _indicator_slots(graded)
    first = len(NUMERIC_FEATURES)
    quartiles = _quartiles(graded, slots, exact=True)
    scales = {r["slot"]: r["scale"] for r in quartiles.filter(F.col("slot") < first).collect()}
    numeric = F.array(*[F.col(c).cast("double") * scales.get(i, 0.0) for i, c in enumerate(NUMERIC_FEATURES)])
    # An indicator's quartiles are 0 or 1, so scaling leaves it as it is or removes it.
    kept = slots.join(quartiles.filter(F.col("scale") > 0).select("slot"), "slot")
    genres = F.transform(F.array_distinct(features.genre_tokens()), lambda t: F.struct(F.lit(MULTI).alias("column"), t.alias("value")))
    held = F.concat(F.array(F.struct(F.lit(CATEGORY).alias("column"), F.col(CATEGORY).alias("value"))), genres)
    found = graded.select("position", F.inline(held)).join(kept, ["column", "value"]).groupBy("position").agg(F.collect_list("slot").alias("_slots"))
    rows = graded.select("position", "profit_grade", numeric.alias("_numeric")).join(found, "position", "left")
    held = F.coalesce("_slots", F.array().cast("array<int>"))
    indicators = F.transform(F.sequence(F.lit(first), F.lit(width - 1)), lambda i: F.array_contains(held, i).cast("double"))
    scaled = F.concat("_numeric", indicators) if width > first else F.col("_numeric")
    l1 = F.aggregate("_numeric", F.size(held).cast("double"), lambda total, x: total + F.abs(x))
    return rows.withColumn("_l1", l1).select(
        "position", "profit_grade", F.transform(scaled, lambda x: F.when(F.col("_l1") > 0, x / F.col("_l1")).otherwise(x)).alias("features")
    )


# ---------------------------------------------------------------------------
# Fitting


@dataclass
class Fitted:
    features: PipelineModel
    layout: FeatureLayout
    model: object
    train_rows: int
    test: DataFrame
    columns: FeatureColumns = PROFIT_FEATURES


@dataclass
class Prepared:
    """Training rows of one split with feature stages fitted on them, shared by several models."""

    table: DataFrame
    train: DataFrame
    stages: PipelineModel
    layout: FeatureLayout
    rows: int
    columns: FeatureColumns

    def encoded(self, label: str | None = None) -> DataFrame:
        out = self.stages.transform(features.with_tokens(self.train, self.columns))
        return out if label is None else out.withColumn("label", F.col(label).cast("double"))

    def release(self) -> None:
        self.train.unpersist()


def prepare(table: DataFrame, label: str | None, columns: FeatureColumns = PROFIT_FEATURES) -> Prepared:
    """Fit the feature stages (and label index) on the training rows once; rows of a table that is not kept yet are kept."""
    train = table.filter(F.col("side") == "train")
    if not table.is_cached:
        train = train.persist(StorageLevel.MEMORY_AND_DISK)
    stages, layout = features.fit_features(train, label, columns)
    return Prepared(table, train, stages, layout, train.count(), columns)


def _fit_with(prepared: Prepared | None, table: DataFrame, label: str | None, fit) -> Fitted:
    own = prepared is None
    prep = prepare(table, label) if own else prepared
    model = fit(prep)
    if own:
        prep.release()
    return Fitted(prep.stages, prep.layout, model, prep.rows, prep.table.filter(F.col("side") == "test"), prep.columns)


def forest_grade(table: DataFrame, trees: int = 100, depth: int = 10, prepared: Prepared | None = None) -> Fitted:
    """The grade forest; ``prepared`` shares training rows, feature stages and the label with other models."""
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth, seed=SEED)
    return _fit_with(prepared, table, "profit_grade", lambda p: forest.fit(p.encoded()))


def one_vs_rest_grade(table: DataFrame, prepared: Prepared | None = None) -> Fitted:
    """One-vs-rest logistic regression on the grade, or on the label of ``prepared``."""
    base = LogisticRegression(featuresCol="features", labelCol="label", maxIter=20, tol=1e-6, fitIntercept=True, regParam=0.0)
    ovr = OneVsRest(classifier=base, featuresCol="features", labelCol="label")
    return _fit_with(prepared, table, "profit_grade", lambda p: ovr.fit(p.encoded()))


def with_predicted_grade(stages: PipelineModel, model, rows: DataFrame, columns: FeatureColumns = PROFIT_FEATURES) -> DataFrame:
    """Adds ``predicted_grade``. The label's own stage is left out, so labels that training never saw do no harm."""
    labels = stages.stages[-1].labels
    scored = model.transform(PipelineModel(stages.stages[:-1]).transform(features.with_tokens(rows, columns)))
    return scored.withColumn("predicted_grade", F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int") + 1))


def grade_predictions(fitted: Fitted, rows: DataFrame) -> DataFrame:
    return with_predicted_grade(fitted.features, fitted.model, rows, fitted.columns)


def save(fitted: Fitted, path: str | None) -> None:
    if path:
        fitted.features.write().save(f"{path}/features")
        fitted.model.write().save(f"{path}/model")


def forest_grade_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Held-out grade predictions of the 100-tree, depth-10 random forest (model saved)."""
    fitted = forest_grade(modelling_table(spark, folder))
    save(fitted, model_path or scratch_path(spark, "forest-grade-model"))
    return grade_predictions(fitted, fitted.test).select("position", "movie_id", "profit_grade", "predicted_grade")


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The forest's held-out predictions beside their labels and feature vectors, numbered by profit position."""
    fitted = forest_grade(modelling_table(spark, folder))
    labels = fitted.features.stages[-1].labels
    scored = grade_predictions(fitted, fitted.test).select(
        "position", "movie_id", "prediction",
        (F.array_position(F.array(*[F.lit(x) for x in labels]), F.col("profit_grade")) - 1).cast("double").alias("indexed_label"),
        vector_to_array("features").alias("normalized_features"),
    )
    numbered = global_position(scored, [F.col("position")], out="_row").frame
    return numbered.select((F.col("_row") + 1).alias("row_no"), "position", "movie_id", "prediction", "indexed_label", "normalized_features")


def logistic_grade_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Held-out grade predictions of one-vs-rest logistic regression (model saved)."""
    fitted = one_vs_rest_grade(modelling_table(spark, folder))
    save(fitted, model_path or scratch_path(spark, "logistic-grade-model"))
    return grade_predictions(fitted, fitted.test).select("position", "movie_id", "profit_grade", "predicted_grade")


def _grade_metrics(spark: SparkSession, name: str, fitted: Fitted) -> tuple:
    preds = grade_predictions(fitted, fitted.test).persist(StorageLevel.MEMORY_AND_DISK)
    rows = preds.count()
    acc = evaluation.accuracy(preds, label="profit_grade", prediction="predicted_grade")
    preds.unpersist()
    return (name, fitted.train_rows, rows, acc)


def grade_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out counts of each (true grade, predicted grade) pair for the grade forest.

    Shows which grades the forest confuses: with position-based grades,
    neighbouring bands are expected to mix more than distant ones.
    """
    fitted = forest_grade(modelling_table(spark, folder))
    preds = grade_predictions(fitted, fitted.test)
    return preds.groupBy("profit_grade", "predicted_grade").agg(F.count(F.lit(1)).alias("films"))


def grade_experiment(spark: SparkSession, folder: str, output_path: str | None = None, model_path: str | None = None) -> DataFrame:
    """Forest and one-vs-rest logistic regression on the profit grade, with hold-out accuracy."""
    table = modelling_table(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    prepared = prepare(table, "profit_grade")
    forest = forest_grade(table, prepared=prepared)
    ovr = one_vs_rest_grade(table, prepared=prepared)
    prepared.release()
    root = model_path or scratch_path(spark, "grade-experiment")
    save(forest, f"{root}/forest")
    save(ovr, f"{root}/one_vs_rest")
    rows = [_grade_metrics(spark, "forest", forest), _grade_metrics(spark, "one_vs_rest", ovr)]
    table.unpersist()
    out = spark.createDataFrame(rows, "model string, train_rows bigint, test_rows bigint, accuracy double")
    if output_path:
        out.write.parquet(output_path)
    return out


def _importance_table(spark: SparkSession, fitted: Fitted) -> DataFrame:
    """One row per feature slot of a fitted forest: importance, per-column sum and rank.

    The table has one row per slot (a few dozen), so the unpartitioned
    windows here run over a bounded input.
    """
    from pyspark.sql import Window

    weights = fitted.model.featureImportances.toArray().tolist()
    rows = list(zip(fitted.layout.names, fitted.layout.sources, [float(w) for w in weights]))
    table = spark.createDataFrame(rows, "feature string, source_column string, importance double")
    per_column = F.sum("importance").over(Window.partitionBy("source_column"))
    rank = F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("feature").asc()))
    return table.select("feature", "source_column", "importance", per_column.alias("column_importance"), rank.cast("int").alias("rank"))


def grade_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Every slot of the grade forest ranked by importance, with per-column sums."""
    return _importance_table(spark, forest_grade(modelling_table(spark, folder)))


def profit_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Every slot of the binary profit forest ranked by importance, with per-column sums.

    Set beside the grade forest's ranking, it shows whether the same inputs
    drive plain profitability and the size of the profit.
    """
    return _importance_table(spark, _binary_fit(modelling_table(spark, folder), "forest"))


# ---------------------------------------------------------------------------
# Binary profit models


def _binary_fit(table: DataFrame, kind: str, prepared: Prepared | None = None) -> Fitted:
    """The binary profit model of ``kind`` ('forest' or 'logistic')."""
    if kind == "forest":
        est = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=20, maxDepth=10, seed=SEED)
    else:
        est = LogisticRegression(featuresCol="features", labelCol="label", maxIter=20, tol=1e-6, fitIntercept=True,
                                 regParam=0.0, family="binomial")
    return _fit_with(prepared, table, None, lambda p: est.fit(p.encoded("profitable")))


def _binary_scores(fitted: Fitted, rows: DataFrame) -> DataFrame:
    encoded = fitted.features.transform(features.with_tokens(rows))
    scored = fitted.model.transform(encoded)
    prob = vector_to_array("probability")[1]
    return scored.withColumn("probability", prob).withColumn("prediction", (F.col("probability") > 0.5).cast("int"))


def forest_profit_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Held-out profit scores of the 20-tree random forest (model saved)."""
    fitted = _binary_fit(modelling_table(spark, folder), "forest")
    save(fitted, model_path or scratch_path(spark, "forest-profit-model"))
    return _binary_scores(fitted, fitted.test).select("position", "movie_id", "profitable", "prediction", "probability")


def logistic_profit_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Held-out profit scores of binomial logistic regression (model saved)."""
    fitted = _binary_fit(modelling_table(spark, folder), "logistic")
    save(fitted, model_path or scratch_path(spark, "logistic-profit-model"))
    return _binary_scores(fitted, fitted.test).select("position", "movie_id", "profitable", "prediction", "probability")


def _binary_metrics(name: str, fitted: Fitted) -> tuple:
    scored = _binary_scores(fitted, fitted.test).persist(StorageLevel.MEMORY_AND_DISK)
    counts = scored.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("profitable") == 1).alias("p")).first()
    hard = evaluation.balanced_hard_auc(scored, "profitable", "prediction")
    soft = evaluation.roc_area(scored, "profitable", "probability")
    scored.unpersist()
    return (name, counts["n"], counts["p"], hard, soft)


def profit_experiment(spark: SparkSession, folder: str, output_path: str | None = None, model_path: str | None = None) -> DataFrame:
    """Forest and logistic regression predicting profit, with hard and score ROC areas."""
    table = modelling_table(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    prepared = prepare(table, None)
    forest = _binary_fit(table, "forest", prepared)
    logistic = _binary_fit(table, "logistic", prepared)
    prepared.release()
    root = model_path or scratch_path(spark, "profit-experiment")
    save(forest, f"{root}/forest")
    save(logistic, f"{root}/logistic")
    rows = [_binary_metrics("forest", forest), _binary_metrics("logistic", logistic)]
    table.unpersist()
    out = spark.createDataFrame(rows, "model string, test_rows bigint, positives bigint, auc_hard double, auc_score double")
    if output_path:
        out.write.parquet(output_path)
    return out


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """All four models' hold-out figures side by side, on one split."""
    table = modelling_table(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    graded = prepare(table, "profit_grade")
    grade = [_grade_metrics(spark, "forest", forest_grade(table, prepared=graded)),
             _grade_metrics(spark, "one_vs_rest", one_vs_rest_grade(table, prepared=graded))]
    graded.release()
    plain = prepare(table, None)
    binary = [_binary_metrics("forest", _binary_fit(table, "forest", plain)),
              _binary_metrics("logistic", _binary_fit(table, "logistic", plain))]
    plain.release()
    table.unpersist()
    rows = [("grade", m, "accuracy", acc, n) for m, _, n, acc in grade]
    for m, n, _, hard, soft in binary:
        rows += [("profitable", m, "auc_hard", hard, n), ("profitable", m, "auc_score", soft, n)]
    return spark.createDataFrame(rows, "task string, model string, metric string, value double, test_rows bigint")


def single_feature_auc(spark: SparkSession, folder: str) -> DataFrame:
    """ROC area of each numeric feature alone against the profit label."""
    return single_feature_auc_from(modelling_films(spark, folder, reused=True))


def single_feature_auc_from(graded: DataFrame) -> DataFrame:
    """ROC area of each numeric feature alone against the profit label, over graded rows."""
    spark = graded.sparkSession
    table = graded.withColumn("profitable", (F.col("revenue") > F.col("budget")).cast("int"))
    table = table.select("profitable", *NUMERIC_FEATURES).persist(StorageLevel.MEMORY_AND_DISK)
    counts = table.agg(F.count_if(F.col("profitable") == 1).alias("p"), F.count_if(F.col("profitable") == 0).alias("n")).first()
    rows = [(f, counts["p"], counts["n"], evaluation.roc_area(table, "profitable", f)) for f in NUMERIC_FEATURES]
    table.unpersist()
    return spark.createDataFrame(rows, "feature string, positives bigint, negatives bigint, auc double")


def class_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Per held-out film and grade: the multinomial logistic model's probability."""
    table = modelling_table(spark, folder)
    multinomial = LogisticRegression(featuresCol="features", labelCol="label", maxIter=20, tol=1e-6, fitIntercept=True,
                                     regParam=0.0, family="multinomial")
    fitted = _fit_with(None, table, "profit_grade", lambda p: multinomial.fit(p.encoded()))
    model, stages = fitted.model, fitted.features
    labels = stages.stages[-1].labels
    scored = model.transform(stages.transform(features.with_tokens(table.filter(F.col("side") == "test"))))
    names = F.array(*[F.lit(x) for x in labels])
    return scored.select("position", "movie_id", F.posexplode(vector_to_array("probability")).alias("_i", "probability")).select(
        "position", "movie_id", F.element_at(names, F.col("_i") + 1).alias("grade"), "probability"
    )


def release_grade_model(spark: SparkSession, path: str, graded: Callable[[], DataFrame]) -> tuple[PipelineModel, RandomForestClassificationModel]:
    """Feature stages and grade forest saved under ``path``; fitted on the rows of ``graded`` and saved there if there are none."""
    if not (path_exists(spark, f"{path}/features/metadata") and path_exists(spark, f"{path}/model/metadata")):
        save(forest_grade(graded().filter("status = 'Released'").withColumn("side", F.lit("train"))), path)
    return PipelineModel.load(f"{path}/features"), RandomForestClassificationModel.load(f"{path}/model")


def graded_with_status(spark: SparkSession, folder: str) -> DataFrame:
    """The graded catalogue and each film's release status."""
    status = Sources(spark, folder).movies().select(F.col("id").try_cast("bigint").alias("movie_id"), "status")
    return graded_catalog(spark, folder).join(status, "movie_id")


def score_new_movies(spark: SparkSession, folder: str, model_path: str | None = None, output_path: str | None = None) -> DataFrame:
    """Grade predictions for unreleased films from the forest trained on released films.

    A model saved under ``model_path`` is used as it is; otherwise one is fitted and saved there.
    """
    graded = graded_with_status(spark, folder)
    stages, forest = release_grade_model(spark, model_path or scratch_path(spark, "release-grade-model"), lambda: graded)
    pending = graded.filter(F.coalesce(F.col("status"), F.lit("")) != "Released")
    out = with_predicted_grade(stages, forest, pending).select("movie_id", "movie_imdb_link", "predicted_grade")
    if output_path:
        out.write.parquet(output_path)
    return out
