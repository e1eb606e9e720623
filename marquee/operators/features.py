"""Feature encoding for the profit models.

Vocabularies and category indices are computed with Spark aggregations (their
size is the number of distinct categories), then handed to MLlib stages, so the slot order is fixed by
a documented rule instead of partition-dependent tie breaking.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    CountVectorizerModel,
    Normalizer,
    OneHotEncoder,
    RobustScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import text
from marquee.functions.rows import row_digest
from marquee.operators.positions import global_position

# The twelve numeric model features, in vector order.
NUMERIC_FEATURES = [
    "vote_average", "popularity", "release_year", "release_month", "cast_number",
    "first_cast_gender", "second_cast_gender", "num_voted_users", "cast_total_facebook_likes",
    "num_user_for_reviews", "budget", "imdb_score",
]

CATEGORY = "content_rating"
MULTI = "genres"

#: Stands for a missing category; no real text starts with this character.
MISSING = "\u0000missing"


@dataclass(frozen=True)
class FeatureColumns:
    """The columns that make the feature vector: numbers, categories and '|'-delimited lists.

    A number in ``nullable`` counts as 0 where it is missing and has a second
    slot that says so. Columns in ``unscaled`` keep their values when the others
    are divided by their quartile range, which would turn the slot of a rare or
    very common category into 0; their slots come last.
    """

    numeric: tuple[str, ...] = tuple(NUMERIC_FEATURES)
    categories: tuple[str, ...] = (CATEGORY,)
    lists: tuple[str, ...] = (MULTI,)
    nullable: tuple[str, ...] = ()
    unscaled: tuple[str, ...] = ()


#: The features of the profit models.
PROFIT_FEATURES = FeatureColumns()


def genre_tokens(col: str = MULTI):
    """Genre text split on '|', empty tokens kept."""
    return text.split_multivalue(col)


def token_vocabulary(rows: DataFrame, col: str = MULTI) -> DataFrame:
    """Per token: occurrences (all appearances), films (rows holding it) and slot.

    Slots order tokens by occurrences descending, then token ascending.
    """
    tokens = rows.select(genre_tokens(col).alias("_tokens")).filter(F.col("_tokens").isNotNull())
    occurrences = tokens.select(F.explode("_tokens").alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    films = tokens.select(F.explode(F.array_distinct("_tokens")).alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("films")
    )
    order = [F.col("occurrences").desc(), F.col("token").asc()]
    ranked = global_position(occurrences.join(films, "token"), order, out="slot").frame
    return ranked.select("token", "occurrences", "films", F.col("slot").cast("int"))


def vocabulary_list(rows: DataFrame, col: str = MULTI) -> list[str]:
    """The tokens in slot order (the feature encoders need them as a list)."""
    tokens = rows.select(F.explode(genre_tokens(col)).alias("token")).groupBy("token").count()
    return [r["token"] for r in tokens.orderBy(F.desc("count"), "token").collect()]


def category_index(rows: DataFrame, col: str = CATEGORY) -> DataFrame:
    """Per category: films, 0-based index by films descending then text, and one-hot slot."""
    counts = rows.groupBy(col).agg(F.count(F.lit(1)).alias("films")).filter(F.col(col).isNotNull())
    order = [F.col("films").desc(), F.col(col).asc()]
    indexed = counts.withColumn("category_index", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))
    k = F.count(F.lit(1)).over(Window.partitionBy(F.lit(0)))
    return indexed.withColumn(
        "one_hot_slot", F.when(F.col("category_index") < k - 1, F.col("category_index")).cast("int")
    ).select(col, "films", "category_index", "one_hot_slot")


@dataclass
class FeatureLayout:
    """Names of the feature slots and the input column of each."""

    names: list[str] = field(default_factory=list)
    sources: list[str] = field(default_factory=list)

    def add(self, source: str, names: list[str]) -> None:
        self.names += names
        self.sources += [source] * len(names)


def with_tokens(rows: DataFrame, columns: FeatureColumns = PROFIT_FEATURES) -> DataFrame:
    """Add the columns that the encoders read."""
    no_tokens = F.array().cast("array<string>")
    return rows.withColumns(
        {f"_known_{c}": F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in columns.nullable}
        | {f"_missing_{c}": F.col(c).isNull().cast("double") for c in columns.nullable}
        | {f"_text_{c}": F.coalesce(F.col(c).cast("string"), F.lit(MISSING)) for c in columns.categories}
        | {f"_tokens_{c}": F.coalesce(genre_tokens(c), no_tokens) for c in columns.lists}
    )


def fit_features(train: DataFrame, label: str | None = "profit_grade", columns: FeatureColumns = PROFIT_FEATURES) -> tuple[PipelineModel, FeatureLayout]:
    """Stages from raw columns to scaled, L1-normalised ``features``, fitted on training rows only.

    The category indexers keep unseen values in an extra index that the one-hot
    encoders drop, so an unseen value gives all-zero slots; unseen tokens are
    ignored by the fixed vocabularies.
    """
    stages, inputs, vocabularies = [], {}, {}
    for c in columns.numeric:
        inputs[c] = [f"_known_{c}", f"_missing_{c}"] if c in columns.nullable else [c]
    for c in columns.categories:
        stages.append(StringIndexer(inputCol=f"_text_{c}", outputCol=f"_index_{c}", handleInvalid="keep", stringOrderType="frequencyDesc"))
        stages.append(OneHotEncoder(inputCol=f"_index_{c}", outputCol=f"_vector_{c}", dropLast=True))
        inputs[c] = [f"_vector_{c}"]
    for c in columns.lists:
        vocabularies[c] = vocabulary_list(train, c) or [""]
        stages.append(CountVectorizerModel.from_vocabulary(vocabularies[c], inputCol=f"_tokens_{c}", outputCol=f"_vector_{c}", binary=True))
        inputs[c] = [f"_vector_{c}"]
    scaled = [c for c in inputs if c not in columns.unscaled]
    rest = [c for c in inputs if c in columns.unscaled]
    stages += [
        VectorAssembler(inputCols=[x for c in scaled for x in inputs[c]], outputCol="_assembled", handleInvalid="error"),
        RobustScaler(inputCol="_assembled", outputCol="_scaled", withScaling=True, withCentering=False, lower=0.25, upper=0.75),
    ]
    if rest:
        stages.append(VectorAssembler(inputCols=["_scaled", *[x for c in rest for x in inputs[c]]], outputCol="_whole", handleInvalid="error"))
    stages.append(Normalizer(inputCol="_whole" if rest else "_scaled", outputCol="features", p=1.0))
    if label is not None:
        stages.append(StringIndexer(inputCol=label, outputCol="label", stringOrderType="frequencyDesc"))
    fitted = Pipeline(stages=stages).fit(with_tokens(train, columns))

    labels = {c: list(fitted.stages[2 * i].labels) for i, c in enumerate(columns.categories)}
    layout = FeatureLayout()
    for c in scaled + rest:
        if c in columns.numeric:
            layout.add(c, [c, f"{c}={MISSING[1:]}"][: len(inputs[c])])
        else:
            layout.add(c, [f"{c}={x.removeprefix(MISSING[0])}" for x in labels.get(c) or vocabularies[c]])
    return fitted, layout


def seeded_unit(seed: int, key) -> F.Column:
    """A repeatable uniform number in [0, 1) from (seed, key) via md5, independent of partitioning."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string") if isinstance(key, str) else key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def assign_side(rows: DataFrame, key: str | None = "movie_id", seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """Add ``side``: 'test' for about ``test_fraction`` of keys, else 'train'; all rows of a key agree.

    Without a key the whole row decides, so repeated rows share a side.
    """
    unit = seeded_unit(seed, row_digest(rows.columns) if key is None else key)
    return rows.withColumn("side", F.when(unit < test_fraction, "test").otherwise("train"))
