"""Learned jobs: predict a review's sentiment label and score from its text and stars.

Examples are final reviews matched to their accepted labels. Reviews whose numeric id
ends in 0 or 1 are held out for evaluation; the rest train. Features: hashed TF-IDF of
word unigrams and bigrams of the review text, the star rating on a 0–1 scale of its
platform, one-hot star buckets on a five-star scale, and a platform indicator. Training runs on Spark ML (distributed L-BFGS);
the fitted pipeline is saved for scoring new reviews.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, NGram, RegexTokenizer, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.feature import IndexToString
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlink.operators.relational import count_rows_if
from feedlink.plans import rules as R
from feedlink.plans.model import RestaurantModel
from feedlink.session import materialize, scratch_dir

HASH_FEATURES = 1 << 14

_STAR_BUCKETS = [1, 2, 3, 4, 5]
_STARS5 = (f"round(rating / CASE WHEN startswith(rating_id, '{R.SECONDARY_REVIEW_PREFIX}') "
           "THEN 2.0 ELSE 1.0 END)")
_PREPARE = (
    "SELECT *, coalesce(feedback, '') AS _text, "
    f"CAST(startswith(rating_id, '{R.SECONDARY_REVIEW_PREFIX}') AS DOUBLE) AS _is_b, "
    f"rating / CASE WHEN startswith(rating_id, '{R.SECONDARY_REVIEW_PREFIX}') THEN 10.0 ELSE 5.0 END AS _stars, "
    + ", ".join(f"CAST(coalesce({_STARS5} = {k}, false) AS DOUBLE) AS _star{k}" for k in _STAR_BUCKETS)
    + " FROM __THIS__")
_STAR_COLUMNS = ["_stars", "_is_b"] + [f"_star{k}" for k in _STAR_BUCKETS]


def _count_stages() -> list:
    """From a review to its word and bigram counts, ``_counts``, and its stars. Nothing here is learned."""
    return [
        SQLTransformer(statement=_PREPARE),
        RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"(?U)[^\w]+", toLowercase=True),
        NGram(n=2, inputCol="_words", outputCol="_bigrams"),
        HashingTF(inputCol="_words", outputCol="_tf1", numFeatures=HASH_FEATURES),
        HashingTF(inputCol="_bigrams", outputCol="_tf2", numFeatures=HASH_FEATURES),
        VectorAssembler(inputCols=["_tf1", "_tf2"], outputCol="_counts"),
    ]


def _weight_stages() -> list:
    return [
        IDF(inputCol="_counts", outputCol="_weights", minDocFreq=2),
        VectorAssembler(inputCols=["_weights", *_STAR_COLUMNS], outputCol="features", handleInvalid="keep"),
    ]


def fit_on_reviews(train: DataFrame, target: str, learner) -> PipelineModel:
    """Fit ``learner`` to ``target``; the result takes reviews as they are.

    Fitting reads its examples several times, so their texts are split and counted once and the counts stored."""
    counting = PipelineModel(stages=_count_stages())
    counted = materialize(counting.transform(train).select("_counts", *_STAR_COLUMNS, target), "term-counts")
    fitted = Pipeline(stages=_weight_stages() + [learner]).fit(counted)
    return PipelineModel(stages=counting.stages + fitted.stages)


def held_out(rating_id_col: str = "rating_id"):
    """Reviews whose numeric id (digits after the prefix) ends in 0 or 1."""
    digits = F.regexp_extract(F.col(rating_id_col), r"([0-9]+)$", 1)
    return F.substring(digits, -1, 1).isin("0", "1")


def labelled_examples(m: RestaurantModel, require: str) -> DataFrame:
    """Final reviews with exactly one label carrying a non-null ``require`` column."""
    labels = m.accepted_labels.where(F.col(require).isNotNull()).select("rating_id", "label", "rating_label")
    single = (labels.groupBy("rating_id")
              .agg(F.count(F.lit(1)).alias("_n"), F.first("label").alias("label"),
                   F.first("rating_label").alias("rating_label"))
              .where(F.col("_n") == 1).drop("_n"))
    examples = m.final_reviews.select("rating_id", "feedback", "rating").join(single, "rating_id")
    # Training makes many passes (IDF fits, optimiser iterations): materialise the
    # examples once in the shared checkpoint folder instead of re-deriving them per pass.
    return materialize(examples, "labelled-examples")


def train_label_classifier(train: DataFrame) -> PipelineModel:
    """Multinomial logistic regression; the saved pipeline maps text and stars to a label."""
    indexer = StringIndexer(inputCol="label", outputCol="_y").fit(train)
    lr = LogisticRegression(featuresCol="features", labelCol="_y", predictionCol="_pred",
                            maxIter=40, regParam=0.3, family="multinomial")
    fitted = fit_on_reviews(indexer.transform(train), "_y", lr)
    decode = IndexToString(inputCol="_pred", outputCol="predicted", labels=indexer.labels)
    return PipelineModel(stages=fitted.stages + [decode])


def train_score_regressor(train: DataFrame) -> PipelineModel:
    lr = LinearRegression(featuresCol="features", labelCol="rating_label", predictionCol="predicted",
                          maxIter=40, regParam=0.05, elasticNetParam=0.0)
    return fit_on_reviews(train, "rating_label", lr)


def sentiment_label_classifier(m: RestaurantModel, model_path: str | None = None) -> DataFrame:
    examples = labelled_examples(m, "label")
    train, test = examples.where(~held_out()), examples.where(held_out())
    model = train_label_classifier(train)
    if model_path:
        model.write().overwrite().save(model_path)
    return model.transform(test).select("rating_id", "label", "predicted")


def re_rating_regressor(m: RestaurantModel, model_path: str | None = None) -> DataFrame:
    examples = labelled_examples(m, "rating_label")
    train, test = examples.where(~held_out()), examples.where(held_out())
    model = train_score_regressor(train)
    if model_path:
        model.write().overwrite().save(model_path)
    return model.transform(test).select("rating_id", "rating_label", F.col("predicted").cast("double"))


def classifier_accuracy(predictions: DataFrame) -> DataFrame:
    """One row: held-out accuracy."""
    return predictions.agg((count_rows_if(F.col("label") == F.col("predicted")) / F.count(F.lit(1))).alias("accuracy"))


def sentiment_label_classifier_query(spark: SparkSession, root: str) -> DataFrame:
    m = RestaurantModel.from_feeds(spark, root)
    m.store("reviews")
    return sentiment_label_classifier(m, scratch_dir(spark, "sentiment_label_model"))


def re_rating_regressor_query(spark: SparkSession, root: str) -> DataFrame:
    m = RestaurantModel.from_feeds(spark, root)
    m.store("reviews")
    return re_rating_regressor(m, scratch_dir(spark, "re_rating_model"))
