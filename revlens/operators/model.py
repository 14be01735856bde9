"""Star rating from review text: train on the ratings the records carry, score every record.

A Spark ML pipeline: lower-cased word tokens (Unicode letters and digits),
hashed term counts, and a multinomial Naive Bayes classifier. Training is one
distributed aggregation of term counts per rating, so it scales with the
review table; scoring is a per-row projection. A deterministic hash of the
record key keeps a held-out share of the rated records out of training, so
the accuracy reported for them is an honest estimate.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions import fields as fx
from revlens.operators.reviews import typed_review_records

# Hashed vocabulary size of the text features.
TEXT_FEATURES = 1 << 18
# Share of rated records held out of training, by record-key hash.
HOLDOUT_SHARE = 0.2
RATINGS = (1, 2, 3, 4, 5)
# Candidate additive smoothings per hashed feature, chosen on a validation
# split of the training records. The pseudo-counts are spread over the whole
# hashed vocabulary, so small values let real word counts speak, while larger
# ones fall back on the rating prior when the text carries little signal.
SMOOTHINGS = (0.01, 0.1, 1.0)
VALIDATION_SHARE = 0.25
SEED = 17


def _holdout(df: DataFrame) -> "F.Column":
    key = F.xxhash64("product_url", "page_no", "position", "crawl_id", "text")
    return F.pmod(key, F.lit(1000)) < int(HOLDOUT_SHARE * 1000)


def text_features() -> list:
    """Fixed feature stages: lower-cased word tokens, hashed term counts."""
    return [
        RegexTokenizer(inputCol="text_in", outputCol="tokens", pattern=r"[\p{L}\p{N}]+", gaps=False,
                       toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=TEXT_FEATURES),
    ]


def prepare(typed: DataFrame) -> DataFrame:
    """Typed records with model inputs: text (NULL as ''), label (rating - 1) and the split."""
    rating = F.col("stars").cast("int")
    usable = F.col("stars").isNotNull() & (F.col("stars") == rating.cast(fx.STARS_TYPE)) & rating.isin(*RATINGS)
    return typed.select(
        "*",
        F.coalesce(F.col("text"), F.lit("")).alias("text_in"),
        # The five classes are declared, so a rating absent from training
        # still keeps its class index.
        F.when(usable, (rating - 1).cast("double")).alias(
            "label", metadata={"ml_attr": {"type": "nominal", "num_vals": len(RATINGS), "name": "label"}}),
        _holdout(typed).alias("held_out"),
    )


def train(prepared: DataFrame) -> PipelineModel:
    """Fit on the rated, not held-out records; smoothing picked by validation accuracy.

    Features are computed once and kept (memory, then disk) while the
    candidate smoothings are fitted in parallel; each fit is one distributed
    aggregation of term counts per rating.
    """
    featurize = PipelineModel(stages=text_features())
    training = featurize.transform(prepared.where(F.col("label").isNotNull() & ~F.col("held_out")))
    training = training.select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        nb = NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial")
        search = TrainValidationSplit(
            estimator=nb,
            estimatorParamMaps=ParamGridBuilder().addGrid(nb.smoothing, list(SMOOTHINGS)).build(),
            evaluator=MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy"),
            trainRatio=1 - VALIDATION_SHARE,
            seed=SEED,
            parallelism=len(SMOOTHINGS),
        )
        best = search.fit(training).bestModel
    finally:
        training.unpersist()
    return PipelineModel(stages=[*featurize.stages, best])


def score(model: PipelineModel, prepared: DataFrame) -> DataFrame:
    scored = model.transform(prepared)
    return scored.select(
        "product_url", "page_no", "position", "crawl_id",
        F.col("stars").alias("stars"),
        (F.col("prediction") + 1).cast(fx.STARS_TYPE).alias("predicted_stars"),
        F.when(F.col("label").isNull(), "unrated").when(F.col("held_out"), "held_out")
        .otherwise("training").alias("split"),
    )


def stars_from_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every review record with its predicted star rating and its role in training."""
    prepared = prepare(typed_review_records(spark, base_dir))
    return score(train(prepared), prepared)


def held_out_accuracy(scored: DataFrame) -> DataFrame:
    """Accuracy on held-out rated records, next to always predicting the commonest rating."""
    held = scored.where(F.col("split") == "held_out")
    commonest = scored.where(F.col("split") == "training").groupBy("stars").count() \
        .orderBy(F.desc("count"), "stars").limit(1).select(F.lit(1).alias("_k"), F.col("stars").alias("common"))
    return held.withColumn("_k", F.lit(1)).join(F.broadcast(commonest), "_k").agg(
        F.count(F.lit(1)).alias("held_out"),
        F.avg((F.col("predicted_stars") == F.col("stars")).cast("double")).alias("accuracy"),
        F.avg((F.col("common") == F.col("stars")).cast("double")).alias("baseline_accuracy"),
    )
