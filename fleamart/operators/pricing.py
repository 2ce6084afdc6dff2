"""Fair-price model: asking price learned from model, storage, condition, care plan and battery.

A Spark ML pipeline (one-hot categories, numeric flags, linear regression on the
log price) trained on a deterministic share of the listings and applied to all
of them. Training is distributed (L-BFGS over the partitions) and the model's
size depends only on the number of features, not on the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleamart.functions import patterns as P
from fleamart.session import checkpointed

NUMERIC_FEATURES = (
    "sealed",
    "parts",
    "care",
    "battery_known",
    "battery_value",
    *[f"defect_{i}" for i in range(len(P.DEFECT_WORDS))],
)


def feature_columns(df: DataFrame) -> DataFrame:
    """Numeric and categorical model inputs from the structured attribute columns."""
    tags = F.col("features")
    flag = lambda word: F.array_contains(tags, word).cast("double")
    battery = F.col("battery")
    known = (battery >= 0) & (battery <= 100)
    return df.withColumns(
        {
            "storage_label": F.coalesce(F.col("storage"), F.lit("unknown")),
            "sealed": flag(P.SEALED_WORD),
            "parts": flag(P.PARTS_WORD),
            "care": flag(P.CARE_TAG),
            "battery_known": known.cast("double"),
            "battery_value": F.when(known, battery).otherwise(0).cast("double"),
            **{f"defect_{i}": flag(w) for i, w in enumerate(P.DEFECT_WORDS)},
            "log_price": F.log(F.col("price").cast("double")),
        }
    )


def held_out(df: DataFrame, share: int = 5) -> F.Column:
    """True for about one listing in ``share``, chosen by a hash of its text, for evaluation."""
    return F.pmod(F.xxhash64("title", "context"), F.lit(share)) == 0


def fit_price_model(train: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    stages = [
        StringIndexer(inputCols=["model", "storage_label"], outputCols=["model_ix", "storage_ix"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["model_ix", "storage_ix"], outputCols=["model_vec", "storage_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["model_vec", "storage_vec", *NUMERIC_FEATURES], outputCol="x"),
        LinearRegression(featuresCol="x", labelCol="log_price", predictionCol="log_pred", regParam=reg_param),
    ]
    return Pipeline(stages=stages).fit(train)


def predict_prices(listings: DataFrame) -> DataFrame:
    """Every listing with ``predicted_price`` (won) and whether it was held out of training.

    The feature rows are checkpointed once: fitting the indexers and the regression and
    scoring all read them, and would otherwise recompute the whole input each time.
    """
    rows = checkpointed(feature_columns(listings).withColumn("held_out", held_out(listings)))
    model = fit_price_model(rows.where(~F.col("held_out")))
    scored = model.transform(rows)
    return scored.withColumn("predicted_price", F.exp("log_pred"))
