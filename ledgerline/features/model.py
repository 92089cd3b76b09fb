"""A default-risk model on a feature matrix, trained with Spark ML."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.features.dfs import FeatureDef
from ledgerline.functions.logical_types import BOOLEAN, NUMERIC
from ledgerline.session import scratch_path

TRAIN_SHARE = 70  # percent of labelled rows used for training


def train_and_score(
    spark: SparkSession, data: DataFrame, defs: Sequence[FeatureDef], model_path: str | None = None
) -> DataFrame:
    """Fit a logistic regression of ``label`` on the features and score every row.

    Numeric features are cast to double (missing values become 0 beside a
    missing-value indicator) and standardised; categorical features are
    indexed and one-hot encoded. Training uses a deterministic hash split of
    ``customer_ID``. The fitted pipeline is saved to ``model_path`` (which
    must not exist yet). Returns ``customer_ID`` and ``score``, the
    predicted probability of default.
    """
    numeric = [d.name for d in defs if d.logical_type in (NUMERIC, BOOLEAN)]
    categorical = [d.name for d in defs if d.logical_type not in (NUMERIC, BOOLEAN)]
    cols, num_cols, cat_cols = [], [], []
    for i, name in enumerate(numeric):
        x = F.col(f"`{name}`").cast("double")
        x = F.when(~F.isnan(x), x)
        cols += [F.coalesce(x, F.lit(0.0)).alias(f"n{i}"), x.isNull().cast("double").alias(f"m{i}")]
        num_cols += [f"n{i}", f"m{i}"]
    for i, name in enumerate(categorical):
        cols.append(F.coalesce(F.col(f"`{name}`").cast("string"), F.lit("<null>")).alias(f"c{i}"))
        cat_cols.append(f"c{i}")
    frame = data.select("customer_ID", F.col("label").cast("double").alias("label"), *cols)
    stages = [
        VectorAssembler(inputCols=num_cols, outputCol="_num"),
        StandardScaler(inputCol="_num", outputCol="_num_s", withMean=True, withStd=True),
    ]
    if cat_cols:
        stages += [
            StringIndexer(inputCols=cat_cols, outputCols=[f"{c}_s" for c in cat_cols], handleInvalid="keep"),
            OneHotEncoder(inputCols=[f"{c}_s" for c in cat_cols], outputCols=[f"{c}_o" for c in cat_cols],
                          handleInvalid="keep"),
        ]
    stages += [
        VectorAssembler(inputCols=["_num_s", *[f"{c}_o" for c in cat_cols]], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]
    train = frame.where(F.pmod(F.xxhash64("customer_ID"), F.lit(100)) < TRAIN_SHARE)
    model = Pipeline(stages=stages).fit(train)
    model.write().save(model_path or scratch_path(spark, "default-risk-model"))
    scored = model.transform(frame)
    return scored.select("customer_ID", vector_to_array(F.col("probability")).getItem(1).alias("score"))
