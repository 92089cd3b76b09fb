"""Feature matrices over the flat loan lines, their definitions, and a risk model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.features.dfs import FeatureDef, build_feature_matrix, definitions_frame, plan_features
from ledgerline.features.primitives import Aggregation, Transform
from ledgerline.features.screening import screen_features
from ledgerline.functions.logical_types import CATEGORICAL, NUMERIC
from ledgerline.operators.entities import split_customers
from ledgerline.plans import common
from ledgerline.session import scratch_path
from ledgerline.sources.files import stored

CHILD_COLUMNS = ["customer_ID", "loan_ID", "loan_date", "amount", "fee", "loan_status", "term"]
LOAN_OVERRIDES = {"loan_status": CATEGORICAL}
# Loans dated up to this day form the features of the risk model.
RISK_CUTOFF = dt.date(2023, 12, 31)


def loan_entities(spark: SparkSession, root: str, cutoff: dt.date | None = None) -> tuple[DataFrame, DataFrame]:
    """(customers, loans) of the flat lines: parent attributes from each first line.

    With ``cutoff`` only loans dated on or before it count, also for which
    customers there are and what income they have. The typed and numbered loans
    are stored first: every later step reads only the columns it needs of them.
    """
    loans = stored(common.customer_loans(spark, root).select(*CHILD_COLUMNS, "annual_income"), "customer-loans")
    if cutoff is not None:
        loans = loans.where(F.col("loan_date") <= F.lit(cutoff))
    customers, loans = split_customers(loans)
    return customers.select("customer_ID", "annual_income"), loans.select(*CHILD_COLUMNS)


def feature_matrix(
    spark: SparkSession,
    root: str,
    transforms=None,
    aggregations=None,
    cutoff: dt.date | None = None,
) -> tuple[DataFrame, list[FeatureDef]]:
    parents, child = loan_entities(spark, root, cutoff)
    return build_feature_matrix(
        child, parents, transforms=transforms, aggregations=aggregations, logical_overrides=LOAN_OVERRIDES
    )


def feature_definitions(spark: SparkSession, root: str) -> DataFrame:
    """Definitions of the default feature matrix, derived from the schema of the typed loans; no job runs."""
    loans = common.typed_loans(spark, root).withColumn("loan_ID", F.lit(0).cast("long"))
    parents, child = loans.select("customer_ID", "annual_income"), loans.select(*CHILD_COLUMNS)
    plan = plan_features(child, parents, "customer_ID", "loan_ID", "loan_date", logical_overrides=LOAN_OVERRIDES)
    return definitions_frame(spark, plan.definitions())


def default_feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The default features for every customer of the flat lines."""
    return feature_matrix(spark, root)[0]


def cutoff_feature_matrix(spark: SparkSession, root: str, cutoff: dt.date = RISK_CUTOFF) -> DataFrame:
    """Default features computed only from loans dated on or before ``cutoff``."""
    return feature_matrix(spark, root, cutoff=cutoff)[0]


def depth_two_numeric_transforms(spark: SparkSession, root: str) -> DataFrame:
    """Matrix where numeric transforms also apply to parent attributes and aggregates.

    With ``absolute`` and ``percentile`` beside the default aggregations the
    matrix holds, for example, ``ABSOLUTE(MEAN(loans.amount))`` and
    ``PERCENTILE(annual_income)`` as well as the per-loan forms aggregated.
    """
    return feature_matrix(spark, root, transforms=["absolute", "percentile"], aggregations=None)[0]


def feature_screening(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Which features of :func:`depth_two_numeric_transforms` are worth modelling, and why the others are not.

    The matrix with only the kept features, the key and the modes is written to
    ``path`` as a Parquet table.
    """
    matrix = stored(depth_two_numeric_transforms(spark, root), "feature-matrix")
    exclude = [c for c in matrix.columns if c == "customer_ID" or c.startswith("MODE(")]
    verdicts = screen_features(matrix, exclude)
    dropped = {v.feature for v in verdicts if v.reason}
    stored(matrix.select(*[F.col(f"`{c}`") for c in matrix.columns if c not in dropped]), "screened-matrix", path)
    rows = [(v.feature, v.null_share, v.reason, v.twin, v.reason is None) for v in verdicts]
    return spark.createDataFrame(rows, "feature string, null_share double, reason string, twin string, kept boolean")


# Caller-supplied primitives, as a user of the library writes them.
LOG_AMOUNT = Transform(
    "log_amount",
    NUMERIC,
    NUMERIC,
    lambda c: F.when(c > 0, F.log(c.cast("double"))),
)


def _spread(c: Column) -> Column:
    return (F.max(c) - F.min(c)).cast("double")


SPREAD = Aggregation("spread", NUMERIC, NUMERIC, _spread)


def custom_primitive_features(spark: SparkSession, root: str) -> DataFrame:
    """Matrix mixing built-in primitives with caller-supplied ones.

    ``LOG_AMOUNT`` is a custom transform (natural log of positive values)
    and ``SPREAD`` a custom aggregation (max minus min); both are combined
    with built-ins by type exactly like catalogue primitives.
    """
    transforms = ["month", "is_weekend", LOG_AMOUNT]
    aggregations = ["mean", "max", "mode", "count", SPREAD]
    return feature_matrix(spark, root, transforms=transforms, aggregations=aggregations)[0]


def risk_labels(spark: SparkSession, root: str, start: dt.date) -> DataFrame:
    """Per customer: whether any loan dated on or after ``start`` defaulted.

    Only lines with status 0 or 1 label a customer.
    """
    loans = common.typed_loans(spark, root).where(
        F.col("customer_ID").isNotNull() & (F.col("loan_date") >= F.lit(start)) & F.col("loan_status").isin(0, 1)
    )
    return loans.groupBy("customer_ID").agg(F.max(F.col("loan_status").cast("double")).alias("label"))


def default_risk_scores(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Score each labelled customer's risk of defaulting from 2024 on.

    Features are the default matrix over loans up to 2023-12-31; numeric
    features are standardised and categorical modes one-hot encoded, and a
    logistic regression (Spark ML, distributed) is trained on a
    deterministic 70% of the labelled customers. The model and the scores are
    saved as ``model`` and ``scores`` in the new folder ``path`` (one below the
    shared checkpoint folder when not given).
    """
    from ledgerline.features.model import train_and_score

    matrix, defs = feature_matrix(spark, root, cutoff=RISK_CUTOFF)
    labels = risk_labels(spark, root, RISK_CUTOFF + dt.timedelta(days=1))
    data = stored(matrix.join(labels, "customer_ID", "inner"), "labelled-matrix")
    path = path or scratch_path(spark, "default-risk")
    return stored(train_and_score(spark, data, defs, f"{path}/model"), "scores", f"{path}/scores")
