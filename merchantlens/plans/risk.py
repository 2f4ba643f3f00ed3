"""Denial risk: the chance that a well-formed purchase attempt is denied.

Labelled rows are well-formed attempts (gate status ``clean`` or ``denied``)
whose flag is exactly ``'Y'`` or ``'N'``.  The model is a Spark ML pipeline:
the features (amount, plan length, hour, weekday, category, merchant, city,
state) are hashed into one sparse vector, so no dictionary of merchants has to
be built or shipped, and a logistic regression is fitted on attempts before the
cut-off date.  The fitted pipeline is saved so later attempts can be scored
without refitting.  The flag and the ingestion time are never features.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchantlens.schemas import BUSINESS_KEY

TRAINING_CUTOFF = "2018-07-01 00:00:00"
HASHED_FEATURES = 1 << 18


def labelled_attempts(classified: DataFrame) -> DataFrame:
    """Well-formed attempts with ``label`` 1 for denied ('N') and 0 for approved ('Y'), plus model inputs."""
    rows = classified.where(F.col("status").isin("clean", "denied") & F.col("authorized_flag").isin("Y", "N"))
    return rows.select(
        *BUSINESS_KEY,
        F.when(F.col("authorized_flag") == F.lit("N"), 1).otherwise(0).alias("label"),
        F.log1p(F.col("purchase_amount")).alias("log_amount"),
        F.coalesce(F.col("installments"), F.lit(-2)).cast("string").alias("plan"),
        F.hour("purchase_date").cast("string").alias("hour"),
        F.dayofweek("purchase_date").cast("string").alias("weekday"),
        F.coalesce(F.col("category"), F.lit("")).alias("category_label"),
        F.coalesce(F.col("merchant_id"), F.lit("")).alias("merchant_key"),
        F.col("city_id").cast("string").alias("city"),
        F.col("state_id").cast("string").alias("state"),
    )


def denial_pipeline(reg: float = 0.001, iterations: int = 50) -> Pipeline:
    """The unfitted model.  Features are not standardized, which would let rare merchants and cities escape the penalty."""
    hasher = FeatureHasher(
        inputCols=["log_amount", "plan", "hour", "weekday", "category_label", "merchant_key", "city", "state"],
        outputCol="features",
        numFeatures=HASHED_FEATURES,
        categoricalCols=["plan", "hour", "weekday", "category_label", "merchant_key", "city", "state"],
    )
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=iterations, standardization=False)
    return Pipeline(stages=[hasher, model])


def fit_denial_model(attempts: DataFrame, cutoff: str = TRAINING_CUTOFF) -> PipelineModel:
    """Fit on attempts strictly before ``cutoff``."""
    train = attempts.where(F.col("purchase_date") < F.lit(cutoff).cast("timestamp_ntz"))
    return denial_pipeline().fit(train)


def score_attempts(model: PipelineModel, attempts: DataFrame, cutoff: str = TRAINING_CUTOFF) -> DataFrame:
    """Attempts from ``cutoff`` on, with their key, label and ``denial_probability``."""
    later = attempts.where(F.col("purchase_date") >= F.lit(cutoff).cast("timestamp_ntz"))
    scored = model.transform(later)
    return scored.select(
        *BUSINESS_KEY, F.col("label").cast("int"), vector_to_array("probability")[1].alias("denial_probability")
    )


def roc_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of ``denial_probability`` against ``label``."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    evaluator = BinaryClassificationEvaluator(rawPredictionCol="denial_probability", labelCol="label", metricName="areaUnderROC")
    return evaluator.evaluate(scored.withColumn("label", F.col("label").cast("double")))
