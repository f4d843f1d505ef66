"""Bounded training samples and calibration for the document classifiers."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a classifier is fitted on at most.
TRAINING_ROWS = 20_000


def training_rows(documents: DataFrame, labels: DataFrame, label: str, allowed: Column | None = None, doc_id: str = "doc_id", text: str = "text", rows: int = TRAINING_ROWS) -> DataFrame:
    """``text``, ``label`` (0 or 1) and ``calibrate`` of at most ``rows`` labelled documents.

    The sample is hash-random over the labels that ``allowed`` admits, and
    the same in every run.  A fifth is set apart for calibration.  Labels
    other than 0 and 1 are left out.
    """
    usable = labels.filter(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull())
    usable = usable if allowed is None else usable.filter(allowed)
    order = F.xxhash64(F.lit(7), F.col(doc_id))
    chosen = usable.select(F.col(doc_id).alias("_id"), F.col(label).cast("double").alias("label"), order.alias("_order")).dropDuplicates(["_id"]).orderBy("_order", "_id").limit(rows)
    sample = documents.join(F.broadcast(chosen), F.col(doc_id) == F.col("_id"))
    return sample.select(F.coalesce(F.col(text), F.lit("")).alias("text"), "label", (F.pmod("_order", F.lit(5)) == 0).alias("calibrate"))


def fit_calibration(scored: DataFrame, raw: str = "raw", label: str = "label") -> IsotonicRegressionModel | None:
    """Monotone map from raw scores to the share of label 1; ``None`` without rows."""
    if scored.isEmpty():
        return None
    return IsotonicRegression(featuresCol="_x", labelCol=label).fit(scored.select(array_to_vector(F.array(F.col(raw).cast("double"))).alias("_x"), label))


def calibrated(scored: DataFrame, model: IsotonicRegressionModel | None, raw: str, output: str) -> DataFrame:
    """``scored`` with the column ``output``, between 0 and 1, in place of ``raw``."""
    value = F.col(raw)
    if model is not None:
        scored = model.setPredictionCol("_calibrated").transform(scored.withColumn("_x", array_to_vector(F.array(F.col(raw).cast("double")))))
        value = F.col("_calibrated")
    return scored.withColumn(output, F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0))).drop("_x", "_calibrated", raw)
