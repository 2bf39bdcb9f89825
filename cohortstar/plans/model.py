"""Completion-versus-churn model: predict whether a subscription ends with a diploma.

A Spark ML pipeline (string indexing, one-hot encoding, logistic regression)
fit on the lines with a known outcome outside the held-out set. Features are
attributes known when a subscription starts: student gender, industry,
experience and age at start, and the offering's track, hackerspace, country,
schedule, session and instructor diploma, plus the start month. Progress, the
end date and the diploma date reveal the outcome and are never used.
Training is distributed (gradient aggregation over partitions); nothing is
collected to the driver but the fitted coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortstar.functions import parse_timestamp

CATEGORICAL = ("StudentGender", "Industry", "TrackName", "Hackerspace", "Country",
               "ProductSchedule", "SessionName", "instructor_diploma")
NUMERIC = ("experience", "age", "start_month")


def labelled_lines(raw: DataFrame) -> DataFrame:
    """Lines with a known outcome: ``label`` 1 when the flag reads 'true' in any case."""
    return raw.where(F.col("SubscriptionHasDiploma").isNotNull()).withColumn(
        "label", F.when(F.lower("SubscriptionHasDiploma") == "true", 1.0).otherwise(0.0))


def features(lines: DataFrame) -> DataFrame:
    """Model inputs: categories trimmed and lower-cased, numbers parsed (null when unreadable)."""
    start = parse_timestamp("SubscriptionStartDate")
    birth = parse_timestamp("StudentBirthDate")
    cats = {f"c_{c}": F.coalesce(F.lower(F.trim(F.col(c))), F.lit("(missing)")) for c in CATEGORICAL}
    nums = {
        "experience": F.col("professionalExperience").try_cast("double"),
        "age": F.timestamp_diff("YEAR", birth, start).cast("double"),
        "start_month": F.month(start).cast("double"),
    }
    return lines.withColumns({**cats, **nums})


def completion_estimator() -> Pipeline:
    cat_cols = [f"c_{c}" for c in CATEGORICAL]
    idx_cols = [f"i_{c}" for c in CATEGORICAL]
    vec_cols = [f"v_{c}" for c in CATEGORICAL]
    num_filled = [f"n_{c}" for c in NUMERIC]
    return Pipeline(stages=[
        StringIndexer(inputCols=cat_cols, outputCols=idx_cols, handleInvalid="keep"),
        OneHotEncoder(inputCols=idx_cols, outputCols=vec_cols, handleInvalid="keep"),
        Imputer(inputCols=list(NUMERIC), outputCols=num_filled, strategy="median"),
        VectorAssembler(inputCols=vec_cols + num_filled, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def predict_completion(raw: DataFrame, test_every: int = 5) -> DataFrame:
    """``(_row, probability)`` for held-out lines (``_row`` divisible by ``test_every``)."""
    data = features(labelled_lines(raw))
    held_out = (F.col("_row") % F.lit(test_every)) == 0
    fitted = completion_estimator().fit(data.where(~held_out))
    scored = fitted.transform(data.where(held_out))
    return scored.select("_row", vector_to_array("probability")[1].alias("probability"))
