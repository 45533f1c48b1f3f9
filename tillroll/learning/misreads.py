"""Predict extraction errors in receipts whose amounts reconcile, using manually entered records as ground truth."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.sql import matches, is_in
from tillroll.functions.text import is_blank
from tillroll.operators.frames import extend, project
from tillroll.operators.receipts import AMOUNTS, DATE, HEADERS
from tillroll.operators.records import compare_with_records
from tillroll.operators.specification import OTHER
from tillroll.rules import CURRENCIES, READY

_DIGIT_IN_WORD = r"\p{L}\d|\d\p{L}{2}"

_UNCERTAINTIES = {header: f"1 - nvl({header.confidence}, 1)" for header in HEADERS}
# The amounts already reconcile, so the maximum uncertainty across the other headers is a separate feature.
_MAX_UNCERTAINTY = f"greatest({', '.join(expr for header, expr in _UNCERTAINTIES.items() if header not in AMOUNTS)})"
_ANOMALY_CHECKS = (
    f"length(trim({DATE.decoded}.value)) < length('2000-1-1')",
    f"NOT {is_in('upper(currency)', (*CURRENCIES, OTHER))}",
    is_blank("merchant"),
    matches("merchant", _DIGIT_IN_WORD),
)
_RISK_FEATURES = (
    *_UNCERTAINTIES.values(),
    _MAX_UNCERTAINTY,
    *(f"{_MAX_UNCERTAINTY} > {threshold}" for threshold in (0.15, 0.25)),
    " OR ".join(f"{header.confidence} IS NULL" for header in HEADERS),
    " OR ".join(_ANOMALY_CHECKS),
)

# Gradient summation order varies between runs, but changes the risk by far less than this precision.
_RISK_DECIMALS = 4


def plausible_receipts(receipts: DataFrame) -> DataFrame:
    """Keep newly validated receipts that are complete and reconcile, adding each reply's risk features as ``signs``."""
    plausible = receipts.where(is_in("validation_status", (READY, "low_confidence")))
    return extend(
        plausible,
        signs=f"array({', '.join(f'double({feature})' for feature in _RISK_FEATURES)})",
    )


def label_misreads(receipts: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``misread``: whether any header differs from the manually entered record, or null if none is comparable."""
    misread = "IF(array_size(comparisons) = 0, NULL, array_contains(comparisons.correct, false))"
    return extend(compare_with_records(receipts, records), misread=misread).drop(
        "comparisons"
    )


def train(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on the labelled rows, adding one all-zero row per class so both are always present."""
    zero_features = f"array_repeat(0D, {len(_RISK_FEATURES)})"
    placeholders = project(
        labelled.sparkSession.range(2, numPartitions=1),
        label="double(id)",
        signs=zero_features,
    )
    examples = project(
        labelled.where("misread IS NOT NULL"), label="double(misread)", signs="signs"
    )
    regression = LogisticRegression(regParam=0.02, maxIter=30, tol=1e-4)
    return regression.fit(
        examples.union(placeholders).withColumn("features", array_to_vector("signs"))
    )


def predict(model: LogisticRegressionModel, receipts: DataFrame) -> DataFrame:
    """Add ``risk``, the estimated probability of a misread, to the output of ``plausible_receipts``."""
    scored = model.transform(receipts.withColumn("features", array_to_vector("signs")))
    return scored.select(
        *receipts.columns,
        F.round(vector_to_array("probability")[1], _RISK_DECIMALS).alias("risk"),
    )
