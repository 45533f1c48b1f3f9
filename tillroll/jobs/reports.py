"""Jobs that report file processing statuses and the reasons for them."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.inputs import Inputs
from tillroll.operators import reports
from tillroll.rules import DEFAULT_RULES, Rules


def receipt_summary(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List every extracted file by name with its validation status and, if valid, its proposal and postings."""
    return reports.receipt_summary(Inputs(spark, data_dir, rules).outcomes())


def extraction_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the extracted merchant and total by file name, with confidence scores, citations and any error."""
    return reports.extraction_evidence(
        Inputs(spark, data_dir).table("extraction_replies")
    )


def validation_report(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List the validation status by file name, with the amounts, check results and minimum confidence score."""
    return reports.validation_report(Inputs(spark, data_dir, rules).receipts())


def recommendation_report(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List each valid receipt's model recommendation by merchant, before validation against the chart of accounts."""
    return reports.recommendation_report(
        Inputs(spark, data_dir, rules).proposals(rationale=True)
    )


def book_status_funnel(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count files by book, final pipeline stage and reason."""
    return reports.build_book_status_funnel(Inputs(spark, data_dir, rules).outcomes())


def daily_extraction_health(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count failed and successful extractions per day, with a seven-day trend to detect model degradation."""
    return reports.compute_daily_extraction_health(
        Inputs(spark, data_dir, rules).receipts()
    )


def confidence_threshold_sweep(
    spark: SparkSession, data_dir: str, min_percent: int = 50
) -> DataFrame:
    """Count the receipts and proposals that would pass at each confidence threshold from ``min_percent`` to 100."""
    min_threshold_inputs = Inputs(
        spark, data_dir, Rules(confidence_threshold=min_percent / 100)
    )
    return reports.sweep_thresholds(min_threshold_inputs.proposals(), min_percent)
