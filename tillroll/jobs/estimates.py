"""Jobs that compute approximate aggregates in bounded memory, avoiding full sorts and exact per-value counts."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.inputs import Inputs, store
from tillroll.operators import sketches
from tillroll.operators.frames import project
from tillroll.operators.ingest import filter_accepted_files
from tillroll.operators.receipts import MERCHANT, parse_extraction, parse_headers


def approx_monthly_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches and estimate distinct receipt, book and merchant counts per month and overall."""
    inputs = Inputs(spark, data_dir)
    headers = parse_headers(inputs.table("extraction_replies"), [MERCHANT])
    monthly_sketches = sketches.monthly_reach_sketches(
        headers, inputs.table("receipt_assignments")
    )
    stored_sketches = store(monthly_sketches, output_dir, "monthly_reach_sketches")
    return sketches.estimate_distinct_counts(
        stored_sketches, period="explode(array(left(string(month), 7), 'all'))"
    )


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate confidence quantiles per schema version and header to identify fields that cause validation failures."""
    return sketches.estimate_confidence_quantiles(
        parse_headers(Inputs(spark, data_dir).table("extraction_replies"))
    )


def approx_frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent item descriptions, which are candidates for the keyword list."""
    parsed = parse_extraction(
        Inputs(spark, data_dir).table("extraction_replies"), headers=()
    )
    items = project(
        parsed, description="explode(extraction.response.line_items.description.value)"
    )
    return sketches.find_frequent_items(items)


def approx_turnaround_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the latency from a receipt's first upload to its first recommendation, by month."""
    inputs = Inputs(spark, data_dir)
    accepted_files = filter_accepted_files(inputs.scan("receipt_files"))
    return sketches.compute_turnaround_times(
        accepted_files, inputs.scan("recommendation_replies")
    )
