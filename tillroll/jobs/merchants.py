"""Jobs that use merchant history to categorize receipts and normalize merchant names."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.inputs import Inputs, store
from tillroll.operators import merchants
from tillroll.operators.books import attach_book_context
from tillroll.operators.receipts import MERCHANT, parse_headers, filter_valid_receipts


def merchant_history_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the most common manually assigned account for each book and merchant."""
    history = merchants.merchant_history(
        Inputs(spark, data_dir).table("receipt_records")
    )
    return store(
        merchants.merchant_history_rules(history), output_dir, "merchant_rules"
    )


def categorize_by_merchant_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the latest account assigned to each valid receipt's book and merchant before its file arrived."""
    inputs = Inputs(spark, data_dir)
    books = inputs.books()
    context = attach_book_context(filter_valid_receipts(inputs.receipts()), books)
    return merchants.categorize_by_history(
        context, inputs.table("receipt_records"), books.accounts
    )


def merchant_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group misread variants of each merchant name, using the most frequent spelling as the canonical name."""
    return merchants.merchant_name_groups(
        parse_headers(Inputs(spark, data_dir).table("extraction_replies"), [MERCHANT])
    )
