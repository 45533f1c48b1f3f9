"""SQL reports over the stage tables that a refresh has published to the catalog."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.sql import identifier

_SUMMARY_SQL = """
SELECT source_path, file.source_modified_at, parsed.parse_error IS NOT NULL AS parse_failed,
       receipt.merchant, receipt.total, receipt.validation_status,
       book_id, decision, account_action, categorization_account, proposal_status, proposal_balanced, proposed_postings
FROM {namespace}.bronze_receipt_files AS file
JOIN {namespace}.silver_parsed_receipts AS parsed USING (source_path)
JOIN {namespace}.gold_receipts AS receipt USING (source_path)
LEFT JOIN {namespace}.gold_transaction_proposals USING (source_path)
"""


def read_published_summary(spark: SparkSession, namespace: str) -> DataFrame:
    """Return a snapshot of each file's processing results and proposal, if any. Later updates do not affect it."""
    return spark.sql(_SUMMARY_SQL.format(namespace=identifier(namespace)))
