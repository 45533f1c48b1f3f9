"""Explicit schemas for everything the library reads. Schema inference is never used."""

FILE_LINEAGE_SCHEMA = "receipt_id STRING, source_path STRING, source_size_bytes BIGINT, ingested_at TIMESTAMP"

LISTED_FILES_SCHEMA = "file_path STRING, modified_at TIMESTAMP, size_bytes BIGINT"
LANDED_FILES_SCHEMA = f"{LISTED_FILES_SCHEMA}, content BINARY"

# A manually entered receipt. Monetary amounts remain strings until they are validated.
MANUAL_RECEIPT_SCHEMA = (
    "merchant STRING, purchase_date STRING, currency STRING, subtotal STRING, tax STRING, total STRING, "
    "payment_method STRING, book_id STRING, account_policy STRING, "
    "line_items ARRAY<STRUCT<description: STRING, quantity: STRING, unit_price: STRING, line_total: STRING>>, "
    "payment_account STRING, expense_account STRING"
)

BOOK_SETTINGS_SCHEMA = "book_id STRING, account_policy STRING, default_payment_account STRING, updated_at TIMESTAMP"
BOOK_ACCOUNTS_SCHEMA = "book_id STRING, account_name STRING, account_type STRING, description STRING, active BOOLEAN, updated_at TIMESTAMP"
RECEIPT_ASSIGNMENTS_SCHEMA = "receipt_id STRING, book_id STRING, assigned_at TIMESTAMP"

INPUT_TABLE_SCHEMAS = {
    "receipt_files": f"{LANDED_FILES_SCHEMA}, upload_book STRING",
    "parser_replies": f"{FILE_LINEAGE_SCHEMA}, parsed_document STRING",
    "extraction_replies": f"{FILE_LINEAGE_SCHEMA}, extracted_receipt STRING",
    "recommendation_replies": (
        "reply_id BIGINT, receipt_id STRING, book_id STRING, replied_at TIMESTAMP, account_recommendation STRING"
    ),
    "receipt_records": f"record_id BIGINT, receipt_id STRING, keyed_at TIMESTAMP, {MANUAL_RECEIPT_SCHEMA}",
    "book_settings": BOOK_SETTINGS_SCHEMA,
    "book_accounts": BOOK_ACCOUNTS_SCHEMA,
    "receipt_assignments": RECEIPT_ASSIGNMENTS_SCHEMA,
    "book_setting_changes": f"change_id BIGINT, {BOOK_SETTINGS_SCHEMA}",
    "book_account_changes": f"change_id BIGINT, {BOOK_ACCOUNTS_SCHEMA}",
    "assignment_changes": f"change_id BIGINT, {RECEIPT_ASSIGNMENTS_SCHEMA}",
    "category_keywords": "keyword STRING, category STRING",
    "review_decisions": (
        "decision_id BIGINT, receipt_id STRING, book_id STRING, decided_at TIMESTAMP, verdict STRING, "
        "corrected_account STRING"
    ),
    "reread_replies": (
        "reread_id BIGINT, receipt_id STRING, replied_at TIMESTAMP, parsed_document STRING, extracted_receipt STRING"
    ),
}
