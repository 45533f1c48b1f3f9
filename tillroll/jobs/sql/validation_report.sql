-- uses: checked_receipts
SELECT source_path, source_file, merchant, receipt_date, currency, subtotal, tax, total,
       line_items_total, totals_reconcile, line_items_reconcile, minimum_header_confidence, validation_status
FROM checked_receipts
