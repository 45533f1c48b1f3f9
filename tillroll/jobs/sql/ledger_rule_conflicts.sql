-- uses: candidate_proposals, normalize_line_items
WITH found AS (
    SELECT source_path, receipt_id, book_id,
           unnest([
               CASE WHEN subtotal < 0 OR tax < 0 OR total < 0
                      OR source_path IN (SELECT source_path FROM normalize_line_items WHERE line_total < 0)
                    THEN 'negative_amount' END,
               CASE WHEN lacks_amount THEN 'missing_line_total' END,
               CASE WHEN regexp_matches(concat_ws(' ', subtotal_text, tax_text, total_text), '\.[0-9]{2}0*[1-9]')
                    THEN 'fraction_of_cent' END,
               CASE WHEN merchant_key = '' THEN 'blank_merchant' END,
               CASE WHEN categorization_account NOT LIKE 'Expenses:%' THEN 'not_an_expense_account' END
           ]) AS conflict
    FROM candidate_proposals
    WHERE validation_status = 'ready_for_review' AND proposal_status = 'ready_for_review'
)
SELECT source_path, conflict, receipt_id, book_id FROM found WHERE conflict IS NOT NULL
