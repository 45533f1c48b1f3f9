-- uses: validate_amounts, propose_expenses
SELECT record_id, book_id,
       to_json({'date': p.purchase_date, 'description': description, 'postings': postings})::VARCHAR AS payload
FROM propose_expenses p JOIN validate_amounts USING (record_id) JOIN receipt_records USING (record_id)
WHERE valid AND balanced
