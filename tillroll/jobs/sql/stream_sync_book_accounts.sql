-- uses: upsert_book_accounts
SELECT * EXCLUDE (action) FROM upsert_book_accounts
