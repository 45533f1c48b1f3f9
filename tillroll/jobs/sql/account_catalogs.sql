SELECT book_id,
       list(struct_pack(account_name, account_type, description) ORDER BY account_name) AS available_accounts,
       count(*)::INT AS account_count
FROM book_accounts
WHERE active
GROUP BY book_id
