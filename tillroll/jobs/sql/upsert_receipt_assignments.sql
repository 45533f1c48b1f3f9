WITH winners AS (
    SELECT * EXCLUDE (change_id) FROM assignment_changes
    WHERE receipt_id IS NOT NULL AND book_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY receipt_id ORDER BY assigned_at DESC, change_id DESC) = 1
)
SELECT w.*, s.book_id AS previous_book_id,
       CASE WHEN s.book_id = w.book_id THEN 'updated'
            WHEN s.book_id <> w.book_id THEN 'moved'
            ELSE 'inserted' END AS action
FROM winners w LEFT JOIN receipt_assignments s USING (receipt_id)
UNION ALL
SELECT *, book_id, 'kept' FROM receipt_assignments ANTI JOIN winners USING (receipt_id)
