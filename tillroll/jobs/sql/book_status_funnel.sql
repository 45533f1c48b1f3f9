-- uses: candidate_proposals
WITH counts AS (
    SELECT coalesce(book_id, '(unassigned)') AS book_id,
           if(validation_status = 'ready_for_review', 'proposal', 'receipt') AS stage,
           if(validation_status = 'ready_for_review', proposal_status, validation_status) AS status,
           count(*) AS file_count, count(DISTINCT receipt_id) AS receipt_count, min(ingested_at) AS oldest_ingested_at
    FROM candidate_proposals
    GROUP BY ALL
)
SELECT *, file_count / sum(file_count) OVER (PARTITION BY book_id) AS share FROM counts
