-- uses: candidate_proposals
SELECT step::INT AS threshold_percent,
       (SELECT count(*) FROM candidate_proposals
        WHERE fault IS NULL AND minimum_header_confidence >= step / 100) AS ready_receipts,
       (SELECT count(*) FROM candidate_proposals
        WHERE fault IS NULL AND minimum_header_confidence >= step / 100
          AND hold IS NULL AND proposal_balanced AND recommendation_confidence >= step / 100) AS ready_proposals
FROM generate_series(50, 100) AS steps(step)
