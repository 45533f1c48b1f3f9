-- Each content once, without the path, which may be that of any of its copies.
-- uses: accepted_files
SELECT DISTINCT receipt_id, octet_length(content)::BIGINT AS content_bytes FROM accepted_files
