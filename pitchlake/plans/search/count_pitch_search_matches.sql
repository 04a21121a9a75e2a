-- The matches and pages of each valid pitch search.
SELECT request_id, count(matches.request_id) AS total, ceil(total / page_size)::BIGINT AS pages
FROM {{valid_requests}} LEFT JOIN {{pitch_matches}} AS matches USING (request_id)
WHERE endpoint = 'pitches'
GROUP BY request_id, page_size
