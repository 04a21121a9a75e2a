-- The valid requests with their parameters, also as LIKE patterns that match anywhere.
WITH parameters AS (
    SELECT
        request_id,
        map_from_entries(list((name, value))) AS given,
        map_from_entries(list((name, '%' || value || '%'))) AS anywhere
    FROM {{request_parameters}}
    GROUP BY ALL
)
SELECT
    request_id,
    endpoint,
    given,
    anywhere,
    coalesce(try_cast(given['limit'] AS BIGINT), 20) AS page_size,
    page_size * coalesce(try_cast(given['page'] AS BIGINT), 1) AS last_place,
    last_place - page_size + 1 AS first_place
FROM {{validate_search_requests}} LEFT JOIN parameters USING (request_id)
WHERE verdict = 'valid'
