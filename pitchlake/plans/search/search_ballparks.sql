-- The saved ballpark search.
SELECT
    row_number() OVER (ORDER BY ballpark_name, ballpark_id) AS place,
    ballpark_id, ballpark_name, dimensions, city, state_code
FROM ballparks
WHERE ballpark_name LIKE '%Park%' AND city LIKE '%Bay%' AND state_code LIKE '%Q%'
QUALIFY place <= 25
