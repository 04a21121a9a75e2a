-- Each feed's fetches per month, readable or not.
SELECT
    fetches.feed,
    strftime(make_timestamp(epoch_us(fetches.fetched_at)), '%Y-%m') AS month,
    count(*) AS fetches,
    count(*) - count(readable.fetch_id) AS unreadable,
    max(readable.fetched_at) AS last_readable_at
FROM feed_documents AS fetches LEFT JOIN {{readable_documents}} AS readable USING (fetch_id)
GROUP BY ALL
