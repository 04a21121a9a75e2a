-- However launches are cut into batches, the stream ends with the daily usage of the whole log.
SELECT * FROM {{daily_widget_usage}}
