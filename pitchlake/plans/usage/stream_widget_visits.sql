-- However launches are cut into batches, the stream ends with the visits of the whole log.
SELECT * FROM {{widget_visits}}
