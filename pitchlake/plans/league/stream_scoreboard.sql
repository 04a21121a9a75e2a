-- However fetches are cut into batches, the stream ends with the scores of the batch job.
SELECT * FROM {{update_scoreboard}}
