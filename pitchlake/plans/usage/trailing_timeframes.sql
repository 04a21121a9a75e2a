-- The trailing timeframes. Lengths are in hours, which no time zone stretches.
SELECT timeframe_type, to_hours(24 * days) AS length
FROM (VALUES ('weekly', 7), ('monthly', 30), ('yearly', 365)) AS timeframes(timeframe_type, days)
