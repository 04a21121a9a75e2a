-- The active users of each widget's monthly cohorts.
WITH launches AS (
    SELECT widget_id, user_id, date_trunc('month', make_timestamp(epoch_us(launched_at)))::DATE AS month
    FROM widget_launches
    WHERE COLUMNS(*) IS NOT NULL
),
members AS (SELECT widget_id, user_id, min(month) AS cohort_month FROM launches GROUP BY ALL),
cohorts AS (SELECT widget_id, cohort_month, count(*) AS cohort_users FROM members GROUP BY ALL)
SELECT
    widget_id,
    cohort_month,
    datediff('month', cohort_month, month)::INTEGER AS months_later,
    count(DISTINCT user_id) AS active_users,
    cohort_users,
    active_users / cohort_users AS retention
FROM launches JOIN members USING (widget_id, user_id) JOIN cohorts USING (widget_id, cohort_month)
GROUP BY widget_id, cohort_month, months_later, cohort_users
