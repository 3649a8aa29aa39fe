-- The active users of each cohort per later month, and those back at a hotel they know.
WITH arrivals AS (
    SELECT user_id, date_trunc('month', check_in) AS month,
        min(date_trunc('month', check_in)) OVER (PARTITION BY user_id) AS cohort,
        min(date_trunc('month', check_in)) OVER (PARTITION BY user_id, hotel_id) AS first_there
    FROM valid_stays WHERE user_id IS NOT NULL
),
sizes AS (SELECT cohort, count(DISTINCT user_id) AS cohort_users FROM arrivals GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
    date_diff('month', cohort, month)::INTEGER AS months_later, cohort_users,
    count(DISTINCT user_id) AS active_users, active_users / cohort_users AS active_share,
    count(DISTINCT user_id) FILTER (first_there < month) AS same_hotel_users
FROM arrivals JOIN sizes USING (cohort) GROUP BY cohort, month, cohort_users
