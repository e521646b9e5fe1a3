WITH plays AS (
    SELECT source_file, line_no, make_timestamp(ts * 1000) AS start_time, userId AS user_id,
           firstName AS first_name, lastName AS last_name, gender, level, song, artist, length,
           sessionId AS session_id
    FROM listen_log
    WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> ''
),
weeks AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', start_time) AS DATE) AS week FROM plays
),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY cohort_week)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) // 7 AS INTEGER) AS week_no, count(*) AS users,
       s.cohort_users
FROM weeks w JOIN cohorts c USING (user_id) JOIN sizes s ON s.cohort_week = c.cohort_week
GROUP BY ALL
