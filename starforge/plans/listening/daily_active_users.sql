WITH plays AS (
    SELECT source_file, line_no, make_timestamp(ts * 1000) AS start_time, userId AS user_id,
           firstName AS first_name, lastName AS last_name, gender, level, song, artist, length,
           sessionId AS session_id, itemInSession AS item_in_session, location,
           userAgent AS user_agent
    FROM listen_log
    WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> ''
)
SELECT CAST(start_time AS DATE) AS play_date, count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (WHERE level = 'paid') AS paid_users,
       count(DISTINCT user_id) FILTER (WHERE level = 'free') AS free_users,
       count(*) AS plays
FROM plays GROUP BY ALL
