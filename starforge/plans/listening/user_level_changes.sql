WITH plays AS (
    SELECT source_file, line_no, make_timestamp(ts * 1000) AS start_time, userId AS user_id,
           firstName AS first_name, lastName AS last_name, gender, level, song, artist, length,
           sessionId AS session_id, itemInSession AS item_in_session, location,
           userAgent AS user_agent
    FROM listen_log
    WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> ''
),
stepped AS (
    SELECT user_id, level,
           lag(level) OVER (PARTITION BY user_id ORDER BY start_time, source_file, line_no) AS prev,
           row_number() OVER (PARTITION BY user_id ORDER BY start_time, source_file, line_no) AS n,
           row_number() OVER (PARTITION BY user_id ORDER BY start_time DESC, source_file DESC, line_no DESC) AS r
    FROM plays
)
SELECT user_id, max(level) FILTER (WHERE n = 1) AS first_level,
       max(level) FILTER (WHERE r = 1) AS last_level,
       count(*) FILTER (WHERE prev = 'free' AND level = 'paid') AS upgrades,
       count(*) FILTER (WHERE prev = 'paid' AND level = 'free') AS downgrades
FROM stepped GROUP BY user_id
