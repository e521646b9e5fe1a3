WITH plays AS (
    SELECT source_file, line_no, make_timestamp(ts * 1000) AS start_time, userId AS user_id,
           firstName AS first_name, lastName AS last_name, gender, level, song, artist, length,
           sessionId AS session_id, itemInSession AS item_in_session, location,
           userAgent AS user_agent
    FROM listen_log
    WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> ''
),
first_play AS (
    SELECT DISTINCT ON (user_id) user_id, first_name, last_name, gender
    FROM plays ORDER BY user_id, start_time, source_file, line_no
)
SELECT f.user_id, f.first_name, f.last_name, f.gender,
       CASE WHEN l.paid THEN 'paid' ELSE 'free' END AS level
FROM first_play f
JOIN (SELECT user_id, bool_or(level = 'paid') AS paid FROM plays GROUP BY user_id) l USING (user_id)
