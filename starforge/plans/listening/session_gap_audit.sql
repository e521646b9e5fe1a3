WITH plays AS (
    SELECT source_file, line_no, make_timestamp(ts * 1000) AS start_time, userId AS user_id,
           firstName AS first_name, lastName AS last_name, gender, level, song, artist, length,
           sessionId AS session_id, itemInSession AS item_in_session, location,
           userAgent AS user_agent
    FROM listen_log
    WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> ''
),
stepped AS (
    SELECT *, lag(start_time) OVER w AS prev
    FROM plays WINDOW w AS (PARTITION BY user_id ORDER BY start_time, source_file, line_no)
),
flagged AS (
    SELECT *, CASE WHEN prev IS NULL OR start_time > prev + INTERVAL 30 MINUTES THEN 1 ELSE 0 END AS starts
    FROM stepped
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY start_time, source_file, line_no
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM flagged
)
SELECT user_id, CAST(session_no AS BIGINT) AS session_no, min(start_time) AS first_play,
       max(start_time) AS last_play, count(*) AS plays, count(DISTINCT session_id) AS logged_sessions
FROM numbered GROUP BY user_id, session_no
