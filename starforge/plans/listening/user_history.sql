WITH plays AS (
    SELECT source_file, line_no, make_timestamp(ts * 1000) AS start_time, userId AS user_id,
           firstName AS first_name, lastName AS last_name, gender, level, song, artist, length,
           sessionId AS session_id
    FROM listen_log
    WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> ''
),
marked AS (
    SELECT *, CASE WHEN row_number() OVER w = 1
                     OR lag(first_name) OVER w IS DISTINCT FROM first_name
                     OR lag(last_name) OVER w IS DISTINCT FROM last_name
                     OR lag(gender) OVER w IS DISTINCT FROM gender
                     OR lag(level) OVER w IS DISTINCT FROM level THEN 1 ELSE 0 END AS starts
    FROM plays WINDOW w AS (PARTITION BY user_id ORDER BY start_time, source_file, line_no)
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY start_time, source_file, line_no
                                ROWS UNBOUNDED PRECEDING) AS period_no
    FROM marked
),
periods AS (
    SELECT user_id, CAST(period_no AS BIGINT) AS period_no, first_name, last_name, gender, level,
           min(start_time) AS valid_from, count(*) AS plays
    FROM numbered GROUP BY ALL
)
SELECT user_id, period_no, first_name, last_name, gender, level, valid_from,
       lead(valid_from) OVER (PARTITION BY user_id ORDER BY period_no) AS valid_to, plays
FROM periods
