WITH plays AS (
    SELECT source_file, line_no, make_timestamp(ts * 1000) AS start_time, userId AS user_id,
           firstName AS first_name, lastName AS last_name, gender, level, song, artist, length,
           sessionId AS session_id, itemInSession AS item_in_session, location,
           userAgent AS user_agent
    FROM listen_log
    WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> ''
),
early AS (SELECT * FROM plays WHERE CAST(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) <= DATE '2018-11-30'),
late AS (SELECT * FROM plays WHERE NOT (CAST(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) <= DATE '2018-11-30')),
stored AS (
    SELECT DISTINCT ON (user_id) user_id, first_name, last_name, gender,
           CASE WHEN bool_or(level = 'paid') OVER (PARTITION BY user_id) THEN 'paid' ELSE 'free' END AS level
    FROM early ORDER BY user_id, start_time, source_file, line_no
),
batch AS (
    SELECT DISTINCT ON (user_id) user_id, first_name, last_name, gender,
           CASE WHEN bool_or(level = 'paid') OVER (PARTITION BY user_id) THEN 'paid' ELSE 'free' END AS level
    FROM late ORDER BY user_id, start_time, source_file, line_no
)
SELECT coalesce(s.user_id, b.user_id) AS user_id,
       CASE WHEN s.user_id IS NOT NULL THEN s.first_name ELSE b.first_name END AS first_name,
       CASE WHEN s.user_id IS NOT NULL THEN s.last_name ELSE b.last_name END AS last_name,
       CASE WHEN s.user_id IS NOT NULL THEN s.gender ELSE b.gender END AS gender,
       CASE WHEN s.level = 'paid' OR b.level = 'paid' THEN 'paid' ELSE 'free' END AS level
FROM stored s FULL OUTER JOIN batch b ON s.user_id = b.user_id
