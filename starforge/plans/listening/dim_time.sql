WITH plays AS (
    SELECT source_file, line_no, make_timestamp(ts * 1000) AS start_time, userId AS user_id,
           firstName AS first_name, lastName AS last_name, gender, level, song, artist, length,
           sessionId AS session_id, itemInSession AS item_in_session, location,
           userAgent AS user_agent
    FROM listen_log
    WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> ''
)
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(week(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(isodow(start_time) - 1 AS INTEGER) AS weekday
FROM (SELECT DISTINCT start_time FROM plays)
