WITH plays AS (
    SELECT source_file, line_no, make_timestamp(ts * 1000) AS start_time, userId AS user_id,
           firstName AS first_name, lastName AS last_name, gender, level, song, artist, length,
           sessionId AS session_id, itemInSession AS item_in_session, location,
           userAgent AS user_agent
    FROM listen_log
    WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> ''
)
SELECT start_time, CAST(isodow(start_time) - 1 AS INTEGER) AS weekday_mon0,
       CAST(dayofweek(start_time) AS INTEGER) AS weekday_sun0,
       CAST(dayofweek(start_time) + 1 AS INTEGER) AS weekday_sun1
FROM (SELECT DISTINCT start_time FROM plays)
