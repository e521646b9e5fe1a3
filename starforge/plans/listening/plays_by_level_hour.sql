WITH plays AS (
    SELECT source_file, line_no, make_timestamp(ts * 1000) AS start_time, userId AS user_id,
           firstName AS first_name, lastName AS last_name, gender, level, song, artist, length,
           sessionId AS session_id, itemInSession AS item_in_session, location,
           userAgent AS user_agent
    FROM listen_log
    WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> ''
),
songs AS (
    SELECT DISTINCT ON (song_id) song_id, title, artist_id, year, duration
    FROM song_records WHERE song_id IS NOT NULL
    ORDER BY song_id, source_file, record_no
),
artists AS (
    SELECT DISTINCT ON (artist_id) artist_id, artist_name AS name
    FROM song_records WHERE artist_id IS NOT NULL
    ORDER BY artist_id, source_file, record_no
),
catalog AS (
    SELECT s.title AS song, a.name AS artist, s.duration AS length, s.song_id, s.artist_id
    FROM songs s JOIN artists a ON s.artist_id = a.artist_id
)
SELECT p.level, CAST(hour(p.start_time) AS INTEGER) AS hour, count(*) AS plays,
       count(DISTINCT p.user_id) AS users
FROM plays p
LEFT JOIN catalog c ON p.song = c.song AND p.artist = c.artist AND p.length = c.length
GROUP BY ALL
