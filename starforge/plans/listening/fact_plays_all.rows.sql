WITH plays AS (
    SELECT source_file, line_no, make_timestamp(ts * 1000) AS start_time, userId AS user_id,
           firstName AS first_name, lastName AS last_name, gender, level, song, artist, length,
           sessionId AS session_id, itemInSession AS item_in_session, location,
           userAgent AS user_agent
    FROM listen_log
    WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> ''
)
SELECT p.start_time, p.user_id, p.level, c.song_id, c.artist_id,
       CAST(p.session_id AS VARCHAR) AS session_id, p.location, p.user_agent
FROM plays p
LEFT JOIN (
    SELECT s.title AS song, a.name AS artist, s.duration AS length, s.song_id, s.artist_id
    FROM (SELECT DISTINCT ON (song_id) * FROM song_records WHERE song_id IS NOT NULL
          ORDER BY song_id, source_file, record_no) s
    JOIN (SELECT DISTINCT ON (artist_id) artist_id, artist_name AS name FROM song_records
          WHERE artist_id IS NOT NULL ORDER BY artist_id, source_file, record_no) a
      ON s.artist_id = a.artist_id
) c ON p.song = c.song AND p.artist = c.artist AND p.length = c.length
