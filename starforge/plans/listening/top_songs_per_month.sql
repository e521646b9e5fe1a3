WITH plays AS (
    SELECT source_file, line_no, make_timestamp(ts * 1000) AS start_time, userId AS user_id,
           firstName AS first_name, lastName AS last_name, gender, level, song, artist, length,
           sessionId AS session_id, itemInSession AS item_in_session, location,
           userAgent AS user_agent
    FROM listen_log
    WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> ''
),
matched AS (
    SELECT DISTINCT p.start_time, p.user_id, s.song_id, s.artist_id,
           CAST(p.session_id AS VARCHAR) AS session_id, p.location, p.user_agent
    FROM plays p
    JOIN (SELECT DISTINCT title, artist_name, duration, song_id, artist_id FROM song_records) s
      ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration
),
monthly AS (
    SELECT CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month,
           song_id, count(*) AS plays
    FROM matched GROUP BY ALL
)
SELECT year, month, CAST(rank AS INTEGER) AS rank, song_id, plays FROM (
    SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY plays DESC, song_id) AS rank
    FROM monthly)
WHERE rank <= 10
