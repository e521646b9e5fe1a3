WITH plays AS (
    SELECT source_file, line_no, make_timestamp(ts * 1000) AS start_time, userId AS user_id,
           firstName AS first_name, lastName AS last_name, gender, level, song, artist, length,
           sessionId AS session_id
    FROM listen_log
    WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> ''
),
heard AS (
    SELECT DISTINCT p.user_id, p.session_id, s.song_id
    FROM plays p JOIN song_records s
      ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration
),
shared AS (
    SELECT a.song_id, b.song_id AS other_song_id, count(*) AS sessions
    FROM heard a JOIN heard b
      ON a.user_id = b.user_id AND a.session_id = b.session_id AND a.song_id <> b.song_id
    GROUP BY ALL
)
SELECT song_id, CAST(row_number() OVER (PARTITION BY song_id ORDER BY sessions DESC, other_song_id) AS INTEGER)
       AS rank, other_song_id, sessions
FROM shared QUALIFY rank <= 10
