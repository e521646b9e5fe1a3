WITH songs AS (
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
SELECT * FROM catalog
