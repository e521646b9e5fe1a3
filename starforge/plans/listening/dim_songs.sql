SELECT DISTINCT ON (song_id) song_id, title, artist_id, year, duration
FROM song_records
WHERE song_id IS NOT NULL
ORDER BY song_id, source_file, record_no
