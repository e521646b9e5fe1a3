SELECT DISTINCT ON (source_file) *
FROM song_records
ORDER BY source_file, record_no
