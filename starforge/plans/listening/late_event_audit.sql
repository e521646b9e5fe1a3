WITH lines AS (
    SELECT source_file, ts, CAST(make_timestamp(ts * 1000) AS DATE) AS day,
           CAST(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS file_date
    FROM listen_log
)
SELECT source_file, file_date, count(*) AS lines,
       count(*) FILTER (WHERE day < file_date) AS earlier,
       count(*) FILTER (WHERE day > file_date) AS later,
       min(ts) AS min_ts, max(ts) AS max_ts
FROM lines GROUP BY source_file, file_date
