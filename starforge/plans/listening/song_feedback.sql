WITH events AS (
    SELECT artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page,
           registration, sessionId, song, status, ts, userAgent, userId, min((source_file, line_no)) AS first_line
    FROM listen_log WHERE userId <> '' GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY userId, sessionId
                                 ORDER BY ts NULLS FIRST, itemInSession NULLS FIRST, first_line) AS place
    FROM events
),
credited AS (
    SELECT f.page, p.song, p.artist
    FROM numbered f ASOF JOIN (SELECT * FROM numbered WHERE page = 'NextSong') p
      ON f.userId = p.userId AND f.sessionId IS NOT DISTINCT FROM p.sessionId AND f.place >= p.place
)
SELECT song, artist, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(*) FILTER (WHERE page = 'Thumbs Up') AS thumbs_up,
       count(*) FILTER (WHERE page = 'Thumbs Down') AS thumbs_down,
       count(*) FILTER (WHERE page = 'Add to Playlist') AS playlist_adds
FROM credited GROUP BY song, artist
