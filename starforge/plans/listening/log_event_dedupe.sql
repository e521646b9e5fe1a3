SELECT artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
       method, page, registration, sessionId, song, status, ts, userAgent, userId,
       count(*) AS deliveries,
       min({'f': source_file, 'l': line_no}).f AS first_file,
       min({'f': source_file, 'l': line_no}).l AS first_line
FROM listen_log
GROUP BY artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
         method, page, registration, sessionId, song, status, ts, userAgent, userId
