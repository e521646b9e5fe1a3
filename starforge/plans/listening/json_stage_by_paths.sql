SELECT artist, auth, firstName AS first_name, gender, itemInSession AS item_in_session,
       lastName AS last_name, length, level, location, method, page, registration,
       sessionId AS session_id, song, status, ts, userAgent AS user_agent, userId AS user_id,
       source_file, line_no
FROM listen_log
