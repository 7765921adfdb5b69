SELECT seq, token[1] AS ip, token[3] AS user_name, try_strptime(token[4], '%d/%m/%Y:%H:%M:%S') AS ts,
       token[6] AS method, token[7] AS url
FROM (SELECT seq, string_split(line, ' ') AS token FROM access_lines)
WHERE regexp_full_match(token[4], '\d\d/\d\d/\d\d\d\d:\d\d:\d\d:\d\d') AND year(ts) BETWEEN 1970 AND 2099 AND url <> ''
