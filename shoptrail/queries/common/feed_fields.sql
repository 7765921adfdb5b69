-- Every comma-separated line with its trimmed fields as text and as integers.
SELECT seq, feed, line, text,
       list_transform(text, lambda f: CASE WHEN regexp_full_match(f, '[+-]?[0-9]+') THEN TRY_CAST(f AS BIGINT) END) AS number
FROM (
  SELECT *, list_transform(string_split(line, ','),
                           lambda f: nullif(regexp_replace(f, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')) AS text
  FROM feed_lines
)
