WITH suspects AS (
  SELECT 'feed_lines' AS source, seq, feed, line AS raw,
         len(text) >= CASE feed WHEN 'receipt' THEN 3 WHEN 'login' THEN 4 WHEN 'order' THEN 4 ELSE 5 END AS shaped
  FROM ${feed_fields}
  WHERE seq NOT IN (
    SELECT seq FROM ${behavior_records} UNION ALL SELECT seq FROM ${login_records}
    UNION ALL SELECT seq FROM ${ad_click_records} UNION ALL SELECT seq FROM ${order_records}
    UNION ALL SELECT seq FROM ${receipt_records})
  UNION ALL
  SELECT 'action_messages', seq, NULL, payload, CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
  FROM action_messages WHERE seq NOT IN (SELECT seq FROM ${action_records})
  UNION ALL
  SELECT 'access_lines', seq, NULL, line, len(string_split(line, ' ')) >= 7
  FROM access_lines WHERE seq NOT IN (SELECT seq FROM ${access_records})
)
SELECT source, seq, feed,
       CASE WHEN feed NOT IN ('behavior', 'login', 'ad_click', 'order', 'receipt') THEN 'unknown_feed'
            WHEN regexp_full_match(coalesce(raw, ''), '[\x00-\x20]*') THEN 'blank'
            WHEN shaped THEN 'bad_value'
            ELSE 'bad_shape' END AS reason,
       raw
FROM suspects
