SELECT seq, user_id || ',' || item_id || ',' || category_id || ',' || behavior || ',' || floor(epoch(ts))::BIGINT AS payload
FROM ${behaviors}
WHERE payload IS NOT NULL AND NOT regexp_matches(behavior, '[,\r\n]')
