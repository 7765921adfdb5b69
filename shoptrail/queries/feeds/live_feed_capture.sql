SELECT seq, feed, line FROM feed_lines
UNION ALL
SELECT seq, 'action', payload FROM action_messages
