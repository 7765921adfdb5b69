SELECT window_start, window_end, channel, behavior, count(*) AS cnt FROM ${promotion_windows} GROUP BY ALL
