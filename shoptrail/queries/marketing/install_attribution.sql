WITH actions AS (SELECT * FROM ${app_events} WHERE user_id IS NOT NULL AND ts IS NOT NULL),
     installs AS (SELECT user_id, min(ts) AS install_ts FROM actions WHERE behavior = 'INSTALL' GROUP BY user_id),
     clicks AS (SELECT * FROM actions WHERE behavior = 'CLICK' AND channel IS NOT NULL)
SELECT installs.user_id, install_ts, first(channel ORDER BY ts DESC, channel) AS channel, max(ts) AS click_ts,
       count(DISTINCT channel) AS channels_clicked
FROM installs LEFT JOIN clicks ON clicks.user_id = installs.user_id AND ts <= install_ts
GROUP BY installs.user_id, install_ts
