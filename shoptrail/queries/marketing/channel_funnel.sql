WITH actions AS (SELECT (user_id, channel) AS journey, * FROM ${app_events} WHERE user_id IS NOT NULL AND ts IS NOT NULL),
     clicks AS (SELECT journey, channel, min(ts) AS since FROM actions WHERE behavior = 'CLICK' GROUP BY ALL),
     downloads AS (SELECT journey, min(ts) AS since FROM actions JOIN clicks USING (journey)
                   WHERE behavior = 'DOWNLOAD' AND ts >= clicks.since GROUP BY journey),
     installs AS (SELECT journey, min(ts) AS since FROM actions JOIN downloads USING (journey)
                  WHERE behavior = 'INSTALL' AND ts >= downloads.since GROUP BY journey),
     uninstalls AS (SELECT journey, min(ts) AS since FROM actions JOIN installs USING (journey)
                    WHERE behavior = 'UNINSTALL' AND ts >= installs.since GROUP BY journey)
SELECT channel, count(*) AS clicked, count(downloads.since) AS downloaded, count(installs.since) AS installed,
       count(uninstalls.since) AS uninstalled, installed / clicked AS install_rate
FROM clicks LEFT JOIN downloads USING (journey) LEFT JOIN installs USING (journey) LEFT JOIN uninstalls USING (journey)
GROUP BY channel
