WITH attempts AS ${attempts_in_order},
     failures AS (
       SELECT *, (SELECT min(other.ts) FROM attempts AS other
                  WHERE other.user_id = this.user_id
                    AND other.ts BETWEEN this.ts - INTERVAL 2 SECOND AND this.ts) AS check_set_at
       FROM attempts AS this WHERE failed)
SELECT user_id, ip, event_type, ts FROM failures
WINDOW one_check AS (PARTITION BY user_id, check_set_at)
QUALIFY count(*) OVER one_check >= 2 AND place = min(place) OVER one_check
