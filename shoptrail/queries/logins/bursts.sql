WITH attempts AS ${attempts_in_order},
     failures AS (
       SELECT *, (SELECT min(other.ts) FROM attempts AS other
                  WHERE other.failed AND other.user_id = this.user_id
                    AND other.ts BETWEEN this.ts - INTERVAL 2 SECOND AND this.ts) + INTERVAL 2 SECOND AS check_ts
       FROM attempts AS this WHERE failed)
SELECT user_id, min(ts) AS first_fail_ts, max(ts) AS last_fail_ts, count(*) AS fail_count
FROM failures
WHERE NOT EXISTS (FROM attempts AS other
                  WHERE NOT other.failed AND other.user_id = failures.user_id
                    AND other.place > failures.place AND other.ts <= check_ts)
GROUP BY user_id, check_ts HAVING fail_count >= 2
