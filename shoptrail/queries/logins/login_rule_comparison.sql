WITH source AS ${logins}
SELECT user_id, fails,
       (SELECT count(*) FROM ${bursts} AS w WHERE w.user_id = failing.user_id) AS burst_warnings,
       (SELECT count(*) FROM ${bursts_without_reset} AS w WHERE w.user_id = failing.user_id) AS no_reset_warnings,
       (SELECT count(*) FROM ${failure_pairs} AS w WHERE w.user_id = failing.user_id) AS consecutive_warnings,
       (SELECT count(*) FROM ${quick_failure_pairs} AS w WHERE w.user_id = failing.user_id) AS pattern_warnings
FROM (SELECT user_id, count(*) AS fails FROM ${attempts_in_order} WHERE failed GROUP BY user_id) AS failing
