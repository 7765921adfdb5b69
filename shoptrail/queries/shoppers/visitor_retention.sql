WITH seen AS (SELECT user_id, ts::DATE AS day FROM ${behaviors}
              WHERE behavior = 'pv' AND user_id IS NOT NULL AND ts IS NOT NULL),
     cohorts AS (SELECT user_id, min(day) AS cohort_day FROM seen GROUP BY user_id),
     sizes AS (SELECT cohort_day, count(*) AS cohort_size FROM cohorts GROUP BY cohort_day)
SELECT cohort_day, day - cohort_day AS days_later, count(DISTINCT user_id) AS visitors, cohort_size,
       visitors / cohort_size AS retention
FROM seen JOIN cohorts USING (user_id) JOIN sizes USING (cohort_day) GROUP BY cohort_day, days_later, cohort_size
