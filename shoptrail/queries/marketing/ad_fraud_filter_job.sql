WITH source AS (
  SELECT * FROM ${ad_click_records}
  QUALIFY row_number() OVER (PARTITION BY user_id, ad_id, ts::DATE ORDER BY ts, seq) <= 100
)
SELECT * FROM ${province_counts}
