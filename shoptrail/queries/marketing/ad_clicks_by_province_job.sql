WITH source AS ${ad_click_records}
SELECT * FROM ${province_counts}
