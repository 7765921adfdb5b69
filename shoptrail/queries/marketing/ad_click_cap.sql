SELECT * FROM ${ad_clicks}
QUALIFY user_id IS NULL OR ad_id IS NULL OR ts IS NULL
     OR row_number() OVER (PARTITION BY user_id, ad_id, ts::DATE ORDER BY ts, seq) <= 100
