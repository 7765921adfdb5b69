SELECT * FROM ${ad_clicks_by_province_job}
