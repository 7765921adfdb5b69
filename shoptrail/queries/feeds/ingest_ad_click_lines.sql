SELECT * FROM ${ad_click_records}
