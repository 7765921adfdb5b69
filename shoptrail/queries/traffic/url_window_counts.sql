SELECT * FROM ${url_hits_per_window}
