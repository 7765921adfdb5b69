SELECT *, 'No' || rnk || ':  URL=' || url || '  hits=' || cnt AS report_line FROM ${hot_urls_job}
