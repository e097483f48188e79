SELECT count(*) AS row_count, row_count >= 500 AS passed FROM prior_export
