-- uses: flagged_export
SELECT count(*) AS total_rows,
       count(*) FILTER (no_name) AS blank_names,
       count(*) FILTER (no_code) AS blank_codes,
       count(*) FILTER (no_name AND no_code) AS both_blank,
       blank_names - both_blank AS only_name,
       blank_codes - both_blank AS only_code,
       coalesce(100 * both_blank / nullif(total_rows, 0), 0) AS impact_pct
FROM flagged_export
