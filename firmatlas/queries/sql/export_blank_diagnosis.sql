-- uses: flagged_export
WITH states AS (
    SELECT uf, count(*) AS total_rows,
           count(*) FILTER (no_name) AS blank_names, count(*) FILTER (no_code) AS blank_codes
    FROM flagged_export
    GROUP BY uf
)
SELECT *, (row_number() OVER (ORDER BY blank_names + blank_codes DESC, uf NULLS LAST))::INT AS position
FROM states
WHERE blank_names + blank_codes > 0
