-- uses: flagged_export
SELECT count(*) AS total_rows,
       count(*) FILTER (by_primary) AS primary_rows,
       count(*) FILTER (by_secondary) AS secondary_rows,
       count(*) FILTER (by_primary AND by_secondary) AS both_rows,
       count(*) FILTER (NOT by_primary AND NOT by_secondary) AS unlisted_rows,
       unlisted_rows = 0 AS passed
FROM flagged_export
