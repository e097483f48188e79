-- uses: unresolved_causes
SELECT uf, count(*) AS row_count, (row_number() OVER (ORDER BY count(*) DESC, uf NULLS LAST))::INT AS position
FROM unresolved_causes
GROUP BY uf
