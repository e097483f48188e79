-- uses: gold_before_and_after
SELECT CASE grouping(uf, cod_mun_rfb) WHEN 0 THEN 'code' WHEN 1 THEN 'state' ELSE 'total' END AS level,
       uf, cod_mun_rfb,
       count(*) FILTER (old_code IS NULL AND new_code IS NOT NULL) AS recovered,
       count(*) FILTER (old_code IS NOT NULL AND new_code IS NULL) AS lost,
       count(*) FILTER (old_code <> new_code) AS changed,
       count(*) FILTER (old_code IS NULL AND new_code IS NULL) AS remaining
FROM gold_before_and_after
WHERE (old_code = new_code) IS NOT TRUE
GROUP BY ROLLUP (uf, cod_mun_rfb)
