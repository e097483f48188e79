-- uses: silver_to_gold, registry_names
WITH january AS (FROM silver_to_gold WHERE mes_competencia = '2025-01'),
orphans AS (
    SELECT cod_mun_rfb, coalesce(uf, '') AS uf, count(*) AS row_count
    FROM january ANTI JOIN registry_names USING (cod_mun_rfb)
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY row_count DESC, cod_mun_rfb NULLS LAST, uf))::INT AS position, *,
       (SELECT count(*) FROM january) AS month_rows, (sum(row_count) OVER ())::BIGINT AS orphan_rows
FROM orphans
QUALIFY position <= 50
