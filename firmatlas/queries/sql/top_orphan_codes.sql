-- uses: bronze_to_silver, registry_names
WITH orphans AS (
    SELECT cod_mun_rfb, coalesce(uf, '') AS uf, count(*) AS row_count
    FROM bronze_to_silver ANTI JOIN registry_names USING (cod_mun_rfb)
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY row_count DESC, cod_mun_rfb NULLS LAST, uf))::INT AS position, *
FROM orphans
QUALIFY position <= 50
