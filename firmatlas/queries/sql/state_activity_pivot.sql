-- uses: gold_to_final, logistics
WITH held AS (
    SELECT uf, cnpj_completo,
           unnest(list_append(string_split(replace(cnae_secundario, ' ', ''), ','), cnae_principal)) AS code
    FROM gold_to_final
)
SELECT uf,
       count(DISTINCT cnpj_completo) AS company_count,
       count(DISTINCT cnpj_completo) FILTER (code LIKE '4930%') AS group_4930,
       count(DISTINCT cnpj_completo) FILTER (code LIKE '5211%') AS group_5211,
       count(DISTINCT cnpj_completo) FILTER (code LIKE '5250%') AS group_5250,
       count(DISTINCT cnpj_completo) FILTER (code LIKE '5310%') AS group_5310,
       count(DISTINCT cnpj_completo) FILTER (code LIKE '5320%') AS group_5320
FROM held
WHERE code IN (SELECT unnest(codes) FROM logistics)
GROUP BY uf
