WITH stripped AS (
    SELECT nullif(trim(COLUMNS(*), ' '), '') FROM prior_export
), typed AS (
    SELECT cnpj_completo, cnae_principal, cnae_secundario, upper(uf) AS uf,
           nullif(strip_accents(upper(regexp_replace(nome_municipio, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))),
                  '') AS nome_municipio,
           CASE WHEN regexp_full_match(codigo_ibge_7, '\d{7}') THEN codigo_ibge_7::INT END AS codigo_ibge_7,
           CASE WHEN regexp_full_match(mes_competencia, '\d{1,2}') AND try_cast(mes_competencia AS INT) BETWEEN 1 AND 12
                THEN '2024-' || lpad(mes_competencia, 2, '0')
                WHEN regexp_full_match(mes_competencia, '\d{4}-\d{2}')
                     AND right(mes_competencia, 2) BETWEEN '01' AND '12'
                THEN mes_competencia
           END AS mes_competencia
    FROM stripped
    WHERE cnpj_completo IS NOT NULL
)
SELECT *
FROM typed
QUALIFY row_number() OVER (
    PARTITION BY cnpj_completo
    ORDER BY mes_competencia NULLS LAST, cnae_principal NULLS LAST, cnae_secundario NULLS LAST, uf NULLS LAST,
             nome_municipio NULLS LAST, codigo_ibge_7 NULLS LAST
) = 1
