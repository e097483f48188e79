-- uses: gold_to_final
WITH checked AS (
    SELECT *, nullif(concat_ws(',',
        CASE WHEN NOT regexp_full_match(cnpj_completo, '\d{8}') THEN 'key_format' END,
        CASE WHEN regexp_full_match(cnae_principal, '\d{7}') IS NOT TRUE THEN 'primary_format' END,
        CASE WHEN regexp_full_match(
            uf, 'AC|AL|AP|AM|BA|CE|DF|ES|GO|MA|MT|MS|MG|PA|PB|PR|PE|PI|RJ|RN|RS|RO|RR|SC|SP|SE|TO|EX'
        ) IS NOT TRUE THEN 'state_valid' END,
        CASE WHEN coalesce(trim(nome_municipio, ' '), '') = '' THEN 'name_present' END,
        CASE WHEN codigo_ibge_7 NOT BETWEEN 1000000 AND 9999999 THEN 'code_format' END,
        CASE WHEN (mes_competencia LIKE '2025-%') IS NOT TRUE THEN 'month_valid' END
    ), '') AS broken_rules
    FROM gold_to_final
)
SELECT * EXCLUDE (broken_rules), if(broken_rules IS NULL, 'published', 'quarantine') AS destination, broken_rules
FROM checked
