-- uses: flagged_export
WITH counts (rule, violations) AS (
    SELECT 'key_present', count(*) FROM flagged_export WHERE no_key
    UNION ALL
    SELECT 'key_format', count(*) FROM flagged_export WHERE NOT no_key AND NOT regexp_full_match(cnpj_completo, '\d{8}')
    UNION ALL
    SELECT 'key_unique', count(*) - count(DISTINCT cnpj_completo) FROM flagged_export WHERE NOT no_key
    UNION ALL
    SELECT 'primary_format', count(*) FROM flagged_export WHERE regexp_full_match(cnae_principal, '\d{7}') IS NOT TRUE
    UNION ALL
    SELECT 'activity_listed', count(*) FROM flagged_export WHERE NOT by_primary AND NOT by_secondary
    UNION ALL
    SELECT 'state_valid', count(*) FROM flagged_export
    WHERE regexp_full_match(uf, 'AC|AL|AP|AM|BA|CE|DF|ES|GO|MA|MT|MS|MG|PA|PB|PR|PE|PI|RJ|RN|RS|RO|RR|SC|SP|SE|TO|EX')
        IS NOT TRUE
    UNION ALL
    SELECT 'name_present', count(*) FROM flagged_export WHERE no_name
    UNION ALL
    SELECT 'code_format', count(*) FROM flagged_export
    WHERE NOT no_code AND NOT regexp_full_match(codigo_ibge_7, '\d{7}')
    UNION ALL
    SELECT 'month_valid', count(*) FROM flagged_export
    WHERE regexp_full_match(mes_competencia, '2024-(0[1-9]|1[0-2])') IS NOT TRUE
)
SELECT *, violations = 0 AS passed FROM counts
