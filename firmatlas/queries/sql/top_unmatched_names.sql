-- uses: unresolved_causes, municipality_crosswalk
SELECT (row_number() OVER (ORDER BY count(*) DESC, cod_mun_rfb))::INT AS position,
       cod_mun_rfb, registry_name, count(*) AS row_count
FROM unresolved_causes
WHERE cod_mun_rfb IN (SELECT cod_mun_rfb FROM municipality_crosswalk GROUP BY ALL HAVING count(codigo_ibge_7) = 0)
GROUP BY cod_mun_rfb, registry_name
QUALIFY position <= 100
