-- uses: padded_exceptions, registry_names, bronze_to_silver
SELECT cod_mun_rfb, uf_rfb, codigo_ibge_7, uf_ibge,
       NOT EXISTS (FROM registry_names n WHERE n.cod_mun_rfb = e.cod_mun_rfb) AS unknown_code,
       stored_target IS NOT NULL AND NOT EXISTS (FROM official_areas WHERE cd_mun = stored_target) AS unknown_target,
       (SELECT count(*) FROM padded_exceptions o WHERE o.cod_mun_rfb = e.cod_mun_rfb) > 1 AS repeated_code,
       (SELECT count(*) FROM bronze_to_silver s WHERE s.cod_mun_rfb = e.cod_mun_rfb) AS silver_rows
FROM padded_exceptions e
