-- uses: bronze_to_silver, registry_names
SELECT * FROM bronze_to_silver ANTI JOIN registry_names USING (cod_mun_rfb)
