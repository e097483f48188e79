-- Each company's first Gold row of every month, with the folder it is stored in.
-- uses: silver_to_gold
SELECT cnpj_basico AS cnpj_completo, cnae_principal, cnae_secundario, uf, nome_municipio, codigo_ibge_7,
       mes_competencia, left(mes_competencia, 4)::INT AS ano, right(mes_competencia, 2)::INT AS mes
FROM silver_to_gold
QUALIFY row_number() OVER (PARTITION BY cnpj_basico, mes_competencia ORDER BY record_id) = 1
