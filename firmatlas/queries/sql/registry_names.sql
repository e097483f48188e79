-- One folded name per registry code.
-- uses: load_municipalities
SELECT cod_mun_rfb, min(nullif(strip_accents(nome_mun_rfb), '')) AS nome_municipio
FROM load_municipalities
WHERE cod_mun_rfb IS NOT NULL
GROUP BY cod_mun_rfb
