-- The exceptions with comparable codes and states.
WITH stripped AS (
    SELECT *, nullif(regexp_replace(cod_mun_rfb, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') AS code
    FROM geo_exceptions
)
SELECT CASE WHEN length(code) < 4 THEN lpad(code, 4, '0') ELSE code END AS cod_mun_rfb,
       upper(uf_rfb) AS uf_rfb,
       codigo_ibge_7 AS stored_target,
       CASE WHEN regexp_full_match(codigo_ibge_7, '\d{7}') THEN codigo_ibge_7::INT END AS codigo_ibge_7,
       upper(uf_ibge) AS uf_ibge
FROM stripped
