WITH stripped AS (
    SELECT nullif(regexp_replace(COLUMNS(*), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') FROM municipalities
)
SELECT CASE WHEN length(cod_mun_rfb) < 4 THEN lpad(cod_mun_rfb, 4, '0') ELSE cod_mun_rfb END AS cod_mun_rfb,
       upper(nome_mun_rfb) AS nome_mun_rfb
FROM stripped
