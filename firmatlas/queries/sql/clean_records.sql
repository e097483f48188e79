WITH stripped AS (
    SELECT record_id,
           nullif(regexp_replace(replace(COLUMNS(* EXCLUDE (record_id, source_path, loaded_at)), '"', ''),
                                 '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), ''),
           CASE WHEN regexp_matches(source_path, 'ano=\d{4}/mes=\d{1,2}/')
                THEN regexp_extract(source_path, 'ano=(\d{4})/mes=(\d{1,2})/', ['y', 'm'])
                ELSE regexp_extract(source_path, '(?:^|\D)(\d{4})-(\d{2})(?:\D|$)', ['y', 'm'])
           END AS shown
    FROM establishments
)
SELECT * EXCLUDE (shown) REPLACE (
           upper(uf) AS uf,
           CASE WHEN length(cod_mun_rfb) < 4 THEN lpad(cod_mun_rfb, 4, '0') ELSE cod_mun_rfb END AS cod_mun_rfb
       ),
       CASE WHEN try_cast(shown.m AS INT) BETWEEN 1 AND 12 THEN shown.y || '-' || lpad(shown.m, 2, '0') END
           AS mes_competencia
FROM stripped
