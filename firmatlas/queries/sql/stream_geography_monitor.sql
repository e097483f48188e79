-- uses: silver_to_gold
SELECT load_date,
       count(*) AS gold_rows,
       count(*) FILTER (mes_competencia < strftime(load_date, '%Y-%m')) AS late_rows,
       count(*) FILTER (uf = 'EX') AS abroad_rows,
       count(*) FILTER (codigo_ibge_7 IS NULL AND uf IS DISTINCT FROM 'EX') AS gap_rows,
       gap_rows * 20 > gold_rows AS alert
FROM silver_to_gold
JOIN (SELECT record_id, make_timestamp(epoch_us(loaded_at))::DATE AS load_date FROM establishments) USING (record_id)
GROUP BY load_date
