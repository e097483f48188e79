-- uses: bronze_to_silver
WITH companies AS (
    SELECT list(DISTINCT (mes_competencia || '-01')::TIMESTAMP) AS months
    FROM bronze_to_silver
    WHERE mes_competencia IS NOT NULL
    GROUP BY cnpj_basico
), calendar AS (
    SELECT unnest(generate_series(min(list_min(months)), max(list_max(months)), INTERVAL 1 MONTH)) AS day FROM companies
), presence AS (
    SELECT day, list_contains(months, day) AS here, list_contains(months, day - INTERVAL 1 MONTH) AS here_before,
           list_min(months) = day AS is_new
    FROM calendar JOIN companies ON day >= list_min(months)
)
SELECT strftime(day, '%Y-%m') AS mes_competencia,
       count(*) FILTER (here) AS present,
       count(*) FILTER (is_new) AS entered,
       count(*) FILTER (here AND here_before) AS stayed,
       count(*) FILTER (here AND NOT here_before AND NOT is_new) AS returned,
       count(*) FILTER (here_before AND NOT here) AS exited
FROM presence
GROUP BY day
