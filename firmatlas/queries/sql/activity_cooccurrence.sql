-- uses: flagged_records, logistics
WITH held AS (
    SELECT DISTINCT cnpj_basico, unnest(list_append(tokens, cnae_principal)) AS code
    FROM flagged_records
    WHERE active AND cnpj_basico IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS companies FROM held
)
SELECT a.code AS listed_code, b.code AS other_code, count(*) AS pair_companies,
       a.companies AS listed_companies, b.companies AS other_companies,
       count(*) * (SELECT count(DISTINCT cnpj_basico) FROM held) / (a.companies * b.companies) AS lift
FROM counted a JOIN counted b ON a.cnpj_basico = b.cnpj_basico AND a.code <> b.code
WHERE a.code IN (SELECT unnest(codes) FROM logistics)
GROUP BY a.code, b.code, a.companies, b.companies
