-- uses: company_months
SELECT * FROM company_months WHERE mes_competencia = '2025-03'
