-- Each site's snapshot of its latest month.
-- uses: corrected_snapshots
SELECT *
FROM corrected_snapshots
QUALIFY mes_competencia = max(mes_competencia) OVER (PARTITION BY cnpj_basico, cnpj_ordem)
