-- The snapshots with the calendar month that follows each.
-- uses: corrected_snapshots
SELECT *, strftime((mes_competencia || '-01')::DATE + INTERVAL 1 MONTH, '%Y-%m') AS next_month FROM corrected_snapshots
