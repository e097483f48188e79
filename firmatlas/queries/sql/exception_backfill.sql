-- uses: gold_before_and_after
SELECT * FROM gold_before_and_after WHERE old_name IS DISTINCT FROM new_name OR old_code IS DISTINCT FROM new_code
