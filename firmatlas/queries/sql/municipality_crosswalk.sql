-- uses: crosswalk_variants
SELECT * EXCLUDE (with_exceptions) FROM crosswalk_variants WHERE with_exceptions
