-- uses: a_translated
SELECT id, category, cpi AS at_cpi FROM a_translated
