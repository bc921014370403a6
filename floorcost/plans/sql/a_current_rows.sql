-- uses: a_translated, a_revision_rank
SELECT * FROM a_translated WHERE id IN (SELECT id FROM a_revision_rank WHERE rn = 1)
