-- uses: a_translated, a_revision_rank, project_divisors
SELECT *
FROM a_translated
JOIN (SELECT id FROM a_revision_rank WHERE rn = 1) USING (id)
JOIN project_divisors USING (project_code)
