FROM (WITH cutoff AS (SELECT DATE '2022-01-01') FROM ({cpi_level_known_before}))
UNION ALL
FROM (WITH cutoff AS (SELECT DATE '2023-01-01') FROM ({cpi_level_known_before}))
UNION ALL
FROM (WITH cutoff AS (SELECT DATE '2024-01-01') FROM ({cpi_level_known_before}))
