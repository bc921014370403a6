WITH entries AS (
    SELECT project_id, date_trunc('month', posted_at)::DATE AS month,
           ifnull(total_paid_amount, 0) AS paid,
           synced_at < '2025-01-01' AS known,
           greatest(datediff('month', posted_at, synced_at), 0) AS lag,
           datediff('month', posted_at, TIMESTAMP '2024-12-01') AS age
    FROM job_costs
    WHERE posted_at < '2025-01-01' AND synced_at IS NOT NULL
),
steps AS (
    SELECT k, sum(paid) FILTER (lag <= k) AS base, sum(paid) FILTER (lag <= k + 1) AS grown
    FROM (SELECT unnest(range(max(age))) AS k FROM entries)
    JOIN entries ON known AND age > k
    GROUP BY k
    HAVING base > 0 AND grown > 0
),
months AS (
    SELECT project_id, month, age,
           ifnull(sum(paid) FILTER (known), 0)::DECIMAL(28, 2) AS known_paid,
           ifnull(sum(paid) FILTER (NOT known), 0)::DECIMAL(28, 2) AS later_paid
    FROM entries
    GROUP BY ALL
)
SELECT * EXCLUDE (age),
       known_paid * ifnull((SELECT product(grown::DOUBLE / base) FROM steps WHERE k >= age), 1)
           AS expected_paid
FROM months
