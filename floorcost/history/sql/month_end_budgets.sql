-- uses: revisions_with_totals
WITH month_ends AS (
    SELECT last_day(unnest(generate_series(
               date_trunc('month', min(created_date)), max(created_date), INTERVAL 1 MONTH
           ))) AS month_end
    FROM revisions
)
SELECT budget_uuid, month_end, uuid AS revision_uuid, total,
       last_day(created_date) = month_end AS revised
FROM revisions_with_totals
JOIN month_ends ON created_date::DATE <= month_end
QUALIFY live AND row_number() OVER (
    PARTITION BY budget_uuid, month_end ORDER BY created_date DESC, uuid DESC
) = 1
