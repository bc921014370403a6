SELECT project_code, id,
       row_number() OVER newest_first::INT AS rn,
       submitted_date, signed_off_date, line_count, total,
       (total - lead(total) OVER newest_first)::DECIMAL(28, 2) AS total_change,
       (signed_off_date - submitted_date::DATE)::INT AS days_to_sign
FROM (
    SELECT project_code, id,
           first(submitted_date ORDER BY submitted_date DESC NULLS FIRST) AS submitted_date,
           max(signed_off_date) AS signed_off_date,
           count(*) AS line_count,
           ifnull(sum(initial_cost), 0)::DECIMAL(28, 2) AS total
    FROM a_budgets
    GROUP BY ALL
)
WINDOW newest_first AS (PARTITION BY project_code ORDER BY submitted_date DESC NULLS FIRST, id DESC)
