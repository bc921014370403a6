WITH tables AS (
    SELECT 'a_budgets' AS source, to_json(t) AS cells FROM a_budgets AS t
    UNION ALL SELECT 'job_costs', to_json(t) FROM job_costs AS t
    UNION ALL SELECT 'budgets', to_json(t) FROM budgets AS t
    UNION ALL SELECT 'revisions', to_json(t) FROM revisions AS t
    UNION ALL SELECT 'revision_details', to_json(t) FROM revision_details AS t
    UNION ALL SELECT 'fx', to_json(t) FROM fx AS t
    UNION ALL SELECT 'projects', to_json(t) FROM projects AS t
    UNION ALL SELECT 'floors', to_json(t) FROM floors AS t
    UNION ALL SELECT 'budget_iterations', to_json(t) FROM budget_iterations AS t
),
frequencies AS (
    SELECT source, column_name,
           cells ->> column_name AS value,
           json_type(cells, column_name) = 'VARCHAR'
               AND NOT regexp_matches(column_name, '_(date|at)$') AS is_text,
           count(*) AS held
    FROM (SELECT *, unnest(json_keys(cells)) AS column_name FROM tables)
    GROUP BY ALL
)
SELECT source, column_name,
       sum(held)::BIGINT AS row_count,
       ifnull(max(held) FILTER (value IS NULL), 0) AS null_count,
       count(value) AS distinct_count,
       ifnull(max(held) FILTER (value IS NOT NULL), 0) AS top_count,
       (max(length(value)) FILTER (is_text))::INT AS max_length
FROM frequencies
GROUP BY ALL
