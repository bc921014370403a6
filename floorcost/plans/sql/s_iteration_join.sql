SELECT * EXCLUDE (synced_at),
       (SELECT max(stage_name) FROM budget_iterations AS stage
        WHERE stage.uuid = budget_iteration_uuid) AS stage_name
FROM revisions
