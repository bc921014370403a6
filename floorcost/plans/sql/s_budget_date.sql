SELECT uuid, created_date, created_date::DATE::TIMESTAMP AS sg_budget_date FROM revisions
