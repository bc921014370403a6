SELECT uuid, project_uuid FROM budgets
