-- uses: project_total
WITH RECURSIVE reaches (member, ancestor) AS (
    SELECT uuid, uuid FROM projects
    UNION
    SELECT member, parent_uuid
    FROM reaches
    JOIN projects ON uuid = ancestor
    WHERE parent_uuid IN (SELECT uuid FROM projects)
),
upward AS (
    SELECT member AS project_uuid,
           max(ancestor) FILTER (parent.uuid IS NULL) AS root_uuid,
           CASE WHEN root_uuid IS NOT NULL THEN count(*) - 1 END::INT AS depth
    FROM reaches
    JOIN projects AS own ON own.uuid = ancestor
    LEFT JOIN projects AS parent ON parent.uuid = own.parent_uuid
    GROUP BY member
),
downward AS (
    SELECT ancestor AS project_uuid,
           count(*) AS family_size,
           ifnull(sum(project_usf), 0) AS family_usf,
           ifnull(sum(paid), 0)::DECIMAL(28, 2) AS family_paid
    FROM reaches
    JOIN projects ON uuid = member
    LEFT JOIN project_total ON project_total.project_uuid = member
    LEFT JOIN (SELECT project_id, sum(total_paid_amount) AS paid FROM job_costs GROUP BY ALL)
        ON project_id = id
    GROUP BY ancestor
)
SELECT * FROM upward JOIN downward USING (project_uuid)
