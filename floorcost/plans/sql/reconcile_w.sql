-- uses: line_level, map_project_code
WITH booked AS (SELECT project_uuid, ifnull(sum(COLUMNS('^jcr_(.*)')), 0) AS "\1"
                FROM map_project_code GROUP BY ALL),
     shown AS (SELECT project_uuid,
                      ifnull(fsum(COLUMNS('^jcr_(.*)_per_usf') * project_total_usf), 0) AS "\1"
               FROM line_level GROUP BY ALL)
SELECT project_uuid, measure,
       booked_sum::DECIMAL(28, 2) AS source_total,
       shown_sum::DECIMAL(28, 2) AS report_total,
       (report_total - source_total)::DECIMAL(28, 2) AS difference,
       difference = 0 AS balanced
FROM (UNPIVOT booked ON COLUMNS(* EXCLUDE (project_uuid)) INTO NAME measure VALUE booked_sum)
JOIN (UNPIVOT shown ON COLUMNS(* EXCLUDE (project_uuid)) INTO NAME measure VALUE shown_sum)
    USING (project_uuid, measure)
