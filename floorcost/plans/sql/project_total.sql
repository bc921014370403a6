SELECT project_uuid, usf::DOUBLE AS project_usf, desks::DOUBLE AS project_desks
FROM (
    SELECT project_uuid,
           sum(ifnull(floor_usf::DECIMAL(24, 5), 0.00001)) AS usf,
           sum(ifnull(floor_desks, 0.01)) AS desks
    FROM floors
    GROUP BY ALL
)
WHERE usf > 0
