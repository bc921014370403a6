SELECT project_uuid, floor_name,
       sum(ifnull(floor_usf::DECIMAL(24, 5), 0.00001))::DOUBLE AS floor_usf,
       sum(ifnull(floor_desks, 0.01))::DOUBLE AS floor_desks
FROM floors
GROUP BY ALL
