SELECT project_uuid, floor_usf, floor_desks FROM floors
