SELECT uuid, id FROM projects
