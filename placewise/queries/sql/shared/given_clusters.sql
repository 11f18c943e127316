SELECT location, arg_min(group_no, entry_id) AS cluster FROM place_groups WHERE location IS NOT NULL GROUP BY location
