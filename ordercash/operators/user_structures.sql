-- Units whose viewer list names the user.
SELECT structure_id FROM org_unit WHERE list_contains(viewer_ids, ${user_id})
