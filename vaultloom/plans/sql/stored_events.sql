SELECT DISTINCT group_id, user_id, user_id_from, event, event_dt FROM {stored_chains}
