WITH group_log AS {stage_group_log}
SELECT * FROM {resolved_events} JOIN {created_groups} USING (group_id)
