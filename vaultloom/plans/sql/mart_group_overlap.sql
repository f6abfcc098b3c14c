SELECT * FROM {audience_overlaps} WHERE shared_users >= 10
