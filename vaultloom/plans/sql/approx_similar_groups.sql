SELECT group_a, group_b, jaccard AS similarity
FROM {audience_overlaps}
WHERE users_a >= 5 AND users_b >= 5 AND jaccard >= 0.5
