SELECT * FROM $group_stats WHERE id IS NOT NULL
