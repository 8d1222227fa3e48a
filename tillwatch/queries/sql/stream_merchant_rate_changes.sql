SELECT * EXCLUDE (is_overall) FROM ${judged_days} WHERE NOT is_overall
