SELECT * EXCLUDE (is_overall, merchant_id) FROM ${judged_days} WHERE is_overall
