SELECT * EXCLUDE (origin) FROM ${bursts_by_origin} WHERE origin = 'table'
