SELECT feature, level,
       (row_number() OVER (PARTITION BY feature ORDER BY level NULLS LAST) - 1)::INTEGER AS code
FROM (SELECT DISTINCT feature, level FROM ${category_values}
      WHERE NOT in_test AND feature <> 'merchant_register_date')
