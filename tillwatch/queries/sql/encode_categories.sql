SELECT *
FROM (SELECT payment_id, CASE WHEN in_test THEN 'test' ELSE 'train' END AS side, v.feature,
             coalesce(code, -1) AS code
      FROM ${category_values} v
      LEFT JOIN ${category_codes} c ON v.feature = c.feature AND v.level IS NOT DISTINCT FROM c.level)
PIVOT (max(code) FOR feature IN (
    'payment_channel', 'payment_group', 'payment_currency', 'payment_type', 'card_type', 'card_family',
    'card_association', 'buyer_city', 'buyer_country', 'merchant_work_beginning_date', 'merchant_city',
    'merchant_type', 'merchant_company_type', 'merchant_source_name', 'merchant_segment',
    'merchant_onboarding_source', 'bin_first_2', 'bin_first_4'))
