SELECT lm.*, m.original_merchant_id, l.first_full_month
FROM ledger_monthly lm
JOIN merchant_ids m ON m.merchant_id = lm.merchant_id AND m.original_merchant_id IS NOT NULL
JOIN merchant_lifecycle l ON l.original_merchant_id = m.original_merchant_id
WHERE lm.merchant_id IS NOT NULL AND lm.period >= DATE '@report_start@'
  AND lm.pnl_l1 IN ('Revenue', 'Cost Of Revenue') AND l.activation_month >= DATE '@revenue_cohort_start@'
