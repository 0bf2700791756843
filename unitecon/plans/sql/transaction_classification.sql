SELECT t.transaction_id, t.agent_id, t.payroll_id, t.merchant_id, m.original_merchant_id, t.completed_at,
       CASE WHEN t.type = 'residual' THEN t.completed_at - INTERVAL 1 MONTH ELSE t.completed_at END AS accrual_at,
       t.type, t.type_label, t.description,
       CASE WHEN t.description ILIKE 'Activation - Invoice Funding%' AND NOT (t.description ILIKE '%rue%')
            THEN 'invoice_funding' ELSE t.type END AS type_detail,
       CASE WHEN t.type = 'residual' THEN
              CASE WHEN t.description ILIKE '%referral residual%' THEN 'Referral Residual'
                   WHEN t.description ILIKE '%Qualified Account Executive%' THEN 'Qualified Account Executive'
                   WHEN t.description ILIKE '%Area Manager Residual%' THEN 'Area Manager Residuals'
                   WHEN t.description ILIKE '%silver%' THEN 'Silver Tier True Up'
                   WHEN t.description ILIKE '%gold%' THEN 'Gold Tier True Up'
                   WHEN t.description ILIKE '%Office Residuals%' THEN 'Office Residuals'
                   WHEN t.description ILIKE '%PSF%' THEN 'PSF Revenue Share'
                   WHEN t.description ILIKE '%Senior Sales Partner Residual%' THEN 'Senior Sales Partner Residual'
                   WHEN t.description ILIKE '%Guaranteed%' THEN 'Residual Guaranteed True-Up'
                   WHEN t.description ILIKE '%40% / 20% Residual%' THEN '40% / 20% Residual True Up'
                   WHEN t.description ILIKE '%True Up%' THEN 'Residual True Up'
                   WHEN t.description ILIKE 'Residual for%'
                        AND (length(t.description) = 37 OR t.description ILIKE '%part 2%') THEN 'Monthly Residuals'
                   ELSE 'Other Residuals' END
            WHEN t.type = 'miscellaneous' AND t.description ILIKE '%Office Residuals%' THEN 'Office Residuals'
            ELSE 'Non Residual' END AS residual_detail,
       t.amount
FROM agent_transactions t
JOIN merchant_ids m ON m.merchant_id = t.merchant_id AND m.original_merchant_id IS NOT NULL
WHERE t.completed_at >= TIMESTAMP '@compensation_start@'
