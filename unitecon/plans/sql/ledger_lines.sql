SELECT s.*,
       coalesce(s.tagged_merchant_id, nullif(regexp_extract(s.line_memo, '[a-z0-9]{24}'), '')) AS merchant_id,
       CASE
         WHEN s.pnl_l3 IN ('Cost of Revenue Allocation', 'Software Cost Of Revenue', 'Transaction Cost Of Revenue',
                           'Services Cost Of Revenu', 'Services Cost Of Revenue', 'Hardware Cost Of Revenue')
              AND s.sub_function IN ('Call Center', 'Deployment', 'Implementation', 'Shared Services')
           THEN 'exclude from CAC'
         WHEN s.pnl_l3 = 'Cost of Revenue Allocation' THEN 'the rest of allocations'
         ELSE 'keep as CAC'
       END AS cac_treatment,
       CASE
         WHEN s.account_number IN ('502020', '570019') THEN 'Shipping Cost of Revenue'
         WHEN s.pnl_l3 IN ('Allocations', 'Building Lease Payments', 'Cloud Services', 'Contractors and Consultants',
                           'Equipment And Supplies', 'Facilities And Other', 'Marketing Expenses', 'Misc Expenses',
                           'Other Outside Services', 'Taxes') THEN 'Facilities & 3rd Party Services'
         WHEN s.pnl_l3 IN ('401(K) Match', 'Employee Welfare', 'Other Employee Expenses', 'Payroll Benefits',
                           'Payroll Taxes') THEN 'Fringe Benefits'
         WHEN s.pnl_l3 IN ('Bonuses', 'Commissions') THEN 'Bonuses Commissions'
         WHEN s.pnl_l3 IN ('Commissions Capitalization', 'Commissions Amortization') THEN 'GAAP Commissions'
         WHEN s.pnl_l3 = 'Merchant Capital Program' AND lower(s.memo) LIKE 'referred%'
              AND s.line_memo = 'Client Referral Bonus' THEN 'Merchant Referral'
         WHEN s.pnl_l3 = 'Merchant Capital Program' THEN 'Other Referral'
         ELSE s.pnl_l3
       END AS unit_economics_l3
FROM ledger_scope s
