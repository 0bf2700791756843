SELECT g.gl_line_id, g.period, g.account_department_id, g.account_number, g.department_number, g.class_name,
       g.amount, g.tagged_merchant_id, g.memo, g.line_memo,
       p.pnl_l1, p.pnl_l2, p.pnl_l3, p.sub_function, p.cac_class
FROM gl_lines g
JOIN pnl_account_departments p ON p.account_department_id = g.account_department_id
WHERE p.ebitda_presentation = 'EBITDA'
  AND p.net_revenue_presentation = 'Net Revenue'
  AND coalesce(g.class_name, 'na') NOT IN ('Enterprise', 'Strategic Partner')
  AND g.amount <> 0
  AND g.account_number NOT LIKE '6950%'
  AND p.pnl_l2 <> 'G&A'
  AND p.pnl_l3 <> 'Severance'
