SELECT m.*, i.install_units, a.non_dealer_restaurant, a.non_dealer_express, a.non_dealer_smb, a.dealer_restaurant,
       a.dealer_express, a.dealer_smb, a.activated_total, p.salary_productive, p.commission_productive,
       p.bdr_productive, h.bdr_headcount, h.commission_headcount, h.salary_headcount, h.dealer_mgmt_headcount,
       h.sales_mgmt_headcount
FROM monthly_milestones m
JOIN monthly_install_units i ON i.base_month = m.base_month
JOIN monthly_activations a ON a.base_month = m.base_month
JOIN monthly_productive_headcount p ON p.base_month = m.base_month
JOIN function_headcount h ON h.base_month = m.base_month
