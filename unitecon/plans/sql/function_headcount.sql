SELECT s.base_month,
       CAST(count(DISTINCT CASE WHEN e.sub_function = 'BDR' THEN e.employee_id END) AS BIGINT) AS bdr_headcount,
       CAST(count(DISTINCT CASE WHEN e.sub_function = 'Commission Only' THEN e.employee_id END) AS BIGINT)
         AS commission_headcount,
       CAST(count(DISTINCT CASE WHEN e.sub_function = 'Salary' THEN e.employee_id END) AS BIGINT) AS salary_headcount,
       CAST(count(DISTINCT CASE WHEN e.sub_function = 'Dealer Management' THEN e.employee_id END) AS BIGINT)
         AS dealer_mgmt_headcount,
       CAST(count(DISTINCT CASE WHEN e.sub_function = 'Sales Management' THEN e.employee_id END) AS BIGINT)
         AS sales_mgmt_headcount
FROM spine s
LEFT JOIN employee_latest_snapshot e ON e.file_month = s.base_month
GROUP BY s.base_month
