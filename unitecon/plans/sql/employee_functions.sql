SELECT w.file_id, w.employee_id, w.file_date, CAST(date_trunc('month', w.file_date) AS DATE) AS file_month,
       w.synced_at, w.position_status, w.worker_category, w.department_code, w.agent_id, p.sub_function
FROM worker_snapshots w
LEFT JOIN pnl_account_departments p ON p.account_department_id = '58|' || CAST(w.department_code AS VARCHAR)
WHERE w.worker_category <> 'Contractor - 1099' AND w.position_status IN ('Active', 'Leave')
