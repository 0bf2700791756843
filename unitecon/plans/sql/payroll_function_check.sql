WITH booked AS (
  SELECT s.period, e.employee_id, s.sub_function AS ledger_function, s.amount
  FROM ledger_scope s,
       LATERAL (SELECT nullif(regexp_extract(s.line_memo, '(ADPID#_|ADPID#|ADPAID#)([A-Z0-9]{9})', 2), '') AS employee_id) e
  WHERE e.employee_id IS NOT NULL
), census AS (
  SELECT file_month, employee_id, sub_function, true AS listed
  FROM employee_latest_snapshot
  QUALIFY row_number() OVER (PARTITION BY file_month, employee_id ORDER BY synced_at DESC) = 1
)
SELECT b.period, b.employee_id, b.ledger_function, CAST(sum(b.amount) AS DECIMAL(28, 2)) AS amount,
       count(*) AS line_count, any_value(c.sub_function) AS census_function,
       coalesce(bool_or(c.listed), false) AS in_census,
       CASE WHEN bool_or(c.listed) THEN any_value(c.sub_function) IS NOT DISTINCT FROM b.ledger_function END
         AS function_matches
FROM booked b
LEFT JOIN census c ON c.file_month = b.period AND c.employee_id = b.employee_id
GROUP BY b.period, b.employee_id, b.ledger_function
