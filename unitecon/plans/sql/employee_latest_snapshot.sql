SELECT e.*
FROM employee_functions e
JOIN (SELECT file_month, file_id,
             row_number() OVER (PARTITION BY file_month ORDER BY file_date DESC, synced_at DESC, file_id DESC) AS rn
      FROM employee_functions) last_file
  ON last_file.file_month = e.file_month AND last_file.file_id = e.file_id AND last_file.rn = 1
