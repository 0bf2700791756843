SELECT gl_line_id, period,
       nullif(regexp_extract(line_memo, '(?:ADPID#_|ADPID#|ADPAID#)([A-Z0-9]{9})', 1), '') AS employee_id
FROM ledger_scope
