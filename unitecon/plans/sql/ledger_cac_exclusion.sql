SELECT gl_line_id, period, cac_treatment FROM ledger_lines
