SELECT gl_line_id, period, merchant_id FROM ledger_lines
