SELECT gl_line_id, period, unit_economics_l3 FROM ledger_lines
