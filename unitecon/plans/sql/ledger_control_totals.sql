SELECT r.period, r.raw_lines, r.raw_amount,
       CAST(coalesce(s.scoped_lines, 0) AS BIGINT) AS scoped_lines,
       CAST(coalesce(s.scoped_amount, 0) AS DECIMAL(28, 2)) AS scoped_amount,
       CAST(coalesce(m.monthly_amount, 0) AS DECIMAL(28, 2)) AS monthly_amount
FROM (SELECT period, CAST(count(*) AS BIGINT) AS raw_lines, CAST(sum(amount) AS DECIMAL(28, 2)) AS raw_amount
      FROM gl_lines GROUP BY period) r
LEFT JOIN (SELECT period, count(*) AS scoped_lines, sum(amount) AS scoped_amount
           FROM ledger_scope GROUP BY period) s ON s.period = r.period
LEFT JOIN (SELECT period, sum(amount) AS monthly_amount FROM ledger_monthly GROUP BY period) m
       ON m.period = r.period
