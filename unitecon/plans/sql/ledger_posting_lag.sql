SELECT *, CASE WHEN final_amount <> 0 THEN CAST(posted_to_date AS DOUBLE) / CAST(final_amount AS DOUBLE) END AS complete_share
FROM (
  SELECT period, sub_function, posted_month, posted_amount,
         CAST(sum(posted_amount) OVER (PARTITION BY period, sub_function ORDER BY posted_month) AS DECIMAL(38, 2))
           AS posted_to_date,
         CAST(sum(posted_amount) OVER (PARTITION BY period, sub_function) AS DECIMAL(38, 2)) AS final_amount
  FROM (SELECT s.period, s.sub_function, CAST(date_trunc('month', g.posted_at) AS DATE) AS posted_month,
               CAST(sum(g.amount) AS DECIMAL(28, 2)) AS posted_amount
        FROM gl_lines g
        JOIN (SELECT DISTINCT gl_line_id, account_department_id, period, sub_function, cac_class FROM ledger_scope) s
          ON s.gl_line_id = g.gl_line_id AND s.account_department_id = g.account_department_id
        WHERE s.cac_class <> 'Non CAC'
        GROUP BY ALL)
)
