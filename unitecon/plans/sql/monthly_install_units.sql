SELECT s.base_month,
       CAST((SELECT sum(c.planned_units) FROM implementation_cases c
             WHERE date_trunc('month', c.install_date) = s.base_month) AS BIGINT) AS install_units
FROM spine s
