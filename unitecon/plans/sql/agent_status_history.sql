-- Snapshots with equal status lie in one period when as many snapshots of other statuses come before each.
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY agent_id ORDER BY day)
            - row_number() OVER (PARTITION BY agent_id, employee_id, agent_type, is_dealer, sales_channel ORDER BY day) AS others
  FROM agent_days
)
SELECT agent_id, min(day) AS valid_from, max(day) AS valid_to, employee_id, agent_type, is_dealer, sales_channel,
       count(*) AS snapshot_days, date_diff('day', min(day), max(day)) + 1 - count(*) AS missing_days
FROM numbered
GROUP BY agent_id, employee_id, agent_type, is_dealer, sales_channel, others
