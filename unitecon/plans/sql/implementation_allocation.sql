SELECT *,
       CASE WHEN other_cost = 0
            THEN CASE WHEN total_amount IS NULL THEN NULL
                      WHEN staffed_units + milestone_count = 0 THEN 0.0
                      ELSE CAST(total_amount AS DOUBLE) / (staffed_units + milestone_count) END
            ELSE installer_cost + other_cost END AS allocated_total
FROM (
  SELECT *, installer_unit_cost * staffed_units AS installer_cost, other_unit_cost * milestone_count AS other_cost
  FROM (
    SELECT *,
           CASE WHEN installers_amount IS NULL OR month_staffed_units IS NULL THEN NULL
                WHEN month_staffed_units = 0 THEN 0.0
                ELSE CAST(installers_amount AS DOUBLE) / month_staffed_units END AS installer_unit_cost,
           CASE WHEN other_amount IS NULL OR month_milestones IS NULL THEN NULL
                WHEN month_milestones = 0 THEN 0.0
                ELSE CAST(other_amount AS DOUBLE) / month_milestones END AS other_unit_cost
    FROM implementation_costing
  )
)
