SELECT w.*,
       coalesce(r.cost_per_install_unit, 0.0) AS cost_per_install_unit,
       coalesce(r.cost_per_milestone, 0.0) AS milestone_unit_cost,
       coalesce(r.cost_per_install_unit, 0.0) * w.completed_units AS install_cost,
       6 * coalesce(r.cost_per_milestone, 0.0) + coalesce(r.cost_per_install_unit, 0.0) * w.completed_units
         AS standard_cost,
       sum(w.staffed_units) OVER (PARTITION BY w.activation_month) AS month_staffed_units,
       sum(w.milestone_count) OVER (PARTITION BY w.activation_month) AS month_milestones,
       r.installers_amount, r.other_amount, r.total_amount
FROM merchant_work_units w
LEFT JOIN unit_rates r ON r.base_month = w.rate_month
