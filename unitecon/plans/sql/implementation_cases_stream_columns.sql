SELECT account_id, case_id, status, created_at, install_date, install_resource, extra_days, extra_person,
       planned_units
FROM implementation_cases
