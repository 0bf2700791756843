SELECT account_id, case_id, status, created_at, welcome_call_date, onboarding_date, menu_build_date,
       menu_consult_date, follow_up_consult_date, final_consult_date, install_date, install_resource,
       extra_days, extra_person, planned_units
FROM (
  SELECT c.*,
         CAST((coalesce(c.extra_days, 0) + 1) * ((CASE WHEN c.extra_person THEN 1 ELSE 0 END) + 1) AS INTEGER)
           AS planned_units,
         row_number() OVER (PARTITION BY c.account_id
                            ORDER BY CASE WHEN c.status = 'Implementation Complete' THEN 1 ELSE 2 END,
                                     c.created_at, c.case_id) AS case_rank
  FROM impl_cases c
  WHERE c.case_type = '@case_type@'
    AND c.account_id IN (SELECT m.account_id
                         FROM merchant_ids m
                         JOIN agent_days a ON a.agent_id = m.agent_id AND a.day = m.accepted_date
                         WHERE a.is_dealer = false)
)
WHERE case_rank = 1
