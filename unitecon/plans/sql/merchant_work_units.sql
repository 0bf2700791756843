SELECT merchant_id, original_merchant_id, status, activation_month, rate_month, install_completed_flag,
       extra_days, installers_count,
       CAST((extra_days + install_completed_flag) * installers_count AS INTEGER) AS completed_units,
       CAST((extra_person + has_resource) * (extra_days + 1) AS INTEGER) AS staffed_units,
       welcome_call_flag, onboarding_flag, menu_build_flag, menu_consult_flag, follow_up_consult_flag,
       final_consult_flag,
       CAST(welcome_call_flag + onboarding_flag + menu_build_flag + menu_consult_flag + follow_up_consult_flag
            + final_consult_flag AS INTEGER) AS milestone_count
FROM (
  SELECT mi.merchant_id, mi.original_merchant_id, c.status, l.activation_month, s.base_month AS rate_month,
         CAST(CASE WHEN c.status = 'Implementation Complete'
                     OR CAST(date_trunc('month', c.install_date) AS DATE) <= s.base_month THEN 1 ELSE 0 END
              AS INTEGER) AS install_completed_flag,
         CAST(coalesce(c.extra_days, 0) AS INTEGER) AS extra_days,
         CASE WHEN c.extra_person THEN 1 ELSE 0 END AS extra_person,
         CASE WHEN c.install_resource IS NOT NULL THEN 1 ELSE 0 END AS has_resource,
         CAST((CASE WHEN c.extra_person THEN 1 ELSE 0 END)
              + (CASE WHEN c.status = 'Implementation Complete'
                        OR CAST(date_trunc('month', c.install_date) AS DATE) <= s.base_month THEN 1 ELSE 0 END)
              AS INTEGER) AS installers_count,
         CAST(CASE WHEN c.welcome_call_date IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS welcome_call_flag,
         CAST(CASE WHEN c.onboarding_date IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS onboarding_flag,
         CAST(CASE WHEN c.menu_build_date IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS menu_build_flag,
         CAST(CASE WHEN c.menu_consult_date IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS menu_consult_flag,
         CAST(CASE WHEN c.follow_up_consult_date IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS follow_up_consult_flag,
         CAST(CASE WHEN c.final_consult_date IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS final_consult_flag
  FROM implementation_cases c
  JOIN merchant_ids mi ON mi.account_id = c.account_id
  JOIN merchant_lifecycle l ON l.original_merchant_id = mi.original_merchant_id
  LEFT JOIN spine s ON s.base_month = l.activation_month
  WHERE c.created_at >= TIMESTAMP '@report_start@'
)
