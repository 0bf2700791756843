SELECT s.base_month,
       CAST((SELECT count(*) FROM implementation_cases c
             WHERE date_trunc('month', c.welcome_call_date) = s.base_month) AS BIGINT) AS welcome_call_count,
       CAST((SELECT count(*) FROM implementation_cases c
             WHERE date_trunc('month', c.onboarding_date) = s.base_month) AS BIGINT) AS onboarding_count,
       CAST((SELECT count(*) FROM implementation_cases c
             WHERE date_trunc('month', c.menu_build_date) = s.base_month) AS BIGINT) AS menu_build_count,
       CAST((SELECT count(*) FROM implementation_cases c
             WHERE date_trunc('month', c.menu_consult_date) = s.base_month) AS BIGINT) AS menu_consult_count,
       CAST((SELECT count(*) FROM implementation_cases c
             WHERE date_trunc('month', c.follow_up_consult_date) = s.base_month) AS BIGINT) AS follow_up_consult_count,
       CAST((SELECT count(*) FROM implementation_cases c
             WHERE date_trunc('month', c.final_consult_date) = s.base_month) AS BIGINT) AS final_consult_count
FROM spine s
