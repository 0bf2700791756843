SELECT l.accepted_month, l.approved_vertical, count(*) AS accepted_count, count(c.account_id) AS case_count,
       count(*) FILTER (WHERE reached > 0) AS started_count, count(*) FILTER (WHERE reached = 6) AS all_milestones_count,
       count(c.install_date) AS installed_count, count(*) FILTER (WHERE c.status = 'Implementation Complete') AS completed_count,
       count(*) FILTER (WHERE l.activation_month IS NOT NULL AND l.activated_arr > 0) AS activated_count,
       median(CAST(date_diff('day', l.accepted_date, c.install_date) AS DOUBLE)) AS days_to_install,
       median(CAST(date_diff('day', l.accepted_date, l.first_transaction_date) AS DOUBLE)) AS days_to_first_transaction
FROM merchant_lifecycle l
LEFT JOIN (SELECT *, (welcome_call_date IS NOT NULL)::INT + (onboarding_date IS NOT NULL)::INT
                     + (menu_build_date IS NOT NULL)::INT + (menu_consult_date IS NOT NULL)::INT
                     + (follow_up_consult_date IS NOT NULL)::INT + (final_consult_date IS NOT NULL)::INT AS reached
           FROM implementation_cases) c ON c.account_id = l.account_id
GROUP BY l.accepted_month, l.approved_vertical
