SELECT original_merchant_id, agent_id, employee_id, agent_type, agent_is_dealer, sales_channel FROM merchant_base
