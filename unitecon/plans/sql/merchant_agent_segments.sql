SELECT original_merchant_id, dealer_group, agent_class, merchant_type FROM merchant_base
