SELECT original_merchant_id, lead_source, bdr_user_id, bdr_id FROM merchant_base
