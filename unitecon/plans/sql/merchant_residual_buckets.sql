SELECT original_merchant_id, residual_share, residual_band FROM merchant_base
