SELECT original_merchant_id, first_full_month, first_full_month_gpv, first_full_month_processing_revenue,
       first_full_month_software_revenue
FROM merchant_base
