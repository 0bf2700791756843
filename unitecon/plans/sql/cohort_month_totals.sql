SELECT activation_month, approved_vertical, sales_channel, lead_source,
       CAST(sum(merchant_count) OVER w AS BIGINT) AS month_merchant_count,
       CAST(sum(approved_arr) OVER w AS DECIMAL(38, 2)) AS month_approved_arr,
       CAST(sum(activated_arr) OVER w AS DECIMAL(38, 2)) AS month_activated_arr,
       CAST(sum(first_full_month_gpv) OVER w AS DECIMAL(38, 2)) AS month_first_full_month_gpv,
       CAST(sum(first_full_month_processing_revenue) OVER w AS DECIMAL(38, 2))
         AS month_first_full_month_processing_revenue,
       CAST(sum(first_full_month_software_revenue) OVER w AS DECIMAL(38, 2))
         AS month_first_full_month_software_revenue,
       CAST(CASE WHEN lead_source = 'BDR'
                 THEN sum(CASE WHEN lead_source = 'BDR' THEN merchant_count ELSE 0 END) OVER w ELSE 0 END AS BIGINT)
         AS month_bdr_merchant_count,
       CAST(CASE WHEN lead_source = 'BDR'
                 THEN sum(CASE WHEN lead_source = 'BDR' THEN activated_arr ELSE 0 END) OVER w ELSE 0 END
            AS DECIMAL(38, 2)) AS month_bdr_activated_arr,
       CAST(CASE WHEN lead_source = 'Merchant Referral'
                 THEN sum(CASE WHEN lead_source = 'Merchant Referral' THEN merchant_count ELSE 0 END) OVER w
                 ELSE 0 END AS BIGINT) AS month_referral_count
FROM cohort_segment_stats
WINDOW w AS (PARTITION BY activation_month)
