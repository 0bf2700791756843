SELECT activation_month, approved_vertical, sales_channel, lead_source, CAST(count(*) AS BIGINT) AS merchant_count,
       CAST(sum(approved_arr) AS DECIMAL(28, 2)) AS approved_arr,
       CAST(sum(activated_arr) AS DECIMAL(28, 2)) AS activated_arr,
       CAST(sum(first_full_month_gpv) AS DECIMAL(28, 2)) AS first_full_month_gpv,
       CAST(sum(first_full_month_processing_revenue) AS DECIMAL(28, 2)) AS first_full_month_processing_revenue,
       CAST(sum(first_full_month_software_revenue) AS DECIMAL(28, 2)) AS first_full_month_software_revenue
FROM acquisition_cohort
GROUP BY activation_month, approved_vertical, sales_channel, lead_source
