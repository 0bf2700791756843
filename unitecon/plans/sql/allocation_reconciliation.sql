SELECT original_merchant_id, activation_month, lead_source,
       CAST(sum(CASE WHEN lead_source = 'BDR' THEN 1 ELSE 0 END) OVER w - bdr_merchant_count AS BIGINT)
         AS bdr_count_check,
       CAST(sum(CASE WHEN lead_source = 'BDR' THEN activated_arr ELSE 0 END) OVER w - month_bdr_activated_arr
            AS DECIMAL(38, 2)) AS bdr_arr_check,
       deal_cost,
       coalesce((sum(CASE WHEN lead_source = 'BDR' THEN activated_arr ELSE 0 END) OVER w
                 - month_bdr_activated_arr) <> 0 AND deal_cost <> 0, false) AS flagged
FROM cac_allocation
WINDOW w AS (PARTITION BY activation_month)
