-- Closed months of the report window.
SELECT CAST(month_start AS DATE) AS base_month
FROM (SELECT unnest(generate_series(TIMESTAMP '@spine_first@', TIMESTAMP '@spine_last@', INTERVAL 1 MONTH)) AS month_start)
WHERE @spine_nonempty@
