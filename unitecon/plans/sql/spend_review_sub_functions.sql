SELECT DISTINCT sub_function
FROM ledger_lines
WHERE period = DATE '@spend_review_month@' AND cac_class <> 'Non CAC'
