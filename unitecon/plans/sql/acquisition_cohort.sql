SELECT * FROM merchant_dimension WHERE activated_arr > 0 AND activation_month >= DATE '@report_start@'
