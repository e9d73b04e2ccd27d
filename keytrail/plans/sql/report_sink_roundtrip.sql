SELECT DATE '2024-03-18' AS report_date, * FROM keyword_revenue
