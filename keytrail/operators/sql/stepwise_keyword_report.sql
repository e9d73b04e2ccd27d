SELECT * FROM keyword_revenue
