-- With hits as: repaired_hits
SELECT * FROM keyword_revenue
