WITH totals AS (
    SELECT search_engine_domain, search_keyword, round(any_value(k.revenue)::DECIMAL(30, 7), 2) AS whole,
        round(sum(f.revenue::DECIMAL(30, 7)), 2) AS per_file
    FROM keyword_revenue k JOIN per_file_report_backfill f USING (search_engine_domain, search_keyword) GROUP BY ALL
)
SELECT search_engine_domain, search_keyword, whole::DOUBLE AS whole_revenue, per_file::DOUBLE AS per_file_revenue,
    (whole - per_file)::DOUBLE AS difference
FROM totals WHERE whole != per_file
