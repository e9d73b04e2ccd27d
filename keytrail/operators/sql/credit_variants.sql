-- Last-touch credit under each variation of the rules: what a purchase or a touch is, within what
-- journeys run besides the ip, and what breaks the ties left in hit order.
WITH described AS (
    SELECT h.*, typed.cleaned AS term, channel
    FROM parsed_hits h
    LEFT JOIN url_params typed ON typed.url = page_url AND param_name = 'k'
    LEFT JOIN outside_entries USING (referrer, page_url)
), varied AS (
    SELECT *,
        if(variant = 'any_event', lists_purchase, is_purchase) AS buys,
        CASE variant WHEN 'channel' THEN channel IS NOT NULL WHEN 'site_search' THEN term IS NOT NULL
            ELSE coalesce(is_search, false) END AS is_touch,
        CASE variant WHEN 'per_file' THEN source_file WHEN 'per_browser' THEN user_agent END AS scope,
        CASE variant WHEN 'channel' THEN [page_url] WHEN 'site_search' THEN [page_url] WHEN 'landing' THEN [pagename]
            WHEN 'place' THEN [geo_country, geo_region, geo_city] WHEN 'browser' THEN [user_agent] END AS ties
    FROM (
        SELECT *, unnest([
            'any_event', 'channel', 'site_search', 'per_file', 'per_browser', 'landing', 'place', 'browser'
        ]) AS variant
        FROM described
    )
), numbered AS (
    SELECT *, row_number() OVER hit_order AS step,
        count(*) FILTER (buys) OVER (hit_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS journey_num
    FROM varied
    LEFT JOIN (SELECT product_list, sum(revenue) AS list_value FROM list_lines GROUP BY ALL) USING (product_list)
    WINDOW hit_order AS (
        PARTITION BY variant, ip, scope
        ORDER BY hit_time_gmt NULLS FIRST, buys, referrer NULLS FIRST, product_list NULLS FIRST,
            ties[1] NULLS FIRST, ties[2] NULLS FIRST, ties[3] NULLS FIRST, hit_id
    )
)
SELECT *,
    ip IS NOT NULL AND bool_or(is_touch) OVER journey AND bool_or(buys) OVER journey AS is_earned,
    is_earned AND step = max(step) FILTER (is_touch) OVER journey AS credited,
    if(credited, coalesce(max(list_value) FILTER (buys) OVER journey, 0), 0) AS revenue,
    credited AND bool_or(is_malformed_order) OVER journey AS earns_malformed,
    max(user_agent) FILTER (buys) OVER journey AS purchase_user_agent
FROM numbered
WINDOW journey AS (PARTITION BY variant, ip, scope, journey_num)
