"""Column names and schemas shared across the library."""

# Hit log fields, in the order that collectors write them.
LOG_FIELDS = (
    "hit_time_gmt",
    "date_time",
    "user_agent",
    "ip",
    "event_list",
    "geo_city",
    "geo_region",
    "geo_country",
    "pagename",
    "page_url",
    "product_list",
    "referrer",
)

# Fields required for purchase attribution.
REQUIRED_FIELDS = ("event_list", "hit_time_gmt", "ip", "product_list", "referrer")

ENGINE = "search_engine_domain"
KEYWORD = "search_keyword"

HITS = ", ".join(f"{name} string" for name in ("source_file", *LOG_FIELDS))
HIT_FILES = "object_key string, arrived_at timestamp, content string"
ARRIVAL_NOTICES = "notice_id bigint, received_at timestamp, payload string"
SEARCH_ENGINES = "engine_domain string, keyword_param string"
SUFFIX_RULES = "suffix_rule string, is_private boolean"
REPORT = f"{ENGINE} string, {KEYWORD} string, revenue double"
