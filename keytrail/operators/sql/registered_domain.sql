SELECT host, domain AS registered_domain, count(*) AS hits FROM hits JOIN url_domains ON url = referrer GROUP BY ALL
