SELECT url AS referrer, param_name, param_value FROM url_params WHERE url IN (SELECT referrer FROM hits)
