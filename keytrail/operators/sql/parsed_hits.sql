-- Valued hits, with engine and keyword on the searches.
SELECT *, search_keyword NOT IN ('<error>', '') AS is_known FROM valued_hits LEFT JOIN parse_referrer USING (referrer)
