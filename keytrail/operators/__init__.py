"""DataFrame operators for hit ordering, journeys, attribution, referrers, order lines and graphs."""
