"""Identify search engine referrers and extract their keywords."""

import re
from collections import defaultdict
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytrail.functions import keywords, urls
from keytrail.functions.text import lower
from keytrail.operators.columns import with_column_once
from keytrail.operators.domains import SuffixRules
from keytrail.schema import ENGINE, KEYWORD

# The default engines, each mapped to the query parameter that holds its keyword,
# and the fallback parameter for any other engine.
DEFAULT_ENGINES = {"google.com": "q", "bing.com": "q", "yahoo.com": "p"}
DEFAULT_PARAM = "q"


class SearchEngines:
    """The configured search engines, as a mapping from registered domain to keyword parameter."""

    def __init__(self, params: Mapping[str, str] = DEFAULT_ENGINES) -> None:
        self.params = dict(params)
        self.domains = sorted(self.params)

    def matches(self, text: Column | str) -> Column:
        """Check whether a configured domain occurs anywhere in the text; null if the text is null.

        The match is intentionally loose: a dot matches any character. ``search_match_audit`` reports
        the resulting false positives.
        """
        if not self.domains:
            return F.when(F.isnotnull(text), False)
        domain_labels = [domain.split(".") for domain in self.domains]
        pattern = "|".join(".".join(map(re.escape, labels)) for labels in domain_labels)
        # Prefilter on each domain's first label: it is several times faster than the regex and rules out most hits.
        may_match = F.greatest(
            F.lit(False),
            *(F.contains(text, F.lit(labels[0])) for labels in domain_labels)
        )
        return (may_match | F.isnull(text)) & F.rlike(text, F.lit(pattern))

    def lists(self, domain_col: str, ignore_case: bool = False) -> Column:
        """Check whether ``domain_col`` holds one of the configured domains."""
        if ignore_case:
            return lower(domain_col).isin([domain.lower() for domain in self.domains])
        return F.col(domain_col).isin(self.domains)

    def keyword_param(self) -> Column:
        """Return the name of the keyword query parameter for the row's engine."""
        return self._by_param(F.lit)

    def raw_keyword(self) -> Column:
        """Extract the URL-encoded keyword from the row's referrer; empty if there is none."""
        return self._by_param(lambda name: urls.raw_param("referrer", name))

    def _by_param(self, build_expr: Callable[[str], Column]) -> Column:
        domains_by_param = defaultdict(list)
        for domain in self.domains:
            if self.params[domain] != DEFAULT_PARAM:
                domains_by_param[self.params[domain]].append(domain)
        cases = (
            F.when(F.col(ENGINE).isin(domains), build_expr(name))
            for name, domains in domains_by_param.items()
        )
        return F.coalesce(*cases, build_expr(DEFAULT_PARAM))


class ReferrerParser(SearchEngines):
    """The configured search engines plus the suffix rules needed to resolve a referrer's engine."""

    def __init__(self, params: Mapping[str, str], suffixes: SuffixRules) -> None:
        super().__init__(params)
        self.suffixes = suffixes

    def with_engine(self, df: DataFrame) -> DataFrame:
        """Add ``search_engine_domain``, the registered domain of the ``referrer``."""
        return self.suffixes.with_domain(df, urls.host("referrer"), ENGINE)

    def with_keyword(self, df: DataFrame) -> DataFrame:
        """Add ``search_engine_domain`` and the normalized ``search_keyword``; both are null if ``referrer`` is null."""
        df = with_column_once(self.with_engine(df), "_raw", self.raw_keyword())
        keyword = F.when(F.col("_raw") == "", keywords.HIDDEN).otherwise(
            keywords.normalize_keyword(urls.form_decode("_raw"))
        )
        return with_column_once(df, KEYWORD, keyword).drop("_raw")

    def searches(self, hits: DataFrame) -> DataFrame:
        """Filter ``hits`` to searches and add their engine and keyword."""
        return self.with_keyword(hits.filter(self.matches("referrer")))
