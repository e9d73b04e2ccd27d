"""Markov chain and graph reports on visitors' keyword and page transitions."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytrail.functions import keywords
from keytrail.operators.chains import (
    hitting_probability,
    estimate_transitions,
    absorption_probabilities,
)
from keytrail.operators.credit import parsed_events
from keytrail.operators.engines import ReferrerParser, SearchEngines
from keytrail.operators.graphs import nearest_sources
from keytrail.operators.ranking import total
from keytrail.operators.timeline import flag_purchases, build_timeline
from keytrail.schema import KEYWORD
from keytrail.session import materialize
from keytrail.sources.tables import Tables

# Keywords are lowercase, so they cannot collide with these sentinel states.
_START, _WON, _LOST = "START", "WON", "LOST"


def compute_removal_effects(
    hits: DataFrame, parser: ReferrerParser, top_n: int = 20
) -> DataFrame:
    """Compute the share of conversions lost by removing each of the ``top_n`` most searched keywords.

    The Markov chain has one state per keyword. It is first reduced to an equivalent chain over only
    the top keywords, so each removal effect requires solving just a small linear system.
    """
    searches = materialize(_search_transitions(hits, parser), "searches")
    start_transitions = searches.filter("opens").select(F.lit(_START), "state")
    transitions = estimate_transitions(
        searches.select("state", "next_state").union(start_transitions)
    )

    keyword_transitions = transitions.filter(
        keywords.is_known("state") & (F.col("state") != _START)
    )
    top_keywords = (
        keyword_transitions.select("state", "visits")
        .distinct()
        .orderBy(F.desc("visits"), "state")
        .limit(top_n)
    )
    states = [row.state for row in top_keywords.collect()]
    matrix = absorption_probabilities(
        transitions, [*states, _START], [*states, _WON, _LOST]
    )
    baseline = _conversion_probability(matrix)
    effects = [
        (
            1 - _conversion_probability(matrix, without=index) / baseline
            if baseline
            else 0.0
        )
        for index in range(len(states))
    ]

    effect = F.map_from_arrays(
        F.lit(states).cast("array<string>"), F.lit(effects).cast("array<double>")
    )[F.col(KEYWORD)]
    return top_keywords.toDF(KEYWORD, "searches").withColumns(
        {
            "removal_effect": effect,
            "revenue_at_risk": effect * total(searches, "revenue"),
        }
    )


def compute_page_values(hits: DataFrame, max_steps: int = 20) -> DataFrame:
    """Estimate each page's probability of reaching a purchase within ``max_steps``, using observed transitions."""
    is_purchase = F.col("is_purchase")
    is_page = F.isnotnull("pagename")
    flagged_hits = flag_purchases(hits.filter(F.isnotnull("ip")))
    timeline = build_timeline(flagged_hits, is_page | is_purchase, ties=("pagename",))
    page_hits = timeline.with_neighbours(following=("pagename", "is_purchase")).filter(
        is_page
    )

    # A purchase without a page name is not a state in the chain, but still counts as a conversion.
    is_conversion = is_purchase | (
        F.isnull("next_pagename") & F.isnotnull("next_is_purchase")
    )
    next_page = F.when(~is_purchase, F.col("next_pagename"))
    transitions = estimate_transitions(
        page_hits.select("pagename", next_page, is_conversion).toDF(
            "state", "next_state", "wins"
        )
    )
    return (
        transitions.select("state", "visits")
        .distinct()
        .join(
            hitting_probability(transitions, F.col("wins"), max_steps), "state", "left"
        )
        .selectExpr(
            "state AS pagename",
            "visits AS hits",
            "coalesce(chance, 0D) AS purchase_chance",
        )
    )


def compute_click_depth(hits: DataFrame, engines: SearchEngines) -> DataFrame:
    """Compute each page's minimum number of clicks from a search landing page, or null if unreachable."""
    pages = hits.filter(F.isnotnull("page_url"))
    landing_pages = pages.filter(engines.matches("referrer")).select(
        F.col("page_url").alias("node")
    )
    edges = (
        pages.select("referrer", "page_url").dropna().distinct().toDF("node", "target")
    )
    depths = nearest_sources(edges, landing_pages).toDF(
        "page_url", "depth", "nearest_landing"
    )
    return pages.select("page_url").distinct().join(depths, "page_url", "left")


def _search_transitions(hits: DataFrame, parser: ReferrerParser) -> DataFrame:
    """Return one transition per search with its attributed ``revenue``; ``opens`` flags a journey's first search."""
    is_purchase = F.col("is_purchase")
    next_is_purchase = ~F.col("next_is_search")
    next_state = F.when(is_purchase | next_is_purchase, _WON).otherwise(
        F.coalesce(f"next_{KEYWORD}", F.lit(_LOST))
    )
    revenue = F.when(is_purchase, F.col("order_value")).when(
        next_is_purchase, F.col("next_order_value")
    )
    events = parsed_events(hits, parser).with_neighbours(
        ("is_purchase",), (KEYWORD, "is_search", "order_value")
    )
    return events.filter("is_search").select(
        F.col(KEYWORD).alias("state"),
        next_state.alias("next_state"),
        F.coalesce("previous_is_purchase", F.lit(True)).alias("opens"),
        revenue.alias("revenue"),
    )


def _conversion_probability(matrix: np.ndarray, without: int | None = None) -> float:
    """Return the conversion probability from the start state, optionally removing the keyword at index ``without``.

    Rows of the transition ``matrix`` are the keywords, then START. Columns are the keywords, then WON and LOST.
    """
    indices = [index for index in range(len(matrix) - 1) if index != without]
    start_row, won_col = -1, -2
    keyword_probs = np.linalg.solve(
        np.eye(len(indices)) - matrix[np.ix_(indices, indices)],
        matrix[indices, won_col],
    )
    return float(
        matrix[start_row, indices] @ keyword_probs + matrix[start_row, won_col]
    )


def markov_keyword_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the removal effect and revenue at risk for the stored log's twenty most searched keywords."""
    tables = Tables(spark, data_dir)
    return compute_removal_effects(tables.hits, tables.parser)


def page_purchase_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of a purchase within twenty transitions for each page in the stored log."""
    return compute_page_values(Tables(spark, data_dir).hits)


def click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the click depth from the nearest search landing page for each page in the stored log."""
    tables = Tables(spark, data_dir)
    return compute_click_depth(tables.hits, tables.engines)
