"""Mine the frequent page paths that visitors follow after landing from a search."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytrail.functions.aggregates import count_as, sums
from keytrail.operators.engines import SearchEngines
from keytrail.operators.journeys import JOURNEY_KEY
from keytrail.operators.sequences import SLICE, SlicedSequences, with_salt
from keytrail.operators.timeline import flag_hits, build_timeline
from keytrail.session import materialize, get_shuffle_partitions
from keytrail.sources.tables import Tables

# A path is frequent if it occurs in at least MIN_SUPPORT_JOURNEYS of the journeys with a search,
# and in at least 1 / MIN_SUPPORT_DIVISOR of them.
MIN_SUPPORT_JOURNEYS = 5
MIN_SUPPORT_DIVISOR = 10_000

# Broadcast the hashes of up to this many frequent paths of one length. Above that, use a shuffle join.
MOST_BROADCAST_PATHS = 500_000

# Each pass multiplies the maximum path length by this factor.
_GROWTH_FACTOR = 3

# Maximum number of pages per trail block. Each block is stored as one row.
_BLOCK_PAGES = 128

_OUTCOME_COLUMNS = (*JOURNEY_KEY, "converted", "revenue")


def find_frequent_paths(hits: DataFrame, engines: SearchEngines) -> DataFrame:
    """Find all frequent paths of two or more ``pages``, with their journey count, orders and revenue.

    A journey's trail is its page sequence from the first search onward, excluding the purchase and reloads. Trails
    are materialized once, in blocks of bounded size, and paths are counted map-side. A path can only be frequent if
    its subpaths are (the Apriori property), so each pass counts only candidates that start and end with a frequent
    path of the maximum length so far. There is no limit on trail or path length.
    """
    visits = build_timeline(
        flag_hits(hits.filter(F.isnotnull("ip")), engines), ties=("pagename",)
    )
    blocks = materialize(
        reduce(DataFrame.union, map(_build_trail_blocks, visits.split())), "trails"
    )
    min_support = max(
        MIN_SUPPORT_JOURNEYS,
        -(-blocks.filter("block = 0").count() // MIN_SUPPORT_DIVISOR),
    )
    results = []
    length = 1
    known_hashes = None
    num_known = 0
    while True:
        single_block_paths = _generate_candidate_paths(
            blocks.filter("is_whole"), length, known_hashes, num_known
        )
        multi_block_paths = _generate_candidate_paths(
            _with_block_overlap(blocks.filter("NOT is_whole"), length * _GROWTH_FACTOR),
            length,
            known_hashes,
            num_known,
        )
        path_totals = (
            single_block_paths.union(multi_block_paths.distinct())
            .groupBy("pages")
            .agg(
                count_as("journeys"),
                F.count_if("converted").alias("orders"),
                *sums("revenue"),
            )
        )
        results.append(
            materialize(path_totals.filter(F.col("journeys") >= min_support), "paths")
        )
        length *= _GROWTH_FACTOR
        known_hashes = (
            results[-1]
            .filter(F.size("pages") == length)
            .select(F.xxhash64("pages").alias("digest"))
        )
        num_known = known_hashes.count()
        if not num_known:
            return reduce(DataFrame.union, results)


def frequent_page_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored log's frequent post-search page paths, with their orders and revenue."""
    tables = Tables(spark, data_dir)
    return find_frequent_paths(tables.hits, tables.engines)


def _build_trail_blocks(visits: SlicedSequences) -> DataFrame:
    """Split each trail into numbered blocks of ``pages``, with the journey's outcome. An empty trail still gets block 0."""
    numbered = visits.with_preceding(
        journey_num=(F.sum, F.expr("int(is_purchase)")), place=(F.sum, F.lit(1))
    )
    # From here on, order by the row index (place) instead of the long string sort keys.
    numbered = numbered.select(
        *JOURNEY_KEY,
        SLICE,
        "place",
        "is_search",
        "is_purchase",
        "order_value",
        "pagename",
    )
    numbered = (
        numbered.fillna(0)
        if visits.is_cut is None
        else materialize(numbered.fillna(0), "hits")
    )
    visits = replace(visits, rows=numbered, order=("place",))

    is_page = "NOT is_purchase AND pagename IS NOT NULL"
    with_last_search = visits.with_preceding(
        searched_in=(F.max, F.expr("if(is_search, journey_num, -1)"))
    )
    post_search = visits.with_rows(
        with_last_search.filter("is_search OR searched_in = journey_num")
    )
    trail_hits = post_search.with_preceding(
        seen=(
            F.max,
            F.expr(f"if({is_page}, struct(place, journey_num, pagename), NULL)"),
        )
    )
    is_reload = "seen.pagename <=> pagename AND seen.journey_num = journey_num"
    page_expr = f"if({is_page} AND NOT ({is_reload}), pagename, NULL) AS page"
    trail_hits = trail_hits.selectExpr(
        *JOURNEY_KEY, SLICE, "place", "is_purchase", "order_value", page_expr
    )
    trail_hits = (
        trail_hits if visits.is_cut is None else materialize(trail_hits, "hits")
    )

    is_step = F.expr("int(page IS NOT NULL)")
    steps = (
        visits.with_rows(trail_hits)
        .with_preceding(step=(F.sum, is_step))
        .fillna(0, ["step"])
        .drop("place")
    )
    steps = visits.with_rows(steps).with_totals(
        JOURNEY_KEY,
        converted=(F.max, F.col("is_purchase")),
        revenue=(F.sum, F.col("order_value")),
        first_step=(F.min, F.col("step")),
        n_steps=(F.sum, is_step),
    )
    block_index = F.expr(f"(step - first_step) DIV {_BLOCK_PAGES} AS block")
    pages = F.sort_array(
        F.collect_list(F.when(F.isnotnull("page"), F.struct("step", "page")))
    )["page"]
    return steps.groupBy(
        *_OUTCOME_COLUMNS, F.expr(f"n_steps <= {_BLOCK_PAGES} AS is_whole"), block_index
    ).agg(pages.alias("pages"))


def _with_block_overlap(blocks: DataFrame, max_length: int) -> DataFrame:
    """Extend each block with enough following blocks to cover any path of ``max_length`` pages that starts in it."""
    overlap_blocks = -(-(max_length - 1) // _BLOCK_PAGES)
    return (
        blocks.selectExpr(
            "*",
            f"explode(sequence(greatest(block - {overlap_blocks}, 0), block)) AS head",
        )
        .groupBy(*_OUTCOME_COLUMNS, "head")
        .agg(
            F.flatten(
                F.sort_array(F.collect_list(F.struct("block", "pages")))["pages"]
            ).alias("pages")
        )
    )


def _generate_candidate_paths(
    blocks: DataFrame, length: int, known_hashes: DataFrame | None, num_known: int
) -> DataFrame:
    """Generate the distinct candidate paths starting in each block, pruned by known frequent paths of ``length`` pages."""
    starts_expr = f"sequence(1, least(size(pages) - {length}, {_BLOCK_PAGES}))"
    sorted_expr = f"sort_array(transform({starts_expr}, start -> slice(pages, start, {length * _GROWTH_FACTOR}))) AS runs"
    subpaths = (
        blocks.filter(F.size("pages") > length)
        .selectExpr(*_OUTCOME_COLUMNS, sorted_expr)
        .selectExpr(
            *_OUTCOME_COLUMNS,
            "inline(transform(runs, (run, rank) -> (run AS run, get(runs, rank - 1) AS previous)))",
        )
    )
    # Sorted subpaths with a common prefix are adjacent, so deduplicate prefixes against the previous subpath.
    candidates = (
        _filter_known_paths(
            subpaths, F.slice("run", 1, length), known_hashes, num_known
        )
        .selectExpr("*", f"explode(sequence({length + 1}, size(run))) AS length")
        .filter("NOT slice(run, 1, length) <=> slice(previous, 1, length)")
        .selectExpr(*_OUTCOME_COLUMNS, "slice(run, 1, length) AS pages")
    )
    return _filter_known_paths(
        candidates, F.slice("pages", -length, length), known_hashes, num_known
    )


def _filter_known_paths(
    rows: DataFrame, path: Column, known_hashes: DataFrame | None, num_known: int
) -> DataFrame:
    """Keep rows whose ``path`` hash is in ``known_hashes``. Collisions are harmless, as paths are counted by page name."""
    if known_hashes is None:
        return rows
    hashed = rows.withColumn("digest", F.xxhash64(path))
    if num_known <= MOST_BROADCAST_PATHS:
        return hashed.join(F.broadcast(known_hashes), "digest", "left_semi").select(
            *rows.columns
        )
    salted = with_salt(
        hashed, *JOURNEY_KEY, slices=get_shuffle_partitions(rows.sparkSession)
    )
    matched_keys = (
        salted.select("digest", SLICE)
        .distinct()
        .join(known_hashes, "digest", "left_semi")
    )
    return salted.join(matched_keys, ["digest", SLICE], "left_semi").select(
        *rows.columns
    )
