"""Markov chains stored as transition tables: ``state``, ``next_state`` and ``chance`` (transition probability)."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytrail.functions.aggregates import count_as
from keytrail.operators.sequences import SLICE, with_salt, with_group_totals
from keytrail.session import checkpoint, materialize, get_shuffle_partitions

# Iteration stops once the unabsorbed probability mass is at most this value.
_CONVERGENCE_TOLERANCE = 1e-12
_STEPS_PER_CHECKPOINT = 4
_STEPS_PER_PASS = 6

# States with at most this many transient successors are bypassed. A higher fan-out would multiply the transitions.
_NARROW = 4


def estimate_transitions(observed: DataFrame) -> DataFrame:
    """Count identical ``observed`` rows as ``moves``; add state ``visits`` and transition probability ``chance``."""
    counts = materialize(
        observed.groupBy(*observed.columns).agg(count_as("moves")), "counts"
    )
    with_visits = with_group_totals(
        with_salt(counts, "next_state"), ("state",), visits=(F.sum, F.col("moves"))
    )
    return materialize(
        with_visits.withColumn("chance", F.col("moves") / F.col("visits")).drop(SLICE),
        "moves",
    )


def hitting_probability(
    moves: DataFrame, is_target: Column, max_steps: int
) -> DataFrame:
    """Return each state's probability (``chance``) of taking an ``is_target`` transition within ``max_steps``.

    Terminal transitions have a null ``next_state``. States that cannot reach a target are omitted.
    """
    one_step = moves.filter(is_target).select("state", "chance")
    probs = one_step
    for step in range(2, max_steps + 1):
        multi_step = moves.join(
            probs.toDF("next_state", "onward"), "next_state"
        ).selectExpr("state", "chance * onward")
        probs = (
            one_step.union(multi_step)
            .groupBy("state")
            .agg(F.least(F.sum("chance"), F.lit(1.0)).alias("chance"))
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            probs = checkpoint(probs)
    return probs


def absorption_probabilities(
    moves: DataFrame, origins: Sequence[str], stops: Sequence[str]
) -> np.ndarray:
    """Return the probability that a random walk leaving ``origins[i]`` is eventually absorbed at ``stops[j]``.

    Every walk must eventually reach an absorbing state. Each iteration contracts the chain with joins, halving every
    path or cycle of low fan-out states, and then propagates the probability mass several steps. This repeats until
    all mass is absorbed. Deterministic paths, such as those produced by bots, are collapsed beforehand.
    """
    is_absorbing = F.col("state").isin(*stops)

    # Propagate all origins at once: one row per state, with a probability mass column per origin.
    masses = {
        f"mass_{index}": (F.col("state") == origin).cast("double")
        for index, origin in enumerate(origins)
    }
    mass_aggs = [
        F.expr(f"sum({mass} * coalesce(chance, 1)) AS {mass}") for mass in masses
    ]

    def propagate(df: DataFrame) -> DataFrame:
        return df.groupBy(F.coalesce("next_state", "state").alias("state")).agg(
            *mass_aggs
        )

    distribution = propagate(
        moves.filter(F.col("state").isin(*origins)).withColumns(masses)
    )
    transient = _collapse_deterministic_paths(
        moves.filter(~is_absorbing).select("state", "next_state", "chance"), stops
    )
    while True:
        transient = materialize(_shorten(transient, stops), "moves")
        for _ in range(_STEPS_PER_PASS):
            distribution = propagate(distribution.join(transient, "state", "left"))
        distribution = materialize(distribution, "walks")
        mass_rows = (
            distribution.groupBy(F.when(is_absorbing, F.col("state")))
            .sum(*masses)
            .collect()
        )
        mass_by_stop = {stop: origin_masses for stop, *origin_masses in mass_rows}
        if max(mass_by_stop.get(None, [0.0])) <= _CONVERGENCE_TOLERANCE:
            return np.array(
                [mass_by_stop.get(stop, [0.0] * len(origins)) for stop in stops]
            ).T


def _collapse_deterministic_paths(moves: DataFrame, stops: Sequence[str]) -> DataFrame:
    """Redirect each deterministic transition to the first branching or absorbing state, using pointer jumping."""
    certain = moves.filter("chance = 1").select(
        "state", "next_state", (~F.col("next_state").isin(*stops)).alias("open")
    )
    while not certain.filter("open").isEmpty():
        certain = checkpoint(_jump(certain))
    return moves.filter("chance != 1").union(
        certain.selectExpr("state", "next_state", "1D")
    )


def _jump(certain: DataFrame) -> DataFrame:
    two_hop = certain.filter("open").join(
        certain.toDF("next_state", "beyond", "still_open"), "next_state", "left"
    )
    redirected = two_hop.selectExpr(
        "state", "coalesce(beyond, next_state)", "still_open IS TRUE"
    )
    return (
        certain.filter("NOT open")
        .union(redirected)
        .coalesce(get_shuffle_partitions(certain.sparkSession))
    )


def _shorten(moves: DataFrame, stops: Sequence[str]) -> DataFrame:
    """Contract the chain so that walks take fewer steps, preserving absorption probabilities.

    A transition into a low fan-out state is replaced by that state's outgoing transitions. Self-loops only delay
    absorption, so they are dropped and the state's remaining probabilities are renormalized.
    """
    absorbs = F.col("next_state").isin(*stops)
    low_fanout = (
        moves.groupBy("state")
        .agg(F.count_if(~absorbs).alias("width"))
        .filter(F.col("width") <= _NARROW)
    )
    shortcuts = moves.join(low_fanout, "state", "left_semi").toDF(
        "next_state", "beyond", "onward"
    )
    merged = materialize(
        moves.filter(~absorbs)
        .join(shortcuts, "next_state", "left")
        .selectExpr(
            "state",
            "coalesce(beyond, next_state) AS next_state",
            "chance * coalesce(onward, 1) AS chance",
        )
        .unionByName(moves.filter(absorbs))
        .filter("state != next_state")
        .groupBy("state", "next_state")
        .agg(F.sum("chance").alias("chance")),
        "moves",
    )
    with_totals = with_group_totals(
        with_salt(merged, "next_state"), ("state",), leaving=(F.sum, F.col("chance"))
    )
    return with_totals.selectExpr("state", "next_state", "chance / leaving AS chance")
