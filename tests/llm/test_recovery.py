"""Tests that operator results are unchanged by simulated executor loss (killed tasks and lost shuffle output)."""

from concurrent.futures import ThreadPoolExecutor
from threading import Event

import pytest

from keytrail.llm import chat, queries
from keytrail.llm.sharding import Shards
from keytrail.session import scratch_folder
from tests.llm.corpus import as_multiset

POLL_SECONDS = 0.02


def resharded(spark, data_dir):
    original = Shards.write(
        queries.read_table(spark, data_dir, "documents"),
        scratch_folder(spark, "shards"),
        3,
    )
    return queries.rebalance_and_locate(original, 5)


def transcripts(spark, data_dir):
    return queries.transcript_digests(
        chat.events_from_turns(queries.read_table(spark, data_dir, "conversations"))
    )


def lose_work(context, finished):
    """Kill the latest task and unregister all shuffle output once per job. Return the number of affected jobs."""
    jvm_context = context._jsc.sc()
    affected_jobs = set()
    while not finished.wait(POLL_SECONDS):
        new_jobs = set(context.statusTracker().getActiveJobsIds()) - affected_jobs
        if new_jobs and jvm_context.killTaskAttempt(
            jvm_context.taskScheduler().nextTaskId() - 1, False, "lost on purpose"
        ):
            jvm_context.env().mapOutputTracker().removeOutputsOnExecutor(
                jvm_context.env().executorId()
            )
            affected_jobs |= new_jobs
    return len(affected_jobs)


@pytest.fixture(scope="module")
def data_dir(spark, data_root, tmp_path_factory):
    """Split the smallest tables into three files each, so a retried task must be consistent with other tasks."""
    output_dir = tmp_path_factory.mktemp("split")
    for name in ("documents", "pages", "benchmark", "labels", "conversations"):
        df = queries.read_table(spark, str(data_root / "sf0.001"), name)
        df.repartition(3).write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.token_round_trip,
        queries.repeated_passages,
        queries.archive_round_trip,
        resharded,
        transcripts,
        queries.quality_scores,
        queries.benchmark_overlap,
        queries.quality_verdicts,
        queries.boilerplate_lines,
        queries.near_duplicate_groups,
    ],
)
def test_results_are_unchanged_after_executor_loss(spark, data_dir, query):
    expected = as_multiset(query(spark, data_dir))
    finished = Event()
    with ThreadPoolExecutor(1) as pool:
        fault_injection = pool.submit(lose_work, spark.sparkContext, finished)
        try:
            actual = as_multiset(query(spark, data_dir))
        finally:
            finished.set()
    assert fault_injection.result() > 0
    assert expected and actual == expected
