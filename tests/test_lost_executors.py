"""Tests that results are unchanged when Spark recomputes part of a shuffle, as it does after executor loss."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

import pytest

from offerscore.evaluation.bootstrap import bootstrap_intervals
from offerscore.evaluation.ranking import gains_table
from offerscore.operators.metrics import labelled, roc_auc
from offerscore.operators.scoring import with_decisions
from tests.support import random_scores, start_spark, table

JOBS = {
    "auc": lambda scores_df: roc_auc(labelled(scores_df), ["run_date"]),
    "deciles": gains_table,
    "bootstrap": bootstrap_intervals,
}


def before_and_after_the_loss(scratch):
    """Return each job's rows before and after deleting half its shuffle output, and the number of map tasks rerun."""
    spark = start_spark(scratch)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    scores_df = with_decisions(table(spark, "score_log", random_scores(1000)))

    def list_map_outputs():
        return set(scratch.rglob("shuffle_*.index"))

    results = {}
    for name, job in JOBS.items():
        existing_files = list_map_outputs()
        result_df = job(scores_df)
        before = sorted(map(tuple, result_df.collect()))
        new_files = list_map_outputs() - existing_files
        for index_file in sorted(new_files)[::2]:
            index_file.unlink(missing_ok=True)
        results[name] = (
            before,
            sorted(map(tuple, result_df.collect())),
            len(list_map_outputs() - existing_files - new_files),
        )
    spark.stop()
    return results


@pytest.fixture(scope="module")
def outcomes(tmp_path_factory):
    """Run the jobs in a separate process, because a local session never fully recovers from lost shuffle output."""
    with pytest.MonkeyPatch.context() as patch, ProcessPoolExecutor(
        1, get_context("spawn")
    ) as pool:
        patch.delenv("SPARK_LOCAL_DIRS", raising=False)
        return pool.submit(
            before_and_after_the_loss, tmp_path_factory.mktemp("losses")
        ).result()


@pytest.mark.parametrize("job", JOBS)
def test_result_is_unchanged_after_partial_shuffle_loss(outcomes, job):
    before, after, num_rerun_tasks = outcomes[job]
    assert num_rerun_tasks > 0 and after == before
