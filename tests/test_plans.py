"""Physical plans: pushdown, pruning, partial aggregation, top-k and Python stages only where needed."""

import pytest

from lakeprep.jobs import chunk_jobs, document_jobs, event_jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def test_filters_reach_the_scan(spark, data_dir):
    p = plan(event_jobs.events_for_topic(spark, data_dir))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,streaming_basics)]" in p


def test_columns_are_pruned(spark, data_dir):
    p = plan(event_jobs.topic_upper(spark, data_dir))
    assert "ReadSchema: struct<event_id:bigint,topic:string>" in p


def test_counts_aggregate_partially_before_the_shuffle(spark, data_dir):
    p = plan(event_jobs.learner_topic_counts(spark, data_dir))
    assert "partial_count" in p and "Exchange hashpartitioning(learner_id" in p


def test_top_k_uses_a_heap_not_a_full_sort(spark, data_dir):
    p = plan(chunk_jobs.longest_chunks(spark, data_dir))
    assert p.startswith("TakeOrderedAndProject(limit=20")


def test_python_runs_only_for_chunking(spark, data_dir):
    for job in (chunk_jobs.chunk_metadata, chunk_jobs.source_summary, chunk_jobs.count_words,
                chunk_jobs.strip_whitespace, document_jobs.assemble_documents):
        p = plan(job(spark, data_dir))
        assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p, job.__name__
    assert "ArrowEvalPython" in plan(document_jobs.chunk_documents(spark, data_dir))


def test_small_candidate_sets_are_broadcast(spark, data_dir):
    p = plan(event_jobs.duplicate_topic_events(spark, data_dir))
    assert "BroadcastHashJoin" in p and "LeftSemi" in p
