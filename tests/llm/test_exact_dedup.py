"""Exact de-duplication: against a plain grouping, and across batches."""

import hashlib

import pytest

from tripmart.llm.exact_dedup import DigestIndex, deduplicate
from tripmart.session import workspace

ROWS = [
    (1, "Same Text"),
    (2, "same text"),
    (3, None),
    (4, ""),
    (5, "É"),
    (6, "é"),
    (7, "long " * 20_000),
    (8, "Long " * 20_000),
    (9, "same text "),
]


@pytest.fixture
def index(spark):
    return DigestIndex(spark, workspace(spark, "digest-index"), buckets=4)


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, keep_id string")


def test_keeps_the_largest_id_of_equal_texts(spark, index):
    found = {r.doc_id: r for r in deduplicate(index, frame(spark, ROWS)).collect()}
    keep = {1: 2, 2: 2, 3: 4, 4: 4, 5: 5, 6: 6, 7: 8, 8: 8, 9: 9}
    assert {i: r.keep_id for i, r in found.items()} == keep
    assert {i for i, r in found.items() if r.kept} == set(keep.values())
    assert found[1].group_size == 2 and found[5].group_size == 1
    assert found[1].digest == hashlib.sha256(b"same text").digest()


def test_later_batches_lose_to_earlier_ones_and_reruns_change_nothing(spark, index):
    deduplicate(index, frame(spark, ROWS)).collect()
    again = deduplicate(index, frame(spark, ROWS)).collect()
    assert {r.doc_id for r in again if r.kept} == {2, 4, 5, 6, 8, 9}
    later = deduplicate(index, frame(spark, [(20, "SAME TEXT"), (21, "new")])).collect()
    assert {r.doc_id: (r.keep_id, r.kept) for r in later} == {20: (2, False), 21: (21, True)}
    assert index.rows().count() == 7


def test_index_outlives_its_session_object(spark):
    path = workspace(spark, "digest-index")
    deduplicate(DigestIndex(spark, path, buckets=4), frame(spark, [(1, "a")])).collect()
    spark.sql(f"DROP TABLE {DigestIndex(spark, path, buckets=4).table}")
    found = deduplicate(DigestIndex(spark, path, buckets=4), frame(spark, [(2, "a")])).first()
    assert found.keep_id == 1


def test_null_ids_repeated_rows_and_no_rows(spark, index):
    rows = [(None, "a"), (1, "a"), (1, "a"), (None, "b")]
    found = sorted(deduplicate(index, frame(spark, rows)).collect(), key=lambda r: (r.group_size, r.doc_id or 0))
    assert [(r.doc_id, r.keep_id, r.kept) for r in found] == [
        (None, None, True),
        (None, 1, False),
        (1, 1, True),
        (1, 1, True),
    ]
    assert deduplicate(index, frame(spark, [])).count() == 0


def test_a_batch_adds_one_file_per_bucket_however_many_tasks_write(spark, index, monkeypatch):
    kind = type(spark.range(0))
    deal = kind.repartition
    monkeypatch.setattr(kind, "repartition", lambda rows, tasks, *columns: deal(rows, 7, *columns))
    deduplicate(index, frame(spark, [(k, str(k)) for k in range(200)]))
    assert len(index.rows().inputFiles()) == index.buckets


def test_index_is_read_without_a_shuffle(spark, index):
    deduplicate(index, frame(spark, ROWS)).collect()
    groups = index.rows().select("digest")
    plan = groups.hint("merge").join(index.rows(), "digest", "left_anti")._jdf.queryExecution().toString()
    assert "SortMergeJoin" in plan and "Exchange hashpartitioning" not in plan
