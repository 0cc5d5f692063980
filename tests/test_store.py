from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from ordermill.frames import create_local_dataframe
from ordermill.sources.filesystem import ManagedFolder, SharedPath
from ordermill.sources.scratch import materialize, scratch_scope, get_scratch_root
from ordermill.sources.store import ConcurrentPublishError, TableStore
from tests.builders import collect_multiset


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_local_dataframe(
        spark, pairs, "key int, value string"
    ).coalesce(1)


def replace_keys(store, keys_df, replacement_df) -> None:
    with store.draft() as draft:
        draft.replace_keys("t", keys_df.select("key"), replacement_df)
        draft.publish()


def test_publish_is_atomic_and_preserves_reader_snapshot(store, rows):
    store.replace(a=rows((1, "old")), b=rows((1, "old")))
    snapshot_df = store.read("a")
    with store.draft() as draft:
        draft.write("a", rows((2, "new")))
        draft.append("b", rows((2, "new")))
        assert (
            collect_multiset(store.read("a"))
            == collect_multiset(store.read("b"))
            == {(1, "old"): 1}
        )
        draft.publish(step=2)
    assert collect_multiset(store.read("a")) == {(2, "new"): 1}
    assert collect_multiset(store.read("b")) == {(1, "old"): 1, (2, "new"): 1}
    assert store.current().marks == {"step": 2}
    assert collect_multiset(snapshot_df) == {(1, "old"): 1}


def test_failed_write_leaves_table_unchanged_and_no_orphan_files(store, rows):
    store.replace(a=rows((1, "old")))
    with pytest.raises(Exception, match="disk full"):
        store.replace(
            a=rows((2, "new"))
            .repartition(2)
            .withColumn("value", raise_error("disk full").cast("string"))
        )
    assert collect_multiset(store.read("a")) == {(1, "old"): 1}
    assert len(store.data.child_names()) == 1


def test_second_concurrent_publish_is_rejected(store, rows):
    with pytest.raises(ConcurrentPublishError), store.draft() as stale_draft:
        stale_draft.write("a", rows((1, "slow")))
        store.replace(a=rows((1, "fast")))
        stale_draft.publish()
    assert collect_multiset(store.read("a")) == {(1, "fast"): 1}
    assert len(store.data.child_names()) == 1


def test_replace_keys_removes_all_matching_rows_including_null_keys(store, rows):
    for batch_df in (
        rows((1, "a"), (2, "b")),
        rows((3, "c"), (3, "c"), (4, "d"), (None, "e")),
    ):
        with store.draft() as draft:
            draft.append("t", batch_df)
            draft.publish()
    replace_keys(
        store, rows((3, ""), (None, ""), (5, ""), (9, "")), rows((3, "new"), (5, "new"))
    )
    assert sorted(collect_multiset(store.read("t")).elements()) == [
        (1, "a"),
        (2, "b"),
        (3, "new"),
        (4, "d"),
        (5, "new"),
    ]
    replace_keys(store, store.read("t"), rows())
    assert (
        store.read("t").count()
        == store.current().matching("t", rows((1, "")).select("key")).count()
        == 0
    )


def test_small_upsert_reads_and_rewrites_few_files_as_table_grows(
    store, rows, small_ranges
):
    expected = dict.fromkeys([None, *range(0, 2000, 10)], "old")
    replace_keys(store, rows(*expected.items()), rows(*expected.items()))
    dense_batch = dict.fromkeys(range(700, 730), "dense")
    for batch in (
        {500: "new", 510: "new", 9999: "new"},
        dense_batch,
        {None: "x", 1990: "y"},
    ):
        files_before = set(store.read("t").inputFiles())
        updates_df = rows(*batch.items())
        matched_df = store.current().matching("t", updates_df.select("key"))
        assert dict(matched_df.collect()) == {
            key: expected[key] for key in batch.keys() & expected.keys()
        }
        replace_keys(store, updates_df, updates_df)
        expected |= batch
        assert collect_multiset(store.read("t")) == Counter(expected.items())
        assert len(files_before) >= 40
        assert (
            len(matched_df.inputFiles())
            == len(files_before - set(store.read("t").inputFiles()))
            <= 3
        )
    assert ".parquet" not in store.release_file(store.current().number).read_text()
    with pytest.raises(ValueError, match="isn't among"):
        replace_keys(store, rows((0, "")), rows((1500, "stray")))


def test_compaction_preserves_rows_and_supersedes_old_folders(store, rows):
    for key in range(3):
        with store.draft() as draft:
            draft.append("t", rows((key, "a")))
            draft.publish(last=key)
    assert store.superseded_folders() == []
    store.compact("t")
    assert (
        store.read("t").count(),
        len(store.read("t").inputFiles()),
        store.current().marks,
    ) == (3, 1, {"last": 2})
    with store.draft():
        assert len(store.superseded_folders()) == 3


def test_empty_table_keeps_schema_and_missing_table_raises(store, rows):
    store.replace(empty=rows())
    assert store.read("empty").dtypes == rows().dtypes
    assert store.read("empty").count() == 0
    with pytest.raises(LookupError):
        store.read("missing")


def test_store_can_be_reopened_from_its_path_in_new_session(spark, store, rows):
    store.replace(a=rows((1, "kept")))
    assert collect_multiset(
        TableStore(spark.newSession(), str(store.root)).read("a")
    ) == {(1, "kept"): 1}


def test_managed_folder_rejects_existing_directory(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    with pytest.raises(FileExistsError):
        ManagedFolder(SharedPath(spark, str(tmp_path)), "theirs")


def test_scratch_scope_removes_only_its_own_tables(spark, rows):
    unscoped_df = materialize(rows((1, "a")))
    with scratch_scope(spark):
        (scoped_file,) = materialize(rows((2, "b"))).inputFiles()
    assert not SharedPath(spark, scoped_file).exists()
    assert unscoped_df.count() == 1


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf: dict):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        get_scratch_root(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_cluster_session({}))
