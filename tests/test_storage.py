"""Tests for exports, persisted tables and scratch storage."""

from itertools import product
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from coaudience import workspace
from coaudience.filesystem import HadoopDirectory
from coaudience.plans import auditing, overlap
from coaudience.plans.overlap_sql import CANONICAL_PAIRS, COMMUNITY_OVERLAP
from coaudience.sources.exports import write_csv
from coaudience.sources.monthly_table import MonthlyTable
from coaudience.sources.upsert_store import TableSpec, UpsertStore
from tests.helpers import assert_same_rows, rows, query_rows, table
from tests.made_up import EDGE_CASE_NAMES

COUNTS_TABLE = TableSpec("counts", {"name": "string", "count": "bigint"}, ("name",))


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    tokens = [
        '"',
        '""',
        "\\",
        ",",
        "\n",
        "\r",
        "\r\n",
        "\t",
        " ",
        "#",
        "\x00",
        "\ufeff",
        "a",
        "",
    ]
    names = [
        *EDGE_CASE_NAMES,
        "null",
        "a",
        "b",
        *map("".join, product(tokens, repeat=3)),
    ]
    pairs = [(name, name[::-1], i) for i, name in enumerate(names)]
    written_df = write_csv(
        table(spark, pairs, "a string, b string, n bigint"), str(tmp_path / "csv")
    )
    assert sorted(rows(written_df), key=lambda row: row[2]) == pairs


def test_exported_edges_reference_exported_nodes(spark, awkward_dir, tmp_path):
    overlap.overlap_graph_export(spark, awkward_dir, str(tmp_path))
    name_by_id = dict(
        rows(spark.read.parquet(f"{tmp_path}/nodes").select("node_id", "community"))
    )
    edges = rows(spark.read.parquet(f"{tmp_path}/edges"))
    assert all(source < target for source, target, _ in edges)
    named_edges = [
        (name_by_id[source], name_by_id[target], weight)
        for source, target, weight in edges
    ]
    assert_same_rows(named_edges, query_rows(awkward_dir, CANONICAL_PAIRS))


def test_fraction_sweep_writes_full_overlap(spark, awkward_dir, tmp_path):
    auditing.overlap_by_fraction(spark, awkward_dir, output_path=f"{tmp_path}/pairs")
    actual = rows(spark.read.parquet(f"{tmp_path}/pairs").drop("since"))
    assert_same_rows(actual, query_rows(awkward_dir, COMMUNITY_OVERLAP))


def test_reloading_month_overwrites_only_its_partition(spark, tmp_path):
    monthly_table = MonthlyTable(spark, str(tmp_path), "value bigint")
    schema = "value bigint, comment_month string"
    monthly_table.load(
        table(spark, [(1, "2022-01"), (2, "2022-02"), (3, "2022-03")], schema)
    )
    january_files = monthly_table.read(["2022-01"]).inputFiles()
    monthly_table.load(
        table(spark, [(20, "2022-02"), (21, "2022-02")], schema), months=["2022-03"]
    )
    assert sorted(rows(monthly_table.read())) == [
        (1, "2022-01"),
        (20, "2022-02"),
        (21, "2022-02"),
    ]
    assert monthly_table.read(["2022-01"]).inputFiles() == january_files
    assert monthly_table.finished_months() == {"2022-01", "2022-02", "2022-03"}
    assert (
        monthly_table.read(["2022-03"]).isEmpty()
        and monthly_table.read(["1999-01"]).isEmpty()
    )


def test_uncommitted_monthly_load_is_ignored(spark, tmp_path):
    monthly_table = MonthlyTable(spark, str(tmp_path), "id bigint")
    monthly_table.load(spark.range(1).selectExpr("id", "'2022-01' AS comment_month"))
    for month in ("2022-01", "2022-02"):
        spark.range(5, 9).write.parquet(
            f"{tmp_path}/comment_month={month}/load=000002-crashed"
        )
    assert monthly_table.finished_months() == {"2022-01"}
    assert rows(monthly_table.read()) == [(0, "2022-01")]


def deliver(spark, store, name, counts):
    with store.deliver(name) as delivery:
        df = table(spark, counts.items(), "name string, count bigint")
        delivery.upsert(COUNTS_TABLE, df, deleted="count = 0")


@pytest.mark.parametrize("max_versions", [2, 16])
def test_store_inserts_updates_and_deletes(spark, tmp_path, max_versions):
    def reopen_store():
        return UpsertStore(spark, str(tmp_path), [COUNTS_TABLE], max_versions)

    deliveries = {
        "first": {"a": 1, "b": 1, "c": 1},
        "odd/name: 100%.": {"a": 2, "b": 0},
        "third": {"c": 0, "d": 1},
        "fourth": {"b": 7},
    }
    for name, counts in deliveries.items():
        deliver(spark, reopen_store(), name, counts)
    store = reopen_store()
    assert all(map(store.has, deliveries)) and not store.has("fifth")
    assert sorted(rows(store.read(COUNTS_TABLE))) == [("a", 2), ("b", 7), ("d", 1)]
    assert rows(
        store.lookup(COUNTS_TABLE, table(spark, zip("ace"), "name string"))
    ) == [("a", 2)]
    assert sorted(rows(store.changes(COUNTS_TABLE, "third"))) == [
        ("c", 0, True),
        ("d", 1, False),
    ]
    versions_read = {
        path.rpartition("/")[0] for path in store.read(COUNTS_TABLE).inputFiles()
    }
    assert len(versions_read) <= max_versions
    with pytest.raises(ValueError):
        deliver(spark, store, "third", {})


def test_compacting_small_versions_does_not_rewrite_large_version(spark, tmp_path):
    store = UpsertStore(spark, str(tmp_path), [COUNTS_TABLE], max_versions=3)
    deliver(spark, store, "large", {f"name {i}": 1 for i in range(50_000)})
    large_version_files = set(store.read(COUNTS_TABLE).inputFiles())
    for i in range(5):
        deliver(spark, store, f"small {i}", {f"name {i}": 0, "latest": i})
    current_df = UpsertStore(spark, str(tmp_path), [COUNTS_TABLE]).read(COUNTS_TABLE)
    assert large_version_files < set(current_df.inputFiles())
    assert rows(current_df.selectExpr("count(*)", "max(count)")) == [(49_996, 4)]


def test_combined_columns_preserve_aggregate_across_compactions(spark, tmp_path):
    min_spec = TableSpec(
        "counts",
        COUNTS_TABLE.columns,
        COUNTS_TABLE.key,
        combined={"count": "min(count)"},
    )
    store = UpsertStore(spark, str(tmp_path), [min_spec], max_versions=2)
    for i, count in enumerate([5, 0, 7, 3]):
        deliver(spark, store, str(i), {"a": count, "b": 9 - i})
    assert sorted(rows(store.read(min_spec))) == [("a", 0), ("b", 6)]


def test_summed_columns_accumulate_across_compactions(spark, tmp_path):
    sum_spec = TableSpec(
        "counts", COUNTS_TABLE.columns, COUNTS_TABLE.key, summed="count"
    )
    store = UpsertStore(spark, str(tmp_path), [sum_spec], max_versions=2)
    for i, counts in enumerate(
        [{"a": 1, "b": 2}, {"a": 10}, {"b": -2}, {"a": 100, "c": 1}]
    ):
        deliver(spark, store, str(i), counts)
    assert sorted(rows(store.read(sum_spec))) == [("a", 111), ("c", 1)]


def test_failed_delivery_leaves_store_unchanged_and_can_be_retried(spark, tmp_path):
    store = UpsertStore(spark, str(tmp_path), [COUNTS_TABLE])
    deliver(spark, store, "first", {"a": 1})
    with pytest.raises(InterruptedError), store.deliver("second") as delivery:
        delivery.upsert(
            COUNTS_TABLE,
            table(spark, [("a", 9), ("z", 9)], "name string, count bigint"),
        )
        raise InterruptedError
    store = UpsertStore(spark, str(tmp_path), [COUNTS_TABLE])
    assert rows(store.read(COUNTS_TABLE)) == [("a", 1)]
    deliver(spark, store, "second", {"a": 2})
    assert rows(store.read(COUNTS_TABLE)) == [("a", 2)]


def test_delivery_failing_before_commit_marker_is_not_recorded(
    spark, tmp_path, monkeypatch
):
    original_touch = HadoopDirectory.touch

    def fail_on_commit_marker(directory, relative_path):
        if relative_path.startswith("_commits"):
            directory.make(relative_path.rpartition("/")[0])
            raise InterruptedError
        original_touch(directory, relative_path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopDirectory, "touch", fail_on_commit_marker)
        deliver(
            spark, UpsertStore(spark, str(tmp_path), [COUNTS_TABLE]), "lost", {"a": 1}
        )
    store = UpsertStore(spark, str(tmp_path), [COUNTS_TABLE])
    assert store.is_empty()
    deliver(spark, store, "other", {"b": 1})
    assert store.has("other") and not store.has("lost")
    deliver(spark, store, "lost", {"a": 2})
    assert rows(store.changes(COUNTS_TABLE, "lost")) == [("a", 2, False)]


def test_opening_store_does_not_list_full_commit_history(spark, tmp_path, monkeypatch):
    store = UpsertStore(spark, str(tmp_path), [COUNTS_TABLE], max_versions=4)
    for i in range(80):
        with store.deliver(str(i)):
            pass
    original_glob = HadoopDirectory.glob
    listed_paths = []

    def spy_on_glob(directory, pattern):
        listed_paths.extend(matches := original_glob(directory, pattern))
        return matches

    monkeypatch.setattr(HadoopDirectory, "glob", spy_on_glob)
    reopened = UpsertStore(spark, str(tmp_path), [COUNTS_TABLE], max_versions=4)
    assert reopened.has("0") and reopened.has("79") and not reopened.has("80")
    assert len(listed_paths) < 40


def test_scratch_tables_are_written_to_shared_directory(spark):
    shared_dir = workspace.get_shared_folder(spark).removeprefix("file:")
    assert all(
        shared_dir in path
        for path in workspace.materialize(spark.range(3)).inputFiles()
    )


def test_scratch_context_cleans_up_only_its_own_tables(spark):
    def exists_on_disk(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    outer_df = workspace.materialize(spark.range(1))
    with workspace.short_lived_scratch(spark):
        inner_df = workspace.materialize(outer_df)
        assert exists_on_disk(inner_df)
    assert (
        not exists_on_disk(inner_df)
        and exists_on_disk(outer_df)
        and exists_on_disk(workspace.materialize(outer_df))
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_shared_directory(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
