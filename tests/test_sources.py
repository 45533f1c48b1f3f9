import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import (
    index_by_key,
    file_row,
    collect_rows,
    count_file_scans,
    write_tables,
)
from tillroll.jobs import intake as jobs
from tillroll.plans.intake import IngestTables
from tillroll.sources import stored
from tillroll.sources.folders import scan_receipt_files, scan_receipt_json
from tillroll.sources.landing import LandingFolder, LandingTable
from tillroll.sources.scratch import materialize, get_shared_folder
from tillroll.sources.stored import StoredTable


def write_files(folder, contents):
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def ids(df):
    return sorted(row.id for row in df.collect())


def test_folder_scan_returns_every_file_once(spark, tmp_path):
    contents = {
        "a.png": b"same",
        "deep/er/領収書 100%#.PDF": b"same",
        "deep/empty.jpg": b"",
        "book=7/notes": b"1",
        "_MG_0042.JPG": b"2",
        "_tray/.hidden/b.png": b"3",
        "_day=1/c.png": b"4",
        "deep/d.png._COPYING_": b"5",
    }
    folder = write_files(tmp_path / "in tray", contents)

    files_by_path = index_by_key(scan_receipt_files(spark, folder), "file_path")

    assert {path: row["content"] for path, row in files_by_path.items()} == {
        f"file:{folder}/{name}": content for name, content in contents.items()
    }
    assert all(
        row["modified_at"] and row["size_bytes"] == len(row["content"])
        for row in files_by_path.values()
    )


def test_json_receipt_scan_preserves_raw_strings(spark, tmp_path):
    single_receipt = {
        "merchant": " Café ",
        "date": "2026-09-14",
        "total": "007.10",
        "line_items": [],
        "remark": "unknown field",
    }
    receipt_array = [
        {"merchant": "", "purchase_date": "soon"},
        {"merchant": "Inn", "line_items": [None, {"quantity": "1"}]},
    ]
    contents = {"one.json": single_receipt, "more/_several.json": receipt_array}
    folder = write_files(
        tmp_path,
        {
            name: json.dumps(content, indent=2).encode()
            for name, content in contents.items()
        },
    )

    records = index_by_key(scan_receipt_json(spark, folder), "merchant")

    assert [*map(records[" Café "].get, ("purchase_date", "total", "line_items"))] == [
        "2026-09-14",
        "007.10",
        [],
    ]
    assert (records[""]["purchase_date"], records[""]["line_items"]) == ("soon", None)
    assert [item and item["quantity"] for item in records["Inn"]["line_items"]] == [
        None,
        "1",
    ]


def ingest(ingest_tables, landing, update_number):
    ingest_tables.ingest_incremental(landing, update_number)
    return ingest_tables.counts(update_number)


def test_ingest_counts_rejected_files_and_processes_each_file_once(spark, tmp_path):
    landing = LandingTable(
        f"{tmp_path}/receipt_files.parquet", {"maxBytesPerTrigger": "1"}
    )
    ingest_tables = IngestTables(spark, f"{tmp_path}/store")
    write_tables(
        tmp_path,
        receipt_files=[file_row("a.png"), file_row("b.txt"), file_row("c.txt", b"")],
    )
    write_tables(
        tmp_path, receipt_files=[file_row("copy.JPEG"), file_row("d.pdf.part")]
    )

    assert ingest(ingest_tables, landing, 1) == (2, 2, 1)
    assert ingest(ingest_tables, landing, 2) == (0, 0, 0)
    write_tables(tmp_path, receipt_files=[file_row("e.pdf", b"later")])
    assert ingest(ingest_tables, landing, 3) == (1, 0, 0)

    ingested = index_by_key(ingest_tables.bronze.read(), "source_path", "content")
    assert ingested == {"a.png": b"x", "copy.JPEG": b"x", "e.pdf": b"later"}


def test_folder_ingest_lists_once_and_includes_hidden_files(spark, tmp_path, written):
    landing = LandingFolder(
        write_files(
            tmp_path / "landing", {"a.png": b"a", "_MG_1.JPG": b"b", "empty.png": b""}
        ),
        3,
    )
    ingest_tables = IngestTables(spark, f"{tmp_path}/store")

    assert ingest(ingest_tables, landing, 1) == (2, 0, 1)
    assert sum("is_file" in df.columns for df in written) == 1
    write_files(tmp_path / "landing", {"_MG_2.JPG": b"c", ".DS_Store": b"d"})
    assert ingest(ingest_tables, landing, 2) == (1, 1, 0)

    assert sorted(index_by_key(ingest_tables.bronze.read(), "content")) == [
        b"a",
        b"b",
        b"c",
    ]


@pytest.mark.parametrize("kind", ["table", "folder"])
def test_empty_file_in_last_batch_fails_ingest_before_any_data_is_stored(
    spark, tmp_path, kind
):
    contents = {"a.png": b"x", "b.txt": b"x", "nothing.txt": b""}
    for entry in contents.items():
        write_tables(tmp_path, receipt_files=[file_row(*entry)])
    landing_sources = {
        "table": LandingTable(
            f"{tmp_path}/receipt_files.parquet", {"maxBytesPerTrigger": "1"}
        ),
        "folder": LandingFolder(
            write_files(tmp_path / "landing", contents), bytes_per_batch=1
        ),
    }
    ingest_tables = IngestTables(spark, f"{tmp_path}/store")

    with pytest.raises(ValueError, match="empty receipt file: .*nothing.txt"):
        ingest_tables.ingest_incremental(landing_sources[kind], fail_on_empty=True)

    assert ingest_tables.seen().isEmpty()


def test_every_file_is_ingested_or_quarantined_with_its_content(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        receipt_files=[
            file_row("a.png"),
            file_row("b.txt", b"text"),
            file_row("c.txt", b""),
        ],
    )

    ingested = index_by_key(
        jobs.ingest_receipt_files(spark, data_dir, data_dir),
        "source_path",
        "ingested_at",
    )
    jobs.quarantine_receipt_files(spark, data_dir, data_dir)

    assert list(ingested) == ["a.png"] and all(ingested.values())
    assert StoredTable(spark, f"{data_dir}/ingest_runs").read().drop(
        "finished_at"
    ).collect() == [(1, 1, 1)]
    quarantined_df = StoredTable(spark, f"{data_dir}/quarantined_files").read()
    assert index_by_key(quarantined_df, "file_path", "content") == {
        "b.txt": b"text",
        "c.txt": b"",
    }
    assert collect_rows(
        StoredTable(spark, f"{data_dir}/quarantine_rule_counts").read()
    ) == [
        {"rule": "empty_file", "passed_count": 2, "failed_count": 1},
        {"rule": "unsupported_type", "passed_count": 1, "failed_count": 2},
    ]


def test_replace_overwrites_table_and_retains_previous_versions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    first_version_df = table.replace(spark.range(3))
    table.append(spark.range(3, 4))

    table.replace(table.read().where("id > 1"))

    assert ids(StoredTable(spark, str(tmp_path)).read()) == [2, 3]
    assert ids(first_version_df) == [0, 1, 2]
    assert (table.version(), len(table.superseded_folders())) == (3, 2)


def test_patches_upsert_and_delete_keys_in_stored_and_published_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_PATCHES", 4)
    steps = [
        ({"a": [1], "b": [1, 2], "c": [1]}, [("a", 1), ("b", 1), ("b", 2), ("c", 1)]),
        ({"b": [3], "d": [1, 2]}, [("a", 1), ("b", 3), ("c", 1), ("d", 1), ("d", 2)]),
        ({"a": [], "d": []}, [("b", 3), ("c", 1)]),
        ({"a": [4]}, [("a", 4), ("b", 3), ("c", 1)]),
        ({"c": [5]}, [("a", 4), ("b", 3), ("c", 5)]),
    ]
    for updates, expected in steps:
        updates_df = spark.createDataFrame(
            [(key, value) for key in updates for value in updates[key]],
            "key STRING, value INT",
        )
        table = StoredTable(spark, f"{tmp_path}/a table")
        table.patch(
            updates_df,
            ["key"],
            cleared=spark.createDataFrame([(key,) for key in updates], "key STRING"),
        )
        table.publish("patched")

        assert (
            sorted(table.read().collect())
            == sorted(spark.table("patched").collect())
            == expected
        )
    assert len(table.current_writes()) == 1


def test_patches_preserve_duplicate_keys_and_ignore_null_keys(spark, tmp_path):
    steps = [
        ([(None, 1), ("a", 2), ("b", 3)], [1, 2, 3]),
        ([(None, 4), ("a", 5), ("a", 5), ("c", 6)], [1, 3, 5, 5, 6]),
        ([], [1, 3, 5, 5, 6]),
        ([(None, 7), ("c", 8), ("c", 8)], [1, 3, 5, 5, 8, 8]),
    ]
    table = StoredTable(spark, str(tmp_path))
    for updates, expected in steps:
        table.patch(spark.createDataFrame(updates, "key STRING, id INT"), ["key"])
        table.publish("odd_keys")

        assert ids(table.read()) == ids(spark.table("odd_keys")) == expected


def test_patch_avoids_self_join_and_supports_incremental_reads(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for start in (0, 1):
        table.patch(spark.range(start, 3), ["id"])
    table.publish("patched_once")
    assert (
        count_file_scans(".patch-", table.read())
        == count_file_scans(".patch-", spark.table("patched_once"))
        == 2
    )

    table.patch(spark.range(2, 3), ["id"])

    assert index_by_key(table.read(numbered=True), "id", stored.WRITE_ID_COLUMN) == {
        0: 0,
        1: 2,
        2: 3,
    }
    assert [ids(table.read(since=write_id)) for write_id in (0, 2, 3, 4)] == [
        [0, 1, 2],
        [1, 2],
        [2],
        [],
    ]
    assert count_file_scans(str(tmp_path), table.read(since=3)) == 1


def test_uncommitted_write_is_ignored(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.append(spark.range(2), batch_id=0)
    table.append(spark.range(5), batch_id=1)
    (Path(table.current_writes()[-1].path.removeprefix("file:")) / "_SUCCESS").unlink()
    assert ids(table.read()) == [0, 1]

    for batch_id in (1, 1, 0):
        table.append(spark.range(2, 3), batch_id)

    assert ids(table.read()) == [0, 1, 2]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    path, *_ = materialize(spark.range(1), "numbers").inputFiles()

    assert spark.conf.get("spark.checkpoint.dir") in path


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
