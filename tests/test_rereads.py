"""Tests for reprocessing stored files. Receipts and replies are synthetic."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.plain_rereads import (
    REQUIRED_VERSIONS,
    apply_rereads,
    check_min_versions,
    get_reply_version,
)
from tests.support import (
    assert_same_rows,
    at,
    index_by_key,
    extraction,
    extraction_row,
    file_row,
    pdf,
    receipt_lines,
    compute_receipt_id,
    reread_row,
    parametrize_jobs,
    count_file_scans,
    write_tables,
)
from tillroll.jobs.inputs import Inputs
from tillroll.jobs.refresh import stored_replies_config
from tillroll.operators.documents import TextLayerParser
from tillroll.operators.extraction import PatternExtractor
from tillroll.operators.specification import RECEIPT_SPEC
from tillroll.plans.refresh import refresh_tables
from tillroll.plans.rereads import (
    RETRY,
    PipelineRereader,
    StoredRereader,
    get_latest_rereads,
    reread_files,
    build_retry_policy,
    upgrade,
)
from tillroll.plans.stages import STAGE_TABLES
from tillroll.sources.scratch import materialize
from tillroll.sources.stored import StoredTable


@parametrize_jobs("reparse_changed_documents")
def test_upgrade_matches_reference(run):
    def get_upgrade_targets(results):
        return list(REQUIRED_VERSIONS) if False in check_min_versions(results) else []

    expected = []
    for file in apply_rereads(
        run.data_dir,
        list(run.rows[0]),
        get_upgrade_targets,
        lambda row: all(check_min_versions(row)),
    ):
        was_replaced = file.new is not file.old
        elements = brute_force.json_object(file.new["parsed_document"], {}).get(
            "elements"
        )
        details = {
            "outcome": (
                "replaced"
                if was_replaced
                else "kept" if file.attempts is None else "still_outdated"
            ),
            "old_version": get_reply_version(file.old["extracted_receipt"]),
            "new_version": get_reply_version(file.new["extracted_receipt"]),
            "old_status": file.old_status,
            "element_count": (
                len(elements) if was_replaced and isinstance(elements, list) else None
            ),
        }
        expected.append(file.outcome | details)

    assert len({row["outcome"] for row in expected}) == 3
    assert_same_rows(run.rows, expected)


def test_retry_replaces_only_failed_results_without_duplicate_log_entries(
    spark, tmp_path
):
    image_id = compute_receipt_id(b"x")
    data_dir = write_tables(
        tmp_path,
        receipt_files=[
            file_row("half.png"),
            file_row("none.png"),
            file_row("other.png", b"?"),
        ],
        extraction_replies=[extraction_row("half.png", extraction(merchant="First"))],
        reread_replies=[
            reread_row(3, image_id, error="busy"),
            reread_row(1, image_id, replied_at=at(hours=1), merchant="Second"),
            reread_row(2, image_id, replied_at=at(hours=1), merchant="Third"),
        ],
    )
    inputs = Inputs(spark, data_dir)
    retry_policy = build_retry_policy(StoredRereader(inputs.scan("reread_replies")))

    for _ in range(2):
        tables = refresh_tables(
            spark,
            replace(stored_replies_config(inputs, data_dir), rereads=[retry_policy]),
            "receipts",
        )

    merchants = index_by_key(tables.read("receipts"), "source_path", "merchant")
    attempts = index_by_key(
        get_latest_rereads(tables, RETRY), "source_path", "attempts"
    )
    assert merchants == {"half.png": "First", "none.png": "Second", "other.png": None}
    assert attempts == {"half.png": 2, "none.png": 2, "other.png": 0}
    assert (tables.reread_log.version(), tables.stored["parsed"].version()) == (1, 2)


def test_retry_from_stored_replies_scans_stage_tables_only_to_select_files(
    spark, tmp_path, written
):
    reply = reread_row(1, compute_receipt_id(b"x"))
    null_parse_reply = reread_row(2, compute_receipt_id(b"?")) | {
        "parsed_document": None
    }
    files = [file_row("a.png"), file_row("copy.png"), file_row("other.png", b"?")]
    data_dir = write_tables(
        tmp_path,
        receipt_files=files,
        reread_replies=[reply, reply, null_parse_reply, reread_row(3, None)],
    )
    inputs = Inputs(spark, data_dir)
    tables = refresh_tables(spark, stored_replies_config(inputs, data_dir), "extracted")
    written.clear()

    reread_files(
        tables, build_retry_policy(StoredRereader(inputs.scan("reread_replies")))
    )

    assert [
        count_file_scans(STAGE_TABLES[stage], *written)
        for stage in ("files", "parsed", "extracted")
    ] == [0, 1, 1]
    attempts = index_by_key(
        get_latest_rereads(tables, RETRY), "source_path", "attempts"
    )
    assert attempts == {"a.png": 1, "copy.png": 1, "other.png": 1}
    for stage in ("parsed", "extracted"):
        assert set(
            index_by_key(tables.read(stage).where("settled"), "source_path")
        ) == {"a.png", "copy.png"}


def test_variants_are_stored_unshredded_when_session_enables_shredding(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.variant.writeShredding.enabled": "true",
            "spark.sql.variant.inferShreddingSchema": "true",
        }
    )
    results_df = spark.range(20, numPartitions=1).selectExpr(
        "to_variant_object(named_struct('total', id)) AS result"
    )

    for stored_df in (
        StoredTable(spark, str(tmp_path)).replace(results_df),
        materialize(results_df, "results"),
    ):
        (path,) = stored_df.inputFiles()
        assert {field.name for field in pq.read_schema(path).field("result").type} == {
            "metadata",
            "value",
        }
        assert (
            stored_df.selectExpr("sum(variant_get(result, '$.total', 'INT'))").first()[
                0
            ]
            == 190
        )


def test_upgraded_files_are_validated_directly_from_stored_extractions(
    spark, tmp_path, written
):
    data_dir = write_tables(
        tmp_path, receipt_files=[file_row("a.pdf", pdf(receipt_lines()))]
    )
    upgraded_rereader = PipelineRereader(
        [TextLayerParser()], [PatternExtractor(replace(RECEIPT_SPEC, version="2.10"))]
    )
    config = stored_replies_config(Inputs(spark, data_dir), data_dir)
    refresh_tables(spark, config, "receipts")
    written.clear()

    tables = refresh_tables(
        spark,
        replace(config, rereads=[upgrade(upgraded_rereader, extraction_version="2.9")]),
        "receipts",
    )

    assert (
        sum({"extracted_receipt", "revision"} <= set(df.columns) for df in written) == 1
    )
    assert tables.read("receipts").first().extraction_schema_version == "2.10"


def test_upgrade_from_stored_content_recovers_from_failure_between_table_writes(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path, receipt_files=[file_row("a.pdf", pdf(receipt_lines()))]
    )
    upgraded_rereader = PipelineRereader(
        [TextLayerParser()], [PatternExtractor(replace(RECEIPT_SPEC, version="2.10"))]
    )
    config = stored_replies_config(Inputs(spark, data_dir), data_dir)
    original_patch = StoredTable.patch

    def fail_on_extraction_patch(table, df, keys):
        if "extracted_receipt" in df.columns:
            raise RuntimeError("stopped")
        original_patch(table, df, keys)

    with monkeypatch.context() as patcher, pytest.raises(RuntimeError, match="stopped"):
        patcher.setattr(StoredTable, "patch", fail_on_extraction_patch)
        refresh_tables(
            spark,
            replace(
                config, rereads=[upgrade(upgraded_rereader, extraction_version="2.9")]
            ),
        )
    tables = refresh_tables(spark, config, "extracted")

    assert (
        tables.read("parsed").first().origin,
        tables.read("extracted").first().version,
    ) == ("upgrade", "2.10")
