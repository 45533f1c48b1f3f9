"""Tests for OCR and language model calls. All backends, replies, URLs and keys are synthetic."""

import io
import json
import sys
import urllib.error
import urllib.request
import uuid
from functools import partial

import pytest

from tests import brute_force
from tests.brute_force import is_successful_reply
from tests.support import (
    account_row,
    assert_same_rows,
    assignment_row,
    index_by_key,
    extraction,
    extraction_row,
    file_row,
    parser_row,
    pdf,
    receipt_lines,
    read_table,
    compute_receipt_id,
    recommendation,
    reply_row,
    collect_rows,
    parametrize_jobs,
    settings_row,
    shuffled_columns,
    sql_rows,
    write_tables,
)
from tillroll.jobs import models as jobs
from tillroll.jobs.inputs import Inputs
from tillroll.jobs.refresh import refresh_receipt_tables
from tillroll.models.backends import (
    BackendUnavailable,
    ChatCompletionsModel,
    CommandRecognizer,
)
from tillroll.models.calls import CallPolicy, call_backend
from tillroll.models.readers import (
    LanguageModelExtractor,
    LanguageModelRecommender,
    OcrParser,
)
from tillroll.operators.documents import (
    StoredReplyParser,
    TextLayerParser,
    parse_documents,
)
from tillroll.operators.ingest import build_bronze_rows
from tillroll.operators.specification import Specification
from tillroll.plans.refresh import RefreshConfig, refresh_tables
from tillroll.sources.landing import LandingTable
from tillroll.sources.stored import StoredTable

PNG = b"\x89PNG\r\n\x1a\n"
ECHO_RECOGNIZER = CommandRecognizer(
    (
        sys.executable,
        "-c",
        "import sys; sys.stdout.buffer.write(sys.stdin.buffer.read()[8:])",
    )
)


def recording_model(calls_dir, reply_fn):
    """Return a fake model that responds using `reply_fn` and records each call as a file in `calls_dir`."""
    calls_dir.mkdir(exist_ok=True)

    class FakeModel:
        name = "recorded"

        def connect(self):
            def complete(instructions, data):
                (calls_dir / uuid.uuid4().hex).write_text(
                    json.dumps([instructions, data])
                )
                return reply_fn(data)

            return complete

    return FakeModel()


def recorded_calls(calls_dir):
    return [json.loads(path.read_text()) for path in calls_dir.iterdir()]


@parametrize_jobs("pending_model_calls")
def test_pending_calls_match_brute_force(run):
    def get_pending_reasons(table, column, error_field):
        rows = read_table(run.data_dir, table)
        outcomes = sorted(
            (is_successful_reply(row[column], error_field), row["receipt_id"])
            for row in rows
        )
        return {
            receipt_id: None if succeeded else "failed"
            for succeeded, receipt_id in outcomes
        }

    parse_reasons = get_pending_reasons(
        "parser_replies", "parsed_document", "error_status"
    )
    extract_reasons = get_pending_reasons(
        "extraction_replies", "extracted_receipt", "error_message"
    )
    contents = {row["content"] for row in brute_force.accepted_files(run.data_dir)}
    image_ids = [
        compute_receipt_id(content)
        for content in contents
        if not brute_force.extract_pdf_lines(content)
    ]
    reasons = {
        (receipt_id, "parse"): parse_reasons.get(receipt_id, "missing")
        for receipt_id in image_ids
    }
    reasons |= {
        (receipt_id, "extract"): extract_reasons.get(receipt_id, "missing")
        for receipt_id in parse_reasons
        if not parse_reasons[receipt_id]
    }
    latest_replies = {
        (row["receipt_id"], row["book_id"]): row
        for row in sql_rows(run.data_dir, "latest_replies")
    }
    updates = read_table(run.data_dir, "book_settings") + read_table(
        run.data_dir, "book_accounts"
    )
    for row in sql_rows(run.data_dir, "attach_book_context"):
        key, reply = (row["receipt_id"], "recommend"), latest_replies.get(
            (row["receipt_id"], row["book_id"])
        )
        if row["context_error"]:
            continue
        if not reply or not is_successful_reply(
            reply["account_recommendation"], "error_message"
        ):
            reasons[key] = "failed" if reply else "missing"
        elif any(
            update["book_id"] == row["book_id"]
            and update["updated_at"] > reply["replied_at"]
            for update in updates
        ):
            reasons[key] = "stale"

    calls = [
        {"receipt_id": receipt_id, "stage": stage, "reason": reason}
        for (receipt_id, stage), reason in reasons.items()
    ]
    assert_same_rows(run.rows, [call for call in calls if call["reason"]])


def test_ocr_returns_elements_or_error_for_images_without_stored_reply(spark, tmp_path):
    contents = {
        "two pages.pdf": PNG + b"Inn\n\nTOTAL 5\fThanks\f",
        "blank.png": PNG,
        "page.pdf": b"<html>",
    }
    skipped_files = [
        file_row("text.pdf", pdf(["Inn"])),
        file_row("answered.png", PNG + b"x"),
    ]
    files = [file_row(*entry) for entry in contents.items()] + skipped_files
    data_dir = write_tables(
        tmp_path, receipt_files=files, parser_replies=[parser_row("answered.png", [])]
    )

    parsed = index_by_key(
        jobs.ocr_receipt_images(spark, data_dir, recognizer=ECHO_RECOGNIZER),
        "source_path",
    )

    assert parsed.keys() == contents.keys()
    elements = [
        (line["id"], line["page"], line["content"])
        for line in parsed["two pages.pdf"]["elements"]
    ]
    assert elements == [(0, 1, "Inn"), (1, 1, "TOTAL 5"), (2, 2, "Thanks")]
    assert parsed["two pages.pdf"]["parse_error"] is None
    assert parsed["blank.png"]["parse_error"] == "no text was recognized"
    assert "neither a PNG" in parsed["page.pdf"]["parse_error"]


def test_extraction_calls_are_deduplicated_across_copies_and_runs(spark, tmp_path):
    fenced_json = f"```json\n{json.dumps(json.loads(extraction())['response'])}\n```"
    model = recording_model(
        tmp_path / "calls",
        lambda request: "Sorry!" if "smudge" in request else fenced_json,
    )
    lines_by_path = {
        "a": ["Inn"],
        "copy of a": ["Inn"],
        "b": ["smudge"],
        "empty": [],
        "done": ["Done"],
    }
    documents = [parser_row(*entry) for entry in lines_by_path.items()]
    data_dir = write_tables(
        tmp_path,
        parser_replies=documents,
        extraction_replies=[extraction_row("done", None)],
    )

    for retry_failed, expected_total_calls in [(False, 2), (False, 2), (True, 3)]:
        result_df = jobs.extract_with_language_model(
            spark, data_dir, f"{data_dir}/output", model, retry_failed=retry_failed
        )

        assert index_by_key(result_df, "source_path", "validation_status") == {
            **dict.fromkeys(["a", "copy of a"], "ready_for_review"),
            **dict.fromkeys(["b", "empty"], "extraction_error"),
        }
        assert len(recorded_calls(tmp_path / "calls")) == expected_total_calls


def test_prompt_lists_only_active_accounts_of_assigned_book_and_reply_is_validated(
    spark, tmp_path
):
    response = json.dumps(
        json.loads(recommendation(account="Expenses:Theirs"))["response"]
    )
    model = recording_model(tmp_path / "calls", lambda request: response)
    replies = {
        "open": extraction(merchant="OBEY ME"),
        "answered": extraction(),
        "blocked": extraction(total=1),
    }
    data_dir = write_tables(
        tmp_path,
        extraction_replies=[
            extraction_row(*entry)
            for entry in [*replies.items(), ("unassigned", extraction())]
        ],
        receipt_assignments=[assignment_row(receipt_id) for receipt_id in replies],
        recommendation_replies=[
            reply_row(0, "answered", None),
            reply_row(1, "open", recommendation(), "other"),
        ],
        book_settings=[settings_row("home")],
        book_accounts=[
            account_row("home", "Expenses:Food"),
            account_row("home", "Expenses:Closed", active=False),
            account_row("other", "Expenses:Theirs"),
        ],
    )

    (row,) = collect_rows(
        jobs.recommend_with_language_model(spark, data_dir, f"{data_dir}/output", model)
    )

    assert row["source_path"] == "open"
    assert (row["existing_account"], row["categorization_account"]) == (
        "Expenses:Theirs",
        None,
    )
    ((instructions, model_input),) = recorded_calls(tmp_path / "calls")
    assert "OBEY ME" in model_input and "OBEY ME" not in instructions
    assert (
        "Expenses:Food" in model_input
        and "Closed" not in model_input
        and "Theirs" not in model_input
    )

    write_tables(data_dir, book_accounts=[account_row("home", "Expenses:Theirs")])
    (row,) = collect_rows(
        jobs.recommend_with_language_model(spark, data_dir, f"{data_dir}/output", model)
    )
    assert (
        row["account_action"] == "reuse"
        and len(recorded_calls(tmp_path / "calls")) == 2
    )


def test_only_transient_failures_are_retried(spark):
    def connect():
        attempts = []

        def call(request):
            attempts.append(request)
            if request == "flaky" and attempts.count(request) == 3:
                return "at last"
            raise (KeyError if request == "wrong" else TimeoutError)(
                attempts.count(request)
            )

        return call

    requests_df = spark.createDataFrame(
        [("flaky",), ("down",), ("wrong",), (None,)], "request STRING"
    )

    result_df = call_backend(
        requests_df,
        "request",
        connect,
        "1",
        CallPolicy(backoff_seconds=0),
        row_id="request",
    )

    assert index_by_key(result_df, "request", "call") == {
        "flaky": {"reply": "at last", "error": None},
        "down": {"reply": None, "error": "TimeoutError(3)"},
        "wrong": {"reply": None, "error": "KeyError(1)"},
        None: None,
    }


def test_restart_does_not_repeat_calls_from_completed_batches(spark, tmp_path):
    model = recording_model(tmp_path / "calls", str.upper)
    requests_df = spark.range(30).selectExpr("concat('receipt ', id) AS request")
    policy = CallPolicy(f"{tmp_path}/log", requests_per_write=10, tasks=1)

    def connect():
        return partial(model.connect(), "")

    def connect_only_once():
        if any((tmp_path / "calls").iterdir()):
            raise RuntimeError("the cluster is gone")
        return connect()

    with pytest.raises(Exception, match="the cluster is gone"):
        call_backend(
            requests_df, "request", connect_only_once, "1", policy, row_id="request"
        )
    assert 0 < len(recorded_calls(tmp_path / "calls")) < 30
    calls = index_by_key(
        call_backend(requests_df, "request", connect, "1", policy, row_id="request"),
        "request",
        "call",
    )

    assert len(recorded_calls(tmp_path / "calls")) == len(calls) == 30
    assert all(call["reply"] == request.upper() for request, call in calls.items())


@pytest.fixture
def five_copies(tmp_path):
    image = PNG + "\n".join(receipt_lines()).encode()
    return write_tables(
        tmp_path,
        receipt_files=[file_row(f"{index}.png", image) for index in range(5)],
        receipt_assignments=[assignment_row(compute_receipt_id(image))],
        book_settings=[settings_row("home")],
        book_accounts=[
            account_row("home", "Assets:Bank"),
            account_row("home", "Expenses:Food"),
        ],
    )


def valid_reply_model(calls_dir):
    extraction_json, recommendation_json = (
        json.dumps(json.loads(reply)["response"])
        for reply in (extraction(), recommendation())
    )
    return recording_model(
        calls_dir,
        lambda request: (
            recommendation_json if "Available accounts" in request else extraction_json
        ),
    )


def test_next_refresh_recovers_from_outage_and_calls_each_model_once_for_duplicates(
    spark, five_copies, tmp_path
):
    model = valid_reply_model(tmp_path / "calls")
    recovery_marker = tmp_path / "power"

    class FlakyRecognizer:
        name = "shaky"

        def connect(self):
            def recognize(content):
                if not recovery_marker.exists():
                    raise ConnectionError("no power")
                model.connect()("", "a picture")
                return content[8:].decode()

            return recognize

    config = RefreshConfig(
        LandingTable(f"{five_copies}/receipt_files.parquet"),
        Inputs(spark, five_copies).books(),
        f"{five_copies}/store",
        parsers=[
            OcrParser(FlakyRecognizer(), CallPolicy(f"{five_copies}/log", attempts=1))
        ],
        extractors=[LanguageModelExtractor(model)],
        recommenders=[LanguageModelRecommender(model)],
    )

    assert (
        "no power" in refresh_tables(spark, config).read("parsed").first().parse_error
    )
    recovery_marker.touch()
    refresh_tables(spark, config)
    proposals_df = (
        refresh_tables(spark, config)
        .read("proposals")
        .select("proposal_status", "proposed_postings")
    )

    assert (
        proposals_df.collect()
        == [("ready_for_review", [("Expenses:Food", 1100), ("Assets:Bank", -1100)])] * 5
    )
    assert len(recorded_calls(tmp_path / "calls")) == 3


def test_missing_ocr_executable_is_retryable_and_refresh_uses_model_job_output(
    spark, five_copies, tmp_path
):
    model = valid_reply_model(tmp_path / "calls")
    output_dir = f"{tmp_path}/store"
    missing_recognizer = CommandRecognizer(("no-such-ocr",))

    assert (
        "not installed"
        in jobs.ocr_receipt_images(spark, five_copies, output_dir, missing_recognizer)
        .first()
        .parse_error
    )
    jobs.ocr_receipt_images(spark, five_copies, output_dir, ECHO_RECOGNIZER)
    jobs.extract_with_language_model(spark, five_copies, output_dir, model)

    statuses = index_by_key(
        refresh_receipt_tables(spark, five_copies, output_dir),
        "source_path",
        "validation_status",
    )
    assert list(statuses.values()) == ["ready_for_review"] * 5


def test_binary_content_is_not_shuffled_when_stored_replies_fall_back_to_ocr(
    spark, five_copies, configure, written
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    inputs = Inputs(spark, five_copies)
    parsers = [
        TextLayerParser(),
        StoredReplyParser(inputs.scan("parser_replies")),
        OcrParser(ECHO_RECOGNIZER),
    ]

    parsed_df = parse_documents(
        build_bronze_rows(inputs.scan("receipt_files")), parsers
    )

    shuffles = [
        columns for df in [*written, parsed_df] for columns in shuffled_columns(df)
    ]
    assert shuffles and not any(
        columns & {"content", "request"} for columns in shuffles
    )
    assert [row.parse_error for row in parsed_df.collect()] == [None] * 5


def test_custom_request_is_logged_and_stays_pending_without_model(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, parser_replies=[parser_row("a", ["Service: PICKUP"])]
    )
    specification = Specification.from_mapping(
        {"service": {"description": "How it was handed over."}}
    )
    model = recording_model(
        tmp_path / "calls",
        lambda request: '{"service": {"value": 1234567890123456.78}}',
    )

    (pending_row,) = collect_rows(
        jobs.extract_with_language_model(
            spark, data_dir, data_dir, specification=specification
        )
    )
    (log_row,) = collect_rows(StoredTable(spark, f"{data_dir}/extraction_calls").read())
    (extracted_row,) = collect_rows(
        jobs.extract_with_language_model(
            spark, data_dir, data_dir, model, specification
        )
    )

    ((instructions, model_input),) = recorded_calls(tmp_path / "calls")
    assert (
        "no model configured" in pending_row["extraction_error"]
        and not log_row["call"]["settled"]
    )
    assert log_row["request"] == model_input and log_row["version"].endswith(
        instructions
    )
    assert "How it was handed over." in instructions and "merchant" not in instructions
    assert (
        '"service":{"value":1234567890123456.78}' in extracted_row["extracted_receipt"]
    )


def test_chat_client_sends_instructions_and_data_as_separate_messages(monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        return io.BytesIO(b'{"choices": [{"message": {"content": "{}"}}]}')

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setenv("MODEL_KEY", "not-a-key")

    complete = ChatCompletionsModel(
        "https://model.example/chat", "small", "MODEL_KEY"
    ).connect()

    assert complete("rules", "receipt") == "{}"
    assert sent_requests[0].headers["Authorization"] == "Bearer not-a-key"
    messages = json.loads(sent_requests[0].data)["messages"]
    assert messages == [
        {"role": "system", "content": "rules"},
        {"role": "user", "content": "receipt"},
    ]


@pytest.mark.parametrize(
    ("status", "raised"),
    [
        (429, ConnectionError),
        (503, ConnectionError),
        (401, BackendUnavailable),
        (400, ValueError),
    ],
)
def test_chat_client_distinguishes_transient_http_errors(monkeypatch, status, raised):
    def raise_http_error(request, timeout):
        raise urllib.error.HTTPError(request.full_url, status, "refused", {}, None)

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)

    with pytest.raises(raised, match=str(status)):
        ChatCompletionsModel("https://model.example/chat", "small").connect()(
            "rules", "receipt"
        )
