"""Find the records that still need a model call.

Each backlog is a small subset of its table and is read more than once, so it is materialized to scratch storage.
"""

from pyspark.sql import DataFrame

from tillroll.functions.sql import first_matching_label, literal
from tillroll.operators.books import HAS_CONTEXT, Books, attach_book_context
from tillroll.operators.documents import surface_parse_errors, filter_without_text_layer
from tillroll.operators.frames import (
    KeySet,
    decode_json,
    last_per_key,
    lookup,
    project,
    summarize,
)
from tillroll.operators.proposals import REPLY_KEY, REPLY_ORDER
from tillroll.operators.receipts import IS_READY, RECEIPT_COLUMNS, filter_valid_receipts
from tillroll.sources.scratch import materialize


def find_unparsed_images(bronze: DataFrame, parser_replies: DataFrame) -> DataFrame:
    """Return bronze rows with no parser reply and no text layer. Paths are filtered before file content is read."""
    paths = materialize(
        bronze.select("source_path").join(parser_replies, "source_path", "left_anti"),
        "unparsed",
    )
    return materialize(
        filter_without_text_layer(KeySet.of(paths).select(bronze)), "pictures"
    )


def find_unextracted_documents(
    parser_replies: DataFrame, extraction_replies: DataFrame
) -> DataFrame:
    """Return the parser replies for files that have no extraction reply, including their ``parse_error``."""
    backlog = parser_replies.join(extraction_replies, "source_path", "left_anti")
    return materialize(surface_parse_errors(backlog), "unextracted")


def find_receipts_without_recommendation(
    receipts: DataFrame, books: Books, recommendation_replies: DataFrame
) -> DataFrame:
    """Return valid receipts that have a complete context but no recommendation reply for their assigned book."""
    eligible = attach_book_context(filter_valid_receipts(receipts), books).where(
        HAS_CONTEXT
    )
    backlog = lookup(
        eligible,
        recommendation_replies.select(*REPLY_KEY).distinct(),
        REPLY_KEY,
        "left_anti",
    )
    return materialize(project(backlog, *RECEIPT_COLUMNS), "unanswered")


def _pending_reason_expr(success_col: str, **extra_reasons: str) -> str:
    return first_matching_label(
        {
            "missing": f"{success_col} IS NULL",
            "failed": f"NOT {success_col}",
            **extra_reasons,
        }
    )


def find_pending_calls(
    bronze: DataFrame,
    parser_replies: DataFrame,
    receipts: DataFrame,
    recommendation_replies: DataFrame,
    books: Books,
) -> DataFrame:
    """Return one row per receipt and stage whose call is ``missing``, ``failed`` or ``stale`` (the book has changed).

    ``receipts`` are the freshly validated extraction replies. A successful reply is a JSON object with no error.
    """
    images = project(filter_without_text_layer(bronze), "receipt_id", is_picture="true")
    parses = project(
        surface_parse_errors(parser_replies),
        "receipt_id",
        parsed="readable AND parse_error IS NULL",
    )
    extractions = project(
        receipts,
        "receipt_id",
        extracted="extraction IS NOT NULL AND extraction_error IS NULL",
        ready=IS_READY,
    )
    flags = images.unionByName(parses, allowMissingColumns=True).unionByName(
        extractions, allowMissingColumns=True
    )
    progress = summarize(
        flags,
        ["receipt_id"],
        **{flag: f"bool_or({flag})" for flag in flags.columns[1:]},
    )

    updates = books.settings.select("book_id", "updated_at").union(
        books.accounts.select("book_id", "updated_at")
    )
    timestamped_settings = books.settings.join(
        summarize(updates, ["book_id"], changed_at="max(updated_at)"), "book_id"
    )
    context = attach_book_context(
        progress, books._replace(settings=timestamped_settings)
    )

    decoded = decode_json(
        recommendation_replies,
        "reply",
        "account_recommendation",
        "error_message: STRING",
    )
    reply_status = project(
        decoded,
        *REPLY_KEY,
        *REPLY_ORDER,
        answered="reply IS NOT NULL AND reply.error_message IS NULL",
    )
    receipt_status = context.join(
        last_per_key(reply_status, REPLY_KEY, REPLY_ORDER), list(REPLY_KEY), "left"
    )

    stages = {
        "parse": ("is_picture", _pending_reason_expr("parsed")),
        "extract": ("parsed", _pending_reason_expr("extracted")),
        "recommend": (
            f"ready AND {HAS_CONTEXT}",
            _pending_reason_expr("answered", stale="changed_at > replied_at"),
        ),
    }
    stack_args = ", ".join(
        f"{literal(stage)}, IF({condition}, {reason}, NULL)"
        for stage, (condition, reason) in stages.items()
    )
    unpivoted = project(
        receipt_status,
        "receipt_id",
        f"stack({len(stages)}, {stack_args}) AS (stage, reason)",
    )
    return unpivoted.where("reason IS NOT NULL")
