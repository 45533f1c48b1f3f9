"""Evaluate model output against source documents and manually entered records."""

from pyspark.sql import DataFrame

from tillroll.functions.accounts import is_descendant
from tillroll.functions.dates import utc_month
from tillroll.functions.money import parse_cents, to_cents
from tillroll.functions.replies import score_bucket
from tillroll.functions.sql import (
    NULL_STRING,
    first_matching_label,
    let,
    literal,
    matching_positions,
    struct,
)
from tillroll.functions.text import match_key
from tillroll.operators.documents import decode_elements
from tillroll.operators.frames import (
    compute_once,
    extend,
    lookup,
    project,
    summarize,
    top_per_key,
)
from tillroll.operators.ordered import exact_medians
from tillroll.operators.receipts import (
    AMOUNTS,
    HEADERS,
    MERCHANT,
    MERCHANT_KEY,
    PAYMENT_METHOD,
    SCHEMA_VERSION,
    deduplicate_receipts,
    parse_headers,
    filter_valid_receipts,
)
from tillroll.operators.records import get_latest_records
from tillroll.sources.scratch import materialize

_TRAILING_NUMBER = r"(?<![0-9,.])[0-9,.]++\z"


def diagnose_arithmetic(receipts: DataFrame) -> DataFrame:
    """Report each file's reconciliation differences and line items whose total is not quantity times unit price."""
    mispriced = matching_positions(
        "line_items",
        "item",
        "round(item.quantity * item.unit_price, 2) <> item.line_total",
    )
    discrepancies = project(
        compute_once(receipts, "mispriced", mispriced),
        "source_path",
        "receipt_id",
        "validation_status",
        header_gap="CAST(total - subtotal - tax AS DECIMAL(20,2))",
        items_gap="CAST(line_items_total - subtotal AS DECIMAL(20,2))",
        mispriced_count="nvl(array_size(mispriced), 0)",
        first_mispriced="get(mispriced, 0)",
    )
    return discrepancies.where(
        "mispriced_count > 0 OR header_gap <> 0 OR items_gap <> 0"
    )


def audit_citations(extracted: DataFrame, parsed: DataFrame) -> DataFrame:
    """Check, per file, whether each extracted text or amount appears in a document element cited for it."""
    headers = (MERCHANT, *AMOUNTS, PAYMENT_METHOD)
    field_structs = (
        struct(
            field=literal(header.field),
            text=header.column if header.kind == "text" else NULL_STRING,
            cents=(
                f"abs({to_cents(header.column)})"
                if header.kind == "money"
                else "bigint(NULL)"
            ),
            ids=f"{header.decoded}.citation_ids",
        )
        for header in headers
    )
    decoded = parse_headers(extracted, headers, citations=True)
    files = project(
        decoded,
        "source_path",
        "receipt_id",
        claims=f"array({', '.join(field_structs)})",
    )
    documents = project(decode_elements(parsed), "source_path", "elements")
    fields = files.join(documents, "source_path", "left").selectExpr(
        "*", "inline(claims)"
    )
    cited = extend(
        fields.where("text IS NOT NULL OR cents IS NOT NULL"),
        lines="filter(elements, element -> array_contains(ids, element.id)).content",
    )
    trailing_number = (
        f"replace(regexp_extract(line, {literal(_TRAILING_NUMBER)}, 0), ',', '')"
    )
    trailing_cents = let("printed", trailing_number, parse_cents("printed"))
    verdicts = {
        "no_document": "elements IS NULL",
        "uncited": "nvl(array_size(ids), 0) = 0",
        "dangling": "array_size(lines) = 0",
        "supported": f"exists(lines, line -> nvl2(text, contains(line, text), {trailing_cents}.cents = cents))",
    }
    return project(
        cited,
        "source_path",
        "field",
        "receipt_id",
        verdict=first_matching_label(verdicts, otherwise="unsupported"),
    )


def cross_check(extracted: DataFrame, second_extractions: DataFrame) -> DataFrame:
    """Return one row per file and header where a second extraction's value is missing from or differs in the first."""

    def select_header_values(extractions: DataFrame, name: str) -> DataFrame:
        header_values = struct(
            {header.field: f"string({header.column})" for header in HEADERS}
        )
        return project(
            parse_headers(extractions),
            "source_path",
            "receipt_id",
            **{name: header_values},
        )

    joined = select_header_values(extracted, "first").join(
        select_header_values(second_extractions, "second").drop("receipt_id"),
        "source_path",
    )
    pairs = ", ".join(
        f"{literal(header.field)}, first.{header.field}, second.{header.field}"
        for header in HEADERS
    )
    unpivot_expr = f"stack({len(HEADERS)}, {pairs}) AS (field, value, second_value)"
    fields = project(joined, "source_path", "receipt_id", unpivot_expr)
    findings = {
        "missed": "value IS NULL",
        "differs": f"{match_key('value')} <> {match_key('second_value')}",
    }
    compared = compute_once(
        fields.where("second_value IS NOT NULL"),
        "finding",
        first_matching_label(findings),
    )
    return compared.where("finding IS NOT NULL")


def extraction_accuracy(compared: DataFrame) -> DataFrame:
    """Compute extraction accuracy against manually entered records, per schema version and header field."""
    counts = summarize(
        project(compared, "inline(comparisons)", schema_version=SCHEMA_VERSION),
        ["schema_version", "field"],
        compared_count="count(*)",
        missing_count="count_if(missing)",
        correct_count="count_if(correct)",
    )
    return extend(counts, accuracy="correct_count / compared_count")


def confidence_calibration(compared: DataFrame) -> DataFrame:
    """Compare observed accuracy with reported confidence, per header field and confidence bucket of width 0.1."""
    values = project(compared, "inline(comparisons)").where("NOT missing")
    return summarize(
        extend(values, bucket=f"least({score_bucket('confidence', 10)}, 9)"),
        ["field", "bucket"],
        compared_count="count(*)",
        correct_count="count_if(correct)",
        accuracy="count_if(correct) / count(*)",
        mean_confidence="avg(confidence)",
        brier_score="avg(pow(confidence - int(correct), 2))",
    )


def recommendation_agreement(resolved: DataFrame, records: DataFrame) -> DataFrame:
    """Measure, per book, how often the resolved account is the manually chosen one, or its ancestor or descendant."""
    ground_truth = get_latest_records(records, "book_id", "expense_account").where(
        "expense_account IS NOT NULL"
    )
    recommended = "categorization_account"
    chosen = "expense_account"
    match_kinds = {
        "unresolved": f"{recommended} IS NULL",
        "same": f"{recommended} = {chosen}",
        "related": f"{is_descendant(recommended, chosen)} OR {is_descendant(chosen, recommended)}",
        "different": "true",
    }
    pairs = extend(
        resolved.join(ground_truth, ["receipt_id", "book_id"]),
        kind=first_matching_label(match_kinds),
    )
    count_exprs = {
        f"{kind}_count": f"count_if(kind = '{kind}')" for kind in match_kinds
    }
    book_counts = summarize(pairs, ["book_id"], pair_count="count(*)", **count_exprs)
    return extend(
        book_counts, agreement="try_divide(same_count, pair_count - unresolved_count)"
    )


def audit_sample(receipts: DataFrame, per_stratum: int) -> DataFrame:
    """Return a sample of receipts stratified by ingestion month and validation status, with sampling weights.

    Receipt ids are hashes, so taking the smallest ones gives an unbiased, deterministic sample.
    """
    strata = ["ingest_month", "validation_status"]
    with_month = project(
        extend(receipts, ingest_month=utc_month("ingested_at")),
        "receipt_id",
        "source_path",
        *strata,
    )
    population = deduplicate_receipts(with_month)
    sampled = top_per_key(population, strata, ["receipt_id"], per_stratum, "draw").drop(
        "draw"
    )
    with_size = sampled.join(
        summarize(population, strata, stratum_size="count(*)"), strata, "left"
    )
    return project(
        with_size,
        *with_month.columns,
        "stratum_size",
        weight=f"stratum_size / least(stratum_size, {per_stratum:d})",
    )


def find_outlier_totals(
    receipts: DataFrame, min_group_size: int = 10, max_deviations: int = 10
) -> DataFrame:
    """Return ready receipts with outlier totals for their merchant and currency, by exact median absolute deviation."""
    group_keys = ["merchant_key", "currency"]
    keyed = extend(filter_valid_receipts(receipts), merchant_key=MERCHANT_KEY)
    deduplicated = deduplicate_receipts(
        project(keyed, "receipt_id", "source_path", *group_keys, "total")
    )
    totals = materialize(
        deduplicated.where("merchant_key <> ''").drop("source_path"), "totals"
    )

    medians = exact_medians(totals, group_keys, "total", "median_total").where(
        f"group_size >= {min_group_size:d}"
    )
    deviations = extend(
        lookup(totals, medians, group_keys, "inner"),
        deviation="abs(total - median_total)::DECIMAL(20,2)",
    )
    median_deviations = exact_medians(
        deviations, [*group_keys, "median_total"], "deviation", "median_deviation"
    )
    with_stats = lookup(
        totals, median_deviations.where("median_deviation > 0"), group_keys, "inner"
    )
    outliers = with_stats.where(
        f"abs(total - median_total) > {max_deviations:d} * median_deviation"
    )
    return project(
        outliers, *totals.columns, "median_total", "median_deviation", "group_size"
    )
