"""Jobs that run each operator on a corpus directory with production settings. See ``corpus`` for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import held_out, read_table, read_texts, training_labels
from tillroll.llm.decontamination import find_leaks, index_benchmark
from tillroll.llm.language import fit_language_model, identify_languages
from tillroll.llm.license_templates import LICENSE_NAMES, LICENSE_NOTICES
from tillroll.llm.licenses import scan_licenses
from tillroll.llm.main_text import extract_main_text, fit_content_model, label_by_markup
from tillroll.llm.near_duplicates import near_duplicate_groups
from tillroll.llm.packing import pack_documents
from tillroll.llm.pii import KINDS, find_pii
from tillroll.llm.quality_network import fit_quality_network, score_quality
from tillroll.llm.quality_rules import apply_rules, learn_rules, text_statistics
from tillroll.llm.tokenizing import TextEncoder
from tillroll.llm.toxicity import fit_toxicity, score_toxicity
from tillroll.operators.frames import extend, project
from tillroll.sources.scratch import materialize

TOXIC_FROM, GOOD_FROM = 0.5, 0.3


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity after deobfuscation. Held-out labels are excluded from training."""
    docs = read_texts(spark, data_dir)
    model = fit_toxicity(docs, training_labels(spark, data_dir, "toxic"))
    return _select_predictions(score_toxicity(docs, model), TOXIC_FROM)


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize license matches per document: positions of bare family names, all labels, and the highest coverage."""
    matches_df = scan_licenses(
        read_texts(spark, data_dir), LICENSE_NAMES + LICENSE_NOTICES
    )
    with_names_df = extend(
        matches_df,
        names=f"filter(matches, found -> found.template < {len(LICENSE_NAMES)})",
    )
    return project(
        with_names_df,
        "doc_id",
        "n_words",
        n_base="bigint(size(names))",
        first_word="bigint(array_min(names.start))",
        last_word="bigint(array_max(names.start))",
        base_labels="array_join(sort_array(array_distinct(names.label)), ',')",
        labels="array_join(sort_array(array_distinct(matches.label)), ',')",
        score="nvl(array_max(matches.coverage), 0D)",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts by kind and a SHA-256 digest of the unobfuscated spans."""

    def format_spans_sql(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    pii_df = extend(
        find_pii(read_texts(spark, data_dir)),
        plain="filter(pii, span -> NOT span.disguised)",
    )
    count_exprs = {
        f"n_{kind}": f"bigint(size(filter(plain, span -> span.kind = '{kind}')))"
        for kind in KINDS
    }
    return project(
        pii_df,
        "doc_id",
        **count_exprs,
        base_sha256=f"sha2({format_spans_sql('plain')}, 256)",
        spans=format_spans_sql("pii"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched items' count, highest similarity and IDs."""
    leaks_df = find_leaks(
        read_texts(spark, data_dir),
        index_benchmark(read_table(spark, data_dir, "benchmark")),
    )
    return project(
        leaks_df,
        "doc_id",
        contaminated="size(leaks) > 0",
        n_items="bigint(size(leaks))",
        similarity="nvl(array_max(leaks.similarity), 0D)",
        items="array_join(CAST(leaks.item_id AS ARRAY<STRING>), ',')",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a byte-level model. Held-out labels are excluded from training."""
    docs = read_texts(spark, data_dir)
    network = fit_quality_network(docs, training_labels(spark, data_dir, "quality"))
    return _select_predictions(score_quality(docs, network), GOOD_FROM)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into training sequences and return each piece's position and token ID checksum."""
    return build_piece_manifest(
        pack_documents(
            read_texts(spark, data_dir), TextEncoder.from_file(tokenizer_path)
        )
    )


def build_piece_manifest(pieces_df: DataFrame) -> DataFrame:
    """Replace the token IDs in the output of ``pack_documents`` with an ``ids_crc32`` checksum column."""
    return pieces_df.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, whether it passes the base and learned rules, and any failed rule."""
    stats_df = materialize(
        text_statistics(read_texts(spark, data_dir)), "text-statistics"
    )
    results_df = apply_rules(
        stats_df, learn_rules(stats_df, training_labels(spark, data_dir, "quality"))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return results_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rule"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest document ID in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_texts(spark, data_dir))
    return groups_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third of the documents are held out from training."""
    docs = read_texts(spark, data_dir)
    is_held_out = held_out(folds=3, fold=1)
    predictions_df = identify_languages(
        docs, fit_language_model(docs.where(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main content as plain text, using a model trained on pages with article markup."""
    pages = read_texts(spark, data_dir, "pages")
    extracted_df = extract_main_text(pages, fit_content_model(label_by_markup(pages)))
    return project(
        extracted_df, "page_id", "url", "text", n_chars="bigint(length(text))"
    )


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    prediction = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", prediction.alias("predicted")
    )
