"""End-to-end tests for the corpus pipeline. The insults, benchmark item and email address are synthetic."""

import inspect
import random
from concurrent.futures import ThreadPoolExecutor

import corpus_pipeline
from tests.llm.support import (
    generate_toxic_corpus,
    random_words,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import index_by_key, collect_rows
from tillroll.llm import jobs
from tillroll.llm.corpus import read_table
from tillroll.sources.scratch import materialize


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    texts, toxic_labels = generate_toxic_corpus(300)
    base_text, benchmark_item, long_text = (
        " ".join(random_words(random.Random(size), size)) for size in (3000, 30, 40_000)
    )
    injected_texts = {
        300: "what a 1d10t, such a l o s e r, so stuuupid",
        301: base_text,
        302: f"{base_text} more",
        303: f"{texts[1]} {benchmark_item.upper()}",
        304: "write to jane [at] example [dot] org soon",
        305: None,
        306: "",
        307: long_text,
        None: "a row without an id",
    }
    rows = [*enumerate(texts), *injected_texts.items(), (2, texts[2])]
    label_rows = [(doc_id, None, label) for doc_id, label in enumerate(toxic_labels)]
    data_dir = write_corpus(
        tmp_path, documents=rows, labels=label_rows, benchmark=[(0, benchmark_item)]
    )
    docs = input_df = with_conflicting_columns(read_table(spark, data_dir, "documents"))
    remaining_ids, removed_ids = {doc_id for doc_id, _ in rows}, {}

    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        docs = materialize(stage(spark, docs, data_dir), name)
        removed_ids[name] = remaining_ids - {
            row.doc_id for row in docs.select("doc_id").collect()
        }
        remaining_ids -= removed_ids[name]
        assert docs.dtypes == input_df.dtypes

    toxic_ids = set(range(0, 301, 5))
    assert removed_ids == {
        "toxicity": toxic_ids,
        "near_dedup": {302, 306},
        "decontamination": {303},
        "pii": set(),
    }
    cleaned = index_by_key(docs, "doc_id")
    assert {doc_id: row["text"] for doc_id, row in cleaned.items()} == {
        doc_id: "write to <EMAIL> soon" if doc_id == 304 else text
        for doc_id, text in rows
        if doc_id in remaining_ids
    }
    assert {
        doc_id: row["n_chars"]
        for doc_id, row in cleaned.items()
        if row["n_chars"] is not None
    } == {304: 21}
    assert {row["score"] for row in cleaned.values()} == {"extra"}
    assert {
        piece["doc_id"] for piece in collect_rows(pack(spark, docs, data_dir))
    } == remaining_ids


def test_empty_tables_produce_empty_results(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    module_jobs = (
        job
        for _, job in inspect.getmembers(jobs, inspect.isfunction)
        if job.__module__ == jobs.__name__
    )
    queries = [
        corpus_pipeline.run,
        *(
            job
            for job in module_jobs
            if "data_dir" in inspect.signature(job).parameters
        ),
    ]

    with ThreadPoolExecutor(4) as pool:
        assert (
            list(pool.map(lambda query: collect_rows(query(spark, data_dir)), queries))
            == [[]] * 11
        )
