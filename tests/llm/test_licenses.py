import random

import pytest

from tests.llm.support import (
    documents,
    edge_case_documents,
    edge_case_rows,
    physical_plan,
    run_sql,
    write_corpus,
)
from tests.support import assert_same_rows, index_by_key
from tillroll.llm import jobs
from tillroll.llm.license_templates import Template
from tillroll.llm.licenses import scan_licenses, compute_word_idf
from tillroll.llm.statements import LICENSE_NAME_POSITIONS_SQL

MIT_LICENSE_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
    ' documentation files (the "Software"), to deal in the Software without restriction'
)


def test_license_name_positions_match_sql_reference(spark, sample_dir, tmp_path):
    rng = random.Random(0)
    fragments = [
        "GNU General Public",
        "Apache",
        "MIT",
        "MİT",
        "License",
        "licenseé",
        "cc",
        "BY",
        "by2",
        "-",
        "\n",
        "_",
    ]
    texts = [
        rng.choice(" ,").join(rng.choices(fragments, k=rng.randrange(25)))
        for _ in range(300)
    ]

    for data_dir in (
        sample_dir,
        write_corpus(tmp_path, documents=edge_case_rows([*texts, "cc by " * 20_000])),
    ):
        expected = run_sql(data_dir, LICENSE_NAME_POSITIONS_SQL)
        assert_same_rows(
            jobs.license_mentions(spark, data_dir),
            expected,
            ignoring=["labels", "score"],
        )


def test_reworded_notice_matches_only_with_key_phrases(spark):
    texts = [
        f"one two {MIT_LICENSE_GRANT}",
        MIT_LICENSE_GRANT.replace("any person", "every single natural person").replace(
            "files", "pages"
        ),
        MIT_LICENSE_GRANT.replace("without restriction", "with restriction"),
        "Permission is hereby granted, free of charge, "
        + "la " * 20
        + "without restriction",
        "Apache License, Version 2.0",
    ]

    matches = index_by_key(scan_licenses(documents(spark, texts)), "doc_id", "matches")

    assert [
        (match["start"], match["label"], match["coverage"]) for match in matches[0]
    ] == [(2, "mit", 1)]
    assert [(match["label"], 0.8 < match["coverage"] < 1) for match in matches[1]] == [
        ("mit", True)
    ]
    assert matches[2] == matches[3] == []
    assert [match["label"] for match in matches[4]] == ["apache", "apache-2.0"]


def test_idf_uses_document_frequency(spark):
    idf = compute_word_idf(
        documents(spark, ["the the the mit", "The", None]),
        [Template("mit", "the [MIT License]")],
    )

    assert idf["the"] < idf["mit"] < idf["license"]


def test_scan_avoids_shuffles_and_python_udfs(spark):
    scanned_df = scan_licenses(edge_case_documents(spark))

    assert scanned_df.count() == len(edge_case_rows())
    assert not any(
        operator in physical_plan(scanned_df)
        for operator in ("Exchange", "Python", "from_json")
    )


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="no key phrase"):
        scan_licenses(documents(spark, []), [Template("vague", "some words")])
