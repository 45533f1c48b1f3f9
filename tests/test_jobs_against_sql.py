"""Check that every job with a reference SQL query returns the same rows as that query."""

from importlib.resources import files

from tests.support import assert_same_rows, parametrize_jobs, sql_rows
from tillroll.jobs import find_jobs

JOBS_WITH_SQL = [
    name
    for name in find_jobs()
    if (files("tillroll.jobs") / "sql" / f"{name}.sql").is_file()
]

# SQL cannot reproduce wall-clock timestamps, implementation-defined values or free text. Other tests cover these.
IGNORED_COLUMNS = {
    "ingest_receipt_files": ["ingested_at"],
    "file_inventory": ["ingested_at"],
    "recommend_accounts": ["confidence", "rationale"],
    "stream_distinct_receipts": ["source_path"],
}
SORT_KEYS = {
    "receipt_summary": "source_file",
    "file_inventory": "source_file",
    "extraction_evidence": "source_file",
    "validation_report": "source_file",
    "recommendation_report": "merchant",
}


@parametrize_jobs(*JOBS_WITH_SQL)
def test_job_matches_reference_sql(run):
    expected = sql_rows(run.data_dir, run.job)

    assert expected, "the dataset must give this job something to return"
    assert_same_rows(run.rows, expected, ignoring=IGNORED_COLUMNS.get(run.job, ()))
    if run.job in SORT_KEYS:
        keys = [row[SORT_KEYS[run.job]] for row in run.rows]
        assert keys == sorted(keys)
