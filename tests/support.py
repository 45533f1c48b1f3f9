"""Builders for synthetic test data and helpers for comparing results."""

import functools
import hashlib
import json
import zlib
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tillroll.jobs.statements import duckdb_sql
from tillroll.operators.books import Books
from tillroll.sources.schemas import INPUT_TABLE_SCHEMAS

START = datetime(2026, 9, 1, tzinfo=UTC)
SEPARATOR_LINE = "-" * 24


def parametrize_jobs(*jobs, on=("realistic", "awkward")):
    """Parametrize a test over each job and dataset, passing the completed job through the ``run`` fixture."""
    return pytest.mark.parametrize(
        "run",
        [(job, dataset) for job in jobs for dataset in on],
        indirect=True,
        ids="-".join,
    )


def at(**offset):
    return START + timedelta(**offset)


def compute_receipt_id(content):
    return hashlib.sha256(content).hexdigest()


def scored(value, score=0.95, cites=(0,)):
    return {"value": value, "confidence_score": score, "citation_ids": list(cites)}


def item(line_total, description="RICE", quantity=1, unit_price=None):
    values = {
        "description": description,
        "quantity": quantity,
        "unit_price": unit_price,
        "line_total": line_total,
    }
    return {name: scored(value) for name, value in values.items()}


def extraction(error=None, version="2.1", **overrides):
    """Build the extraction reply for a valid receipt totaling 11.00. Scalar overrides get the default confidence."""
    response = {
        "merchant": "Corner Grocer",
        "transaction_date": "2026-09-01",
        "currency": "USD",
        "subtotal": 10,
        "tax": 1,
        "total": 11,
        "payment_method": "Debit",
        "line_items": [item(4), item(6, "PEARS")],
    } | overrides
    scored_fields = {
        name: (
            value if name == "line_items" or isinstance(value, dict) else scored(value)
        )
        for name, value in response.items()
    }
    return json.dumps(
        {
            "error_message": error,
            "metadata": {"version": version},
            "response": scored_fields,
        }
    )


def recommendation(
    decision="existing_account",
    account="Expenses:Food",
    score=0.95,
    account_score=0.95,
    error=None,
):
    field = "suggested_new_account" if decision == "new_account" else "existing_account"
    response = {
        "decision": scored(decision, score),
        field: scored(account, account_score),
        "rationale": scored("So."),
    }
    return json.dumps(
        {"error_message": error, "metadata": {"version": "2.1"}, "response": response}
    )


def extraction_row(path, reply, receipt_id=None, ingested_at=START):
    file_metadata = {
        "receipt_id": receipt_id or path,
        "source_path": path,
        "source_size_bytes": 1,
    }
    return file_metadata | {"ingested_at": ingested_at, "extracted_receipt": reply}


def parser_row(path, lines, error=None, **lineage):
    elements = [
        {"id": index, "page": 1, "type": "text", "content": line}
        for index, line in enumerate(lines)
    ]
    document = json.dumps(
        {"metadata": {"version": "2.0"}, "error_status": error, "elements": elements}
    )
    return extraction_row(path, None, **lineage) | {"parsed_document": document}


def reply_row(reply_id, receipt_id, reply, book_id="home", replied_at=START):
    key = {"reply_id": reply_id, "receipt_id": receipt_id, "book_id": book_id}
    return key | {"replied_at": replied_at, "account_recommendation": reply}


def file_row(path, content=b"x", modified_at=START, upload_book="home"):
    file_metadata = {
        "file_path": path,
        "modified_at": modified_at,
        "size_bytes": len(content),
    }
    return file_metadata | {"content": content, "upload_book": upload_book}


def settings_row(
    book_id, payment_account="Assets:Bank", policy="guard", updated_at=START
):
    values = {"account_policy": policy, "default_payment_account": payment_account}
    return {"book_id": book_id, **values, "updated_at": updated_at}


def account_row(book_id, name, active=True, description=None, updated_at=START):
    values = {
        "account_type": name and name.split(":")[0],
        "description": description,
        "active": active,
    }
    return {
        "book_id": book_id,
        "account_name": name,
        **values,
        "updated_at": updated_at,
    }


def assignment_row(receipt_id, book_id="home", assigned_at=START):
    return {"receipt_id": receipt_id, "book_id": book_id, "assigned_at": assigned_at}


def decision_row(
    decision_id, receipt_id, verdict, account=None, book_id="home", decided_at=START
):
    key = {"decision_id": decision_id, "receipt_id": receipt_id, "book_id": book_id}
    return key | {
        "decided_at": decided_at,
        "verdict": verdict,
        "corrected_account": account,
    }


def reread_row(reread_id, receipt_id, version="2.1", replied_at=START, **overrides):
    results = parser_row("", receipt_lines()) | {
        "extracted_receipt": extraction(version=version, **overrides)
    }
    return results | {
        "reread_id": reread_id,
        "receipt_id": receipt_id,
        "replied_at": replied_at,
    }


def receipt_lines(
    merchant="Corner Grocer",
    items=("RICE  4.00", "2 x PEARS @ 3.00  6.00"),
    amounts=(10, 1, 11),
    day=1,
):
    subtotal, tax, total = amounts
    footer = [
        f"SUBTOTAL  {subtotal:,.2f}",
        f"TAX 10%  {tax:,.2f}",
        f"TOTAL  USD {total:,.2f}",
        "Paid by: Debit",
    ]
    return [
        merchant,
        f"Date: 2026-09-{day:02d} 10:30",
        SEPARATOR_LINE,
        *items,
        SEPARATOR_LINE,
        *footer,
    ]


def pdf_from_streams(*streams, deflate=False):
    """Build a PDF with one page per content stream. Pages are written in reverse, since the page tree defines order."""
    page_ids = [3 + 2 * index for index in range(len(streams))]
    page_refs = b" ".join(b"%d 0 R" % page_id for page_id in page_ids)
    objects = {
        1: b"<</Type/Catalog/Pages 2 0 R>>",
        2: b"<</Type/Pages/Kids[%s]>>" % page_refs,
    }
    for page_id, stream in reversed(list(zip(page_ids, streams))):
        data, encoding = (
            (zlib.compress(stream), b"/Filter/FlateDecode")
            if deflate
            else (stream, b"")
        )
        objects[page_id] = b"<</Type/Page/Parent 2 0 R/Contents %d 0 R>>" % (
            page_id + 1
        )
        objects[page_id + 1] = b"<<%s/Length %d>>\nstream\n%s\nendstream" % (
            encoding,
            len(data),
            data,
        )
    body = b"".join(b"%d 0 obj\n%s\nendobj\n" % entry for entry in objects.items())
    return b"%PDF-1.4\n" + body + b"trailer\n<</Root 1 0 R>>\n%%EOF\n"


def pdf(lines, lines_per_page=6, deflate=False):
    text_ops = [
        b"(%s) Tj T*\n" % b"".join(b"\\%03o" % byte for byte in line.encode("cp1252"))
        for line in lines
    ]
    pages = (
        text_ops[start : start + lines_per_page]
        for start in range(0, len(lines), lines_per_page)
    )
    return pdf_from_streams(
        *(b"BT %s ET" % b"".join(page) for page in pages), deflate=deflate
    )


@functools.cache
def _arrow_schema(name):
    ddl = (
        INPUT_TABLE_SCHEMAS[name]
        .replace("ARRAY<STRUCT<", "STRUCT(")
        .replace(">>", ")[]")
        .replace(":", "")
    )
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        connection.execute(
            f"CREATE TABLE layout ({ddl.replace('TIMESTAMP', 'TIMESTAMPTZ')})"
        )
        return connection.table("layout").to_arrow_table().schema


def arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), _arrow_schema(name))


def create_df(spark, name, rows):
    return spark.createDataFrame(arrow_table(name, rows), INPUT_TABLE_SCHEMAS[name])


def create_books(spark, settings=(), accounts=(), assignments=()):
    tables = {
        "book_settings": settings,
        "book_accounts": accounts,
        "receipt_assignments": assignments,
    }
    return Books(*(create_df(spark, name, rows) for name, rows in tables.items()))


def write_tables(folder, **tables):
    """Append a Parquet file of rows to each given input table in ``folder``, creating any missing input tables."""
    for name in INPUT_TABLE_SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        if name in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                arrow_table(name, tables.get(name, ())),
                path / f"{len(list(path.iterdir()))}.parquet",
            )
    return str(folder)


def read_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir, statement, **replaced):
    """Run SQL in DuckDB against the input tables in ``data_dir``, overriding any given as rows in ``replaced``."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLE_SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        for name, rows in replaced.items():
            connection.register(name, arrow_table(name, rows))
        connection.execute("SET TimeZone = 'UTC'")
        return connection.sql(statement).to_arrow_table().to_pylist()


def sql_rows(data_dir, name, **replaced):
    return run_sql(data_dir, duckdb_sql(name), **replaced)


def collect_rows(df):
    """Collect a DataFrame as a list of dicts, serializing variant columns to JSON strings."""
    json_columns = {
        name: F.to_json(name) for name, dtype in df.dtypes if dtype == "variant"
    }
    return df.withColumns(json_columns).toArrow().to_pylist()


def count_file_scans(name, *dfs):
    """Count the scans in the DataFrames' optimized plans that read a file whose path contains ``name``."""
    plan_leaves = [
        df._jdf.queryExecution().optimizedPlan().collectLeaves() for df in dfs
    ]
    leaves = [
        nodes.apply(index) for nodes in plan_leaves for index in range(nodes.size())
    ]
    files_per_scan = [
        leaf.relation().inputFiles()
        for leaf in leaves
        if leaf.nodeName() == "LogicalRelation"
    ]
    return sum(any(name in path for path in paths) for paths in files_per_scan)


def shuffled_columns(df):
    """Return the set of column names for each shuffle in the DataFrame's physical plan."""

    def walk(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.initialPlan()
        if node.nodeName() == "Exchange":
            yield set(node.schema().fieldNames())
        for index in range(node.children().size()):
            yield from walk(node.children().apply(index))

    return list(walk(df._jdf.queryExecution().executedPlan()))


def index_by_key(result, key, value=None):
    rows = result if isinstance(result, list) else collect_rows(result)
    indexed = {row[key]: row if value is None else row[value] for row in rows}
    assert len(indexed) == len(rows), f"{key} is not unique"
    return indexed


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(
            (name, _normalize_value(field_value)) for name, field_value in value.items()
        )
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    # Add a small epsilon so that a mean with an exact decimal value does not fall on a rounding boundary.
    return round(value + 1.7e-11, 9) if isinstance(value, float) else value


def assert_same_rows(actual, expected, ignoring=()):
    actual = actual if isinstance(actual, list) else collect_rows(actual)
    actual_counts, expected_counts = (
        Counter(
            _normalize_value(
                {name: value for name, value in row.items() if name not in ignoring}
            )
            for row in rows
        )
        for rows in (actual, expected)
    )
    extra = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    assert (
        actual_counts == expected_counts
    ), f"{len(extra)} extra: {extra[:2]}\n{len(missing)} missing: {missing[:2]}"
