"""Synthetic test corpora: random words with injected insults, junk text and duplicates."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tillroll.llm.corpus import CORPUS_TABLES

INSULTS = ("idiot", "loser", "stupid", "moron")
SYLLABLES = "ka ne ri to mu sha len vor pi da wen gul".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "\x00",
    "🙂" * 40,
    "İ K ß ǅ",
    "字" * 5000,
    "a " * 3000,
    "word " * 40_000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score",
    "label",
    "fingerprint",
    "words",
    "row",
    "leaks",
    "pii",
    "restored",
    "length",
    "first",
    "kept",
)

_TYPES = {"BIGINT": pa.int64(), "INT": pa.int32(), "STRING": pa.string()}


def random_words(rng, count, syllables=SYLLABLES):
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)]


def table(name, rows):
    """Build a corpus table in Arrow format from tuples of values for its leading columns."""
    schema = pa.schema(
        (column, _TYPES[sql_type])
        for column, sql_type in map(str.split, CORPUS_TABLES[name].split(", "))
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(spark, name, rows):
    return spark.createDataFrame(table(name, rows), CORPUS_TABLES[name])


def documents(spark, texts):
    return create_df(spark, "documents", enumerate(texts))


def labels(spark, values):
    return create_df(spark, "labels", enumerate(values)).selectExpr(
        "doc_id", "quality AS label"
    )


def edge_case_rows(texts=()):
    """The odd texts and the given ones, then a repeated row and a row without an id."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, *texts]))
    return [*rows, rows[3], (None, "no id here")]


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def edge_case_documents(spark, texts=()):
    return with_conflicting_columns(
        create_df(spark, "documents", edge_case_rows(texts))
    )


def generate_toxic_corpus(count, seed=0):
    """Generate texts and their toxicity labels, with insults injected into every fifth text."""
    rng, texts = random.Random(seed), []
    for i in range(count):
        words = random_words(rng, rng.randint(20, 120)) + rng.choices(
            INSULTS, k=3 * (i % 5 == 0)
        )
        texts.append(" ".join(rng.sample(words, len(words))))
    return texts, [int(i % 5 == 0) for i in range(count)]


def write_corpus(data_dir, **tables):
    for name in CORPUS_TABLES:
        pq.write_table(
            table(name, tables.get(name, ())), Path(data_dir) / f"{name}.parquet"
        )
    return str(data_dir)


def read_column(data_dir, name, column):
    """Read one column of a corpus table into a dict keyed by the table's ID column."""
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        return connection.sql(statement).to_arrow_table().to_pylist()


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
