"""DataFrame helpers shared by the operators, all safe to use on skewed keys."""

import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from tillroll.functions.sql import identifier, let, literal

MAX_BROADCAST_BYTES = 256 * 1024**2
_ROW_OVERHEAD_BYTES = 64

_STRICT_JSON = "map('columnNameOfCorruptRecord', 'complaint', 'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"


def project(df: DataFrame, /, *kept: str, **computed: str) -> DataFrame:
    """Select the ``kept`` columns or expressions, followed by the ``computed`` expressions aliased by keyword."""
    return df.selectExpr(
        *kept,
        *(
            f"{expression} AS {identifier(name)}"
            for name, expression in computed.items()
        ),
    )


def extend(df: DataFrame, /, **columns: str) -> DataFrame:
    """Append columns given as SQL expressions. Existing columns with the same names are dropped."""
    replaced_cols = ", ".join(
        identifier(name) for name in df.columns if name in columns
    )
    return project(
        df, f"* EXCEPT ({replaced_cols})" if replaced_cols else "*", **columns
    )


def summarize(df: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute named aggregates, given as SQL expressions."""
    agg_cols = (
        F.expr(f"{expression} AS {identifier(name)}")
        for name, expression in aggregates.items()
    )
    return df.groupBy(*keys).agg(*agg_cols)


def compute_once(df: DataFrame, output_col: str, expression: str) -> DataFrame:
    """Add an expensive column that downstream filters reuse instead of recomputing.

    Catalyst pushes a filter below a projection by inlining the projected expression at every use. It cannot push one
    below the generator that produces the column, so the value is wrapped in a single-row generator.
    """
    return extend(df, **{output_col: f"explode(array({expression}))"})


def parse_variant(json_expr: str) -> str:
    """Build a SQL expression that parses JSON text as a variant; null unless the text is exactly one JSON value.

    Spark's parsers stop after the first value and ignore trailing content. To detect this, the text is parsed as an
    array element followed by a sentinel: a hash of the text, which trailing content cannot forge.
    """
    parsed_expr = f"try_parse_json(concat('[', {json_expr}, ',\"', seal, '\"]'))"
    validated_expr = "IF(try_variant_get(sealed, '$[1]', 'STRING') = seal, variant_get(sealed, '$[0]'), NULL)"
    return let("seal", f"md5({json_expr})", let("sealed", parsed_expr, validated_expr))


def decode_json(
    df: DataFrame, output_col: str, json_expr: str, fields_ddl: str
) -> DataFrame:
    """Decode a JSON object, given as text or a variant, into a struct column of ``fields_ddl``. Text is parsed once.

    The struct is null unless the input is a single valid JSON object, and a type mismatch nulls only that value.
    ``from_json`` is fast but can lose the siblings of such a value, so the few rows it marks as corrupt are re-parsed
    as variants. As in ``parse_variant``, sentinel hashes around the text verify that it is exactly one value.
    """
    if isinstance(df.selectExpr(json_expr).schema[0].dataType, VariantType):
        return compute_once(
            df,
            output_col,
            f"try_variant_get({json_expr}, '$', {literal(f'STRUCT<{fields_ddl}>')})",
        )
    with_hash = extend(
        project(df, "*", _text=f"CAST({json_expr} AS STRING)"), _seal="md5(_text)"
    )
    wrapped_expr = """concat('{"body":[{"_seal":"', _seal, '"},', _text, ',{"_seal":"', _seal, '"}]}')"""
    schema = literal(
        f"STRUCT<body: ARRAY<STRUCT<{fields_ddl}, _seal: STRING>>, complaint: STRING>"
    )
    fallback_expr = f"try_variant_get(try_parse_json(_quick.complaint), '$', {schema})"
    first_pass = project(
        with_hash, "*", _quick=f"from_json({wrapped_expr}, {schema}, {_STRICT_JSON})"
    )
    parsed = project(
        first_pass,
        "*",
        _body=f"IF(_quick.complaint IS NULL, _quick, {fallback_expr}).body",
    )
    is_valid = "get(_body, 0)._seal = _seal AND get(_body, 2)._seal = _seal"
    return compute_once(parsed, output_col, f"IF({is_valid}, _body[1], NULL)").drop(
        "_text", "_seal", "_quick", "_body"
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "left",
    where: str = "true",
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup ``table`` that has few rows per key.

    ``on`` lists the join keys, or maps the table's key columns to expressions over ``rows``. Rows that fail ``where``
    match nothing. Spark broadcasts the table only if it estimates it to be small. Otherwise adaptive query execution
    splits a hot key across tasks, but only if the join has its own shuffle on both sides. Adding a suffix to the join
    key ensures this: it stops the join from sharing a partitioning with an adjacent aggregate or join on the same key.
    """
    keys = dict(on) if isinstance(on, Mapping) else {name: name for name in on}
    renamed_table = table.withColumnsRenamed({name: f"_key_{name}" for name in keys})
    key_suffix = literal(f"#{zlib.crc32(' '.join(table.columns).encode()):x}")
    (first_key, first_expr), *other_keys = keys.items()
    conditions = [
        f"concat({first_expr}, {key_suffix}) = concat(_key_{first_key}, {key_suffix})",
        f"({where})",
    ]
    conditions += [f"{key_expr} = _key_{name}" for name, key_expr in other_keys]
    return rows.join(renamed_table, F.expr(" AND ".join(conditions)), how).drop(
        *(f"_key_{name}" for name in keys)
    )


@dataclass(frozen=True)
class KeySet:
    """A set of keys with size statistics, used to filter large tables as they are scanned."""

    keys: DataFrame
    count: int
    is_small: bool

    @classmethod
    def of(cls, keys: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> Self:
        """Build a key set from a table of only key columns. The table is re-read on every use, so materialize it."""
        return cls.with_totals(keys, keys.columns, max_bytes)[0]

    @classmethod
    def with_totals(
        cls,
        rows: DataFrame,
        columns: Sequence[str],
        max_bytes: int = MAX_BROADCAST_BYTES,
        **aggregates: str,
    ) -> tuple[Self, Row]:
        """Build a key set from ``columns``, as in ``of``, and compute named ``aggregates`` in the same pass."""
        key_strings = ", ".join(f"string({identifier(name)})" for name in columns)
        size_exprs = {
            "key_count": "count(*)",
            "key_bytes": f"nvl(sum(octet_length(concat_ws('', {key_strings}))), 0)",
        }
        totals = project(rows, **size_exprs, **aggregates).first()
        is_small = (
            totals.key_bytes + totals.key_count * _ROW_OVERHEAD_BYTES <= max_bytes
        )
        return (
            cls(rows.select(*map(identifier, columns)), totals.key_count, is_small),
            totals,
        )

    def select(self, rows: DataFrame) -> DataFrame:
        """Semi-join ``rows`` to the keys. Rows are shuffled only if the key set is too large to broadcast."""
        keys = self.keys.hint("broadcast" if self.is_small else "merge")
        return rows.join(keys, self.keys.columns, "left_semi").select(
            *map(identifier, rows.columns)
        )

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Prefilter ``rows`` before a join on the keys. Return all rows if the key set is too large to broadcast."""
        return self.select(rows) if self.is_small else rows


def repartition_for_fan_out(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ahead of a fan-out, because Spark sizes tasks by their input rather than their output."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


@dataclass(frozen=True)
class Salting:
    """Key salting for a join whose output is far larger than its input, which adaptive query execution cannot predict.

    ``parts`` has the ``key`` column and ``_parts``, the number of salt buckets for that key.
    """

    key: str
    parts: DataFrame

    def salt(self, rows: DataFrame, salt_by: str) -> DataFrame:
        """Assign each row to one of its key's salt buckets. Call this while the rows are still narrow."""
        salt_expr = f"nvl(pmod(xxhash64({salt_by}), _parts), xxhash64({salt_by}))"
        return extend(lookup(rows, self.parts, [self.key]), _salt=salt_expr).drop(
            "_parts"
        )

    def join(self, salted: DataFrame, table: DataFrame, how: str) -> DataFrame:
        """Join salted rows to a table, replicating each table row across all salt buckets of its key."""
        replicated = extend(
            lookup(table, self.parts, [self.key], "inner"),
            _salt="explode(sequence(0L, _parts - 1))",
        )
        on = [self.key, "_salt"]
        return (
            repartition_for_fan_out(salted, *on)
            .join(replicated.drop("_parts").hint("merge"), on, how)
            .drop("_salt")
        )


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    columns = df.columns
    value_cols = ", ".join(identifier(name) for name in columns if name not in keys)
    deduped = summarize(
        df,
        keys,
        _row=f"{agg_func}(struct({value_cols}), struct({', '.join(order_by)}))",
    )
    return deduped.selectExpr(
        *(
            identifier(name) if name in keys else f"_row.{identifier(name)}"
            for name in columns
        )
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row that sorts first per key. With partial aggregation, each task shuffles only one row per key."""
    return _deduplicate_by_key(df, keys, order_by, "min_by")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row that sorts last per key (nulls sort first). Uses partial aggregation like ``first_per_key``."""
    return _deduplicate_by_key(df, keys, order_by, "max_by")


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered in ``rank_col``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark keeps only ``limit`` rows per key in each
    task before the shuffle, so no task receives a whole group.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    return extend(df, **{rank_col: rank_expr}).where(f"{rank_col} <= {int(limit)}")


def most_common(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the mode of ``value_col`` per key (smallest on a tie) with ``support``, ``record_count`` and ``share``."""
    counts = summarize(df, [*keys, value_col], uses="count(*)")
    mode_agg = {value_col: f"min_by({value_col}, struct(-uses, {value_col}))"}
    totals = summarize(
        counts, keys, **mode_agg, support="max(uses)", record_count="sum(uses)"
    )
    return extend(totals, share="support / record_count")


def sort_report(df: DataFrame, sort_col: str, unique_key: str) -> DataFrame:
    """Sort a report by a column.

    The unique key breaks ties, which lets the sort split a skewed value across tasks. A sort reads its input twice,
    once for sampling; repartitioning first lets the second read reuse the shuffle output instead of recomputing it.
    """
    return df.repartition(unique_key).orderBy(sort_col, unique_key)
