"""Exact monetary arithmetic. Amounts are decimals or integer cents, never floating point."""

from tillroll.functions.sql import (
    NULL_STRING,
    first_matching_label,
    let,
    literal,
    matches,
    struct,
)
from tillroll.functions.text import strip

MONEY = "DECIMAL(18,2)"
QUANTITY = "DECIMAL(18,3)"

_SIMPLE_AMOUNT = r"\A\d{1,16}(?:\.\d\d?)?\z"
_ANY_NUMBER = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_NOT_FINITE = r"(?i)\A[+-]?(?:s?nan|inf|infinity)\z"
_EXPONENT = r"[eE]([+-]?\d+)"
_BIGINT_DIGITS = 19


def _as_cent_digits(number: str) -> str:
    """Split a numeric string into ``digits`` and ``zeros``, such that its magnitude in cents is digits * 10^zeros.

    ``digits`` has no leading or trailing zeros and is empty for zero. String operations preserve arbitrary precision,
    whereas a cast would silently drop digits beyond its scale.
    """
    mantissa = f"regexp_extract({number}, '[0-9.]+', 0)"
    raw_digits = f"replace({mantissa}, '.', '')"
    exponent = f"coalesce(try_cast(regexp_extract({number}, {literal(_EXPONENT)}, 1) AS DOUBLE), 0)"
    scale = f"length(trim(TRAILING '0' FROM {raw_digits})) - length(substring_index({mantissa}, '.', 1))"
    return struct(
        digits=f"trim(BOTH '0' FROM {raw_digits})", zeros=f"{exponent} + 2 - ({scale})"
    )


def has_fraction_of_cent(number: str) -> str:
    """Check whether a numeric string includes a fraction of a cent. Trailing zeros are ignored."""
    return let("size", _as_cent_digits(number), "size.digits <> '' AND size.zeros < 0")


def parse_cents(text: str) -> str:
    """Parse an amount string into ``struct<cents, error>``, where exactly one field is null.

    The errors, in order of precedence, are ``invalid_amount``, ``negative_or_not_finite``, ``fraction_of_cent`` and
    ``too_large``. Underscores and surrounding whitespace are ignored, and values are never rounded.
    """
    whole_cents = f"""CASE
        WHEN size.digits = '' THEN 0
        WHEN size.zeros BETWEEN 0 AND {_BIGINT_DIGITS}
            THEN try_cast(concat(size.digits, repeat('0', CAST(size.zeros AS INT))) AS BIGINT) END"""
    error = first_matching_label(
        {
            "invalid_amount": f"bare IS NULL OR NOT ({matches('bare', _ANY_NUMBER)} OR {matches('bare', _NOT_FINITE)})",
            "negative_or_not_finite": f"{matches('bare', _NOT_FINITE)} OR (bare LIKE '-%' AND size.digits <> '')",
            "fraction_of_cent": "size.digits <> '' AND size.zeros < 0",
            "too_large": f"({whole_cents}) IS NULL",
        }
    )
    result = let(
        "problem",
        error,
        struct(cents=f"IF(problem IS NULL, {whole_cents}, NULL)", error="problem"),
    )
    fallback = let(
        "bare",
        f"replace({strip(text)}, '_', '')",
        let("size", _as_cent_digits("bare"), result),
    )
    fast_path = struct(
        cents=to_cents(f"try_cast({text} AS {MONEY})"), error=NULL_STRING
    )
    return f"IF({matches(text, _SIMPLE_AMOUNT)}, {fast_path}, {fallback})"


def to_cents(amount: str) -> str:
    """Convert an amount with two decimal places to integer cents."""
    return f"CAST({amount} * 100 AS BIGINT)"


def sum_cents(cents: str, over: str = "") -> str:
    """Sum cents, optionally over a window. BIGINT overflow returns null instead of failing the job."""
    return f"try_cast(sum(CAST({cents} AS DECIMAL(28,0))) {over} AS BIGINT)"


def double_entry(expense_account: str, payment_account: str, cents: str) -> str:
    """Build a purchase's two postings: debit the expense account and credit the payment account (negated amount)."""
    debit = struct(account=expense_account, amount=cents)
    credit = struct(account=payment_account, amount=f"-{cents}")
    return f"array({debit}, {credit})"


def is_balanced(postings: str) -> str:
    """Check whether the postings are non-null and sum to zero. The result is never null."""
    return f"(reduce({postings}.amount, 0L, (net, amount) -> net + amount) <=> 0)"
