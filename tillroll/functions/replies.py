"""SQL expressions for parsing and serializing the JSON response envelope of extractors and recommenders.

An envelope is ``{error_message, metadata: {version}, response}``, and each field of the response is
``{value, confidence_score, citation_ids}``.
"""

from tillroll.functions.sql import NULL_STRING, literal, matches, struct, to_json

ENVELOPE_VERSION = "2.1"

_PLAIN_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)\z"


def read_decimal(variant: str, decimal_type: str) -> str:
    """Parse a JSON number or plain decimal string, rounding half away from zero. Return null if invalid or too large.

    The value must be decoded as a variant, because decoding a number as a string first converts it to a double.
    """
    is_parsable = f"schema_of_variant({variant}) NOT IN ('STRING', 'BOOLEAN') OR {matches(f'string({variant})', _PLAIN_DECIMAL)}"
    return f"IF({is_parsable}, try_cast({variant} AS {decimal_type}), NULL)"


def read_confidence(field: str) -> str:
    """Return a decoded field's confidence score. NaN becomes null because it would pass every threshold."""
    return f"nanvl({field}.confidence_score, NULL)"


def lowest_confidence(*scores: str) -> str:
    """Return the minimum confidence score, treating nulls as 0."""
    return f"least({', '.join(f'nvl({score}, 0D)' for score in scores)})"


def score_bucket(score: str, steps: int) -> str:
    """Return the largest n from 0 to ``steps`` with score >= n / steps, using the same comparison as thresholds."""
    nearest = f"CAST(least(greatest({score}, 0D), 1D) * {steps} + 0.5D AS INT)"
    return f"greatest({nearest} - IF({score} >= {nearest} / {steps}D, 0, 1), 0)"


def envelope(
    response: str, error: str = NULL_STRING, version: str = ENVELOPE_VERSION
) -> str:
    """Wrap a response struct in an envelope and serialize it to JSON."""
    payload = struct(
        error_message=error,
        metadata=struct(version=literal(version)),
        response=response,
    )
    return to_json(payload, keep_nulls=True)
