"""Declarative specifications of the fields to extract from a document.

Both extractor types share one specification: the rule-based extractor locates fields by their regex patterns, and a
language model uses their descriptions.
"""

import dataclasses
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Self

from tillroll.rules import CURRENCIES

FIELD_TYPES = ("string", "number", "date", "enum", "array", "object")
SECTIONS = ("document", "body", "footer")
OTHER = "OTHER"


@dataclass(frozen=True)
class Field:
    """One field to extract.

    Attributes:
        name: The field's key in the response.
        type: One of ``FIELD_TYPES``. Arrays use every matching line; other types use the first.
        description: A natural-language description of the field.
        pattern: The regular expression to search for in each line. Defaults to the field name as a label, as in
            ``Order number: 17``. Array items and their properties default to the array's pattern.
        group: The capture group that holds the value. If it captures nothing, the value is null.
        section: Where to search: the whole ``document``, the ``body`` between its first two dividers, or the ``footer``.
        default: The raw text to use when a matching line contains no value.
        precision: The total number of digits in a number. Currency symbols and commas are stripped before parsing.
        scale: The number of digits after the decimal point.
        formats: The accepted date formats, as Spark datetime patterns.
        labels: The enum values, matched case-insensitively. Unmatched text maps to OTHER if that is a label, else null.
        aliases: Alternative spellings of the enum labels; None marks a spelling that identifies no label.
        items: The field to extract from each matching line of an array.
        properties: The fields of an object.
    """

    name: str
    type: str = "string"
    description: str = ""
    pattern: str | None = None
    group: int = 1
    section: str = "document"
    default: str | None = None
    precision: int = 18
    scale: int = 2
    formats: Sequence[str] = ("yyyy-MM-dd",)
    labels: Sequence[str] = ()
    aliases: Mapping[str, str | None] = dataclasses.field(default_factory=dict)
    items: "Field | None" = None
    properties: Sequence["Field"] = ()

    def __post_init__(self):
        if self.type not in FIELD_TYPES:
            raise ValueError(
                f"field {self.name!r}: type must be one of {FIELD_TYPES}, not {self.type!r}"
            )
        if self.section not in SECTIONS:
            raise ValueError(
                f"field {self.name!r}: section must be one of {SECTIONS}, not {self.section!r}"
            )
        required_attr = {
            "enum": "labels",
            "array": "items",
            "object": "properties",
        }.get(self.type)
        if required_attr and not getattr(self, required_attr):
            raise ValueError(
                f"field {self.name!r}: an {self.type} needs {required_attr}"
            )

    @classmethod
    def from_mapping(cls, name: str, settings: Mapping[str, Any]) -> Self:
        """Build a field from JSON-like settings, in which ``properties`` maps names to settings."""
        nested = {}
        if "items" in settings:
            nested["items"] = cls.from_mapping(name, settings["items"])
        if "properties" in settings:
            nested["properties"] = tuple(
                cls.from_mapping(*entry) for entry in settings["properties"].items()
            )
        return cls(name, **{**settings, **nested})

    @property
    def line_pattern(self) -> str:
        """The effective pattern for a field outside an array."""
        label = "[ _]".join(map(re.escape, self.name.split("_")))
        return self.pattern or rf"(?i)^{label}\b[\s:#]*(.*)"

    @property
    def spellings(self) -> dict[str, str | None]:
        """A mapping from upper-case enum labels and aliases to their canonical labels."""
        return {
            text.upper(): label
            for text, label in [*zip(self.labels, self.labels), *self.aliases.items()]
        }

    def outline(self) -> dict[str, Any]:
        """Return the field's schema for a language model, omitting empty entries."""
        schema = {
            "type": self.type,
            "description": self.description,
            "labels": list(self.labels),
            "items": self.items and self.items.outline(),
            "properties": {child.name: child.outline() for child in self.properties},
        }
        return {key: value for key, value in schema.items() if value}


@dataclass(frozen=True)
class Specification:
    """The fields to extract, with parsing and output options.

    Attributes:
        fields: The top-level fields, in response order.
        instructions: Guidance for a language model.
        trim: Whether to strip leading and trailing whitespace from lines before matching.
        divider: The pattern of the lines that separate sections.
        version: The version written into every result.
        citations: Whether values cite their source elements.
        confidence: Whether values include a confidence score.
    """

    fields: Sequence[Field]
    instructions: str = ""
    trim: bool = True
    divider: str = "^-+$"
    version: str = "2.1"
    citations: bool = True
    confidence: bool = True

    @classmethod
    def from_mapping(
        cls, fields: Mapping[str, Mapping[str, Any]], **options: Any
    ) -> Self:
        """Build a specification from a mapping of field names to settings, such as a parsed JSON file."""
        return cls(
            tuple(Field.from_mapping(*entry) for entry in fields.items()), **options
        )


_AMOUNT_PATTERN = r"-?[$€£¥]?-?(?:(?:\d{1,3}(?:,\d{3}){1,9}|\d+)(?:\.\d+)?|\.\d+)"
# An amount starts after a separator, dot or dash leaders or a currency code, or at its symbol; never inside a misread number.
_AMOUNT_PREFIX_PATTERN = r"(?:[\s:=*_]|\.{2,}+|-{2,}+|\b[A-Z]{3}|(?=-?[$€£¥]))"

# Three-letter words that can follow TOTAL on a receipt but are not currency codes.
_LABEL_WORDS = "AMT|DUE|EXC|GST|INC|NET|NOW|PAY|SUM|TAX|TTC|VAT"


def _build_currency_pattern() -> str:
    """Build the total line's currency regex, preferring known codes, then non-dollar symbols, then other codes."""
    label_end = r"(?![A-Za-z])(?=\s*\S*$)"
    known_code = rf"\b(?:{'|'.join(CURRENCIES)})(?![A-Za-z])"
    other_code = rf"\b(?!{_LABEL_WORDS})[A-Z]{{3}}{label_end}(?!.*[€£¥])"
    return (
        rf"(?s)^(?i:TOTAL)\b(?:.*?({known_code}|[€£¥](?!.*{known_code})|{other_code}))?"
    )


def _build_summary_amount_field(
    name: str, label_pattern: str, description: str
) -> Field:
    pattern = rf"(?is)^(?:{label_pattern})\b(?:.*?{_AMOUNT_PREFIX_PATTERN}({_AMOUNT_PATTERN})$)?"
    return Field(name, "number", description, pattern, section="footer")


def build_receipt_specification(column_gap: int = 2) -> Specification:
    """Build the receipt specification. ``column_gap`` is the minimum number of spaces before an item's amount.

    Summary amounts are matched only in the footer, so an item called TOTAL CARE KIT is not mistaken for the total.
    """
    item_pattern = rf"(?s)^(?:(\d+(?:\.\d+)?) x )?(.+?)(?: @ ({_AMOUNT_PATTERN}))?(?: {{{column_gap},}}+({_AMOUNT_PATTERN}))?$"
    item_fields = (
        Field("description", "string", "What was bought, as printed.", group=2),
        Field(
            "quantity",
            "number",
            "How many or how much; 1 if no number is printed.",
            group=1,
            scale=3,
            default="1",
        ),
        Field("unit_price", "number", "The printed price of one unit.", group=3),
        Field(
            "line_total",
            "number",
            "The amount printed at the end of the line.",
            group=4,
        ),
    )
    fields = (
        Field("merchant", "string", "The seller's name.", r"(?s)(.+)"),
        Field(
            "transaction_date",
            "date",
            "The day of the purchase, as YYYY-MM-DD.",
            r"(?i)^Date:\s*([\d./-]*\d)?",
            formats=("yyyy-MM-dd", "MM/dd/yyyy", "dd.MM.yyyy"),
        ),
        Field(
            "currency",
            "enum",
            "The currency of the total. A dollar sign alone does not tell.",
            _build_currency_pattern(),
            section="footer",
            labels=(*CURRENCIES, OTHER),
            aliases={"€": "EUR", "£": "GBP", "¥": "JPY", "$": None},
        ),
        _build_summary_amount_field(
            "subtotal", "SUBTOTAL", "The sum of the items before tax."
        ),
        _build_summary_amount_field(
            "tax", "TAX|VAT|GST", "The tax as an amount, not as a rate."
        ),
        _build_summary_amount_field("total", "TOTAL", "What was paid in all."),
        Field(
            "payment_method",
            "string",
            "How it was paid, as printed.",
            r"(?is)^Paid by:\s*(.*)",
        ),
        Field(
            "line_items",
            "array",
            "The goods in printed order, without the lines that sum them up.",
            item_pattern,
            section="body",
            items=Field("item", "object", properties=item_fields),
        ),
    )
    return Specification(
        fields,
        instructions="The document is a till receipt. Never work out an unprinted amount.",
    )


RECEIPT_SPEC = build_receipt_specification()

# OCR engines collapse the gap between an item and its amount to a single space.
SCANNED_RECEIPT_SPEC = build_receipt_specification(column_gap=1)
