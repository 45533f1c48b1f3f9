"""Settings that control which files are ingested and which receipts and proposals are ready for review."""

from dataclasses import dataclass

READY = "ready_for_review"

# The currency labels an extraction may use; any other currency is reported as OTHER.
CURRENCIES = ("USD", "EUR", "GBP", "CAD", "AUD", "JPY")

# Per-book policies for handling unknown accounts. The policy is displayed and reported, but never enforced.
ACCOUNT_POLICIES = ("strict", "guard", "off")


@dataclass(frozen=True)
class Rules:
    """Acceptance rules shared by all stages.

    Attributes:
        confidence_threshold: The minimum accepted model confidence (inclusive).
        expense_root: The first segment of every expense account's name.
        extensions: The lowercase file extensions accepted for ingestion.
        strict: Deduplicate to one file per receipt, and also block items without an amount, unknown decisions, reused
            non-expense accounts and new accounts without a name. Unrelated to a book's account policy.
    """

    confidence_threshold: float = 0.80
    expense_root: str = "Expenses"
    extensions: tuple[str, ...] = ("png", "jpg", "jpeg", "pdf")
    strict: bool = False


DEFAULT_RULES = Rules()
