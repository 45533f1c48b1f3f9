"""SQL expressions for account names such as ``Expenses:Travel:Fares``. Names are always compared exactly."""

from tillroll.functions.sql import literal


def is_descendant(account: str, ancestor: str) -> str:
    """Check whether the account is a descendant of ``ancestor``, at any depth."""
    return f"startswith({account}, concat({ancestor}, ':'))"


def is_expense(account: str, expense_root: str) -> str:
    """Check whether the account is a descendant of the root expense account."""
    return is_descendant(account, literal(expense_root))


def has_empty_segment(account: str) -> str:
    """Check whether the name is empty or has a leading, trailing or doubled colon."""
    return f"contains(concat(':', {account}, ':'), '::')"


def is_well_formed_expense(account: str, expense_root: str) -> str:
    """Check whether the name is valid for a new expense account. Its parent accounts need not exist."""
    return f"({is_expense(account, expense_root)} AND NOT {has_empty_segment(account)})"


def depth(account: str) -> str:
    """Return the number of segments in the account name."""
    return f"array_size(split({account}, ':'))"


def lineage(account: str) -> str:
    """Return the account's ancestors, root first, followed by the account itself: A, A:B and A:B:C for A:B:C."""
    return f"transform(sequence(1, {depth(account)}), level -> substring_index({account}, ':', level))"


def lookalike_key(account: str) -> str:
    """Return a trimmed, lowercase key for detecting near-duplicate account names."""
    return f"lower(trim({account}))"
