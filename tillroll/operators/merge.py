"""Merge the ledger's change feeds into the settings, accounts and assignments tables.

Each change is a full row with a ``change_id``. There are no deletes; an account is closed by marking it inactive.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillroll.functions.sql import first_matching_label
from tillroll.operators.books import Books
from tillroll.operators.frames import extend, last_per_key, project
from tillroll.operators.ordered import OrderedGroups
from tillroll.sources import schemas


@dataclass(frozen=True)
class KeyedTable:
    """The schema, keys and change feed name of a ledger-owned table."""

    name: str
    feed: str
    schema: str
    keys: tuple[str, ...]
    changed_at: str
    optional: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """All column names, in schema order."""
        return [column.split()[0] for column in self.schema.split(",")]

    @property
    def rejection(self) -> str:
        """A SQL expression naming the first required column that is null; evaluates to null for a valid row."""
        return first_matching_label(
            {
                f"null_{name}": f"{name} IS NULL"
                for name in self.columns
                if name not in self.optional
            }
        )


SETTINGS = KeyedTable(
    "book_settings",
    "book_setting_changes",
    schemas.BOOK_SETTINGS_SCHEMA,
    ("book_id",),
    "updated_at",
)
ACCOUNTS = KeyedTable(
    "book_accounts",
    "book_account_changes",
    schemas.BOOK_ACCOUNTS_SCHEMA,
    ("book_id", "account_name"),
    "updated_at",
    optional=("description",),
)
ASSIGNMENTS = KeyedTable(
    "receipt_assignments",
    "assignment_changes",
    schemas.RECEIPT_ASSIGNMENTS_SCHEMA,
    ("receipt_id",),
    "assigned_at",
)

# Must match the field order of Books.
BOOK_TABLES = (SETTINGS, ACCOUNTS, ASSIGNMENTS)


def filter_accepted_changes(changes: DataFrame, table: KeyedTable) -> DataFrame:
    """Return the changes with no nulls in required columns."""
    return changes.where(f"({table.rejection}) IS NULL")


def filter_rejected_changes(changes: DataFrame, table: KeyedTable) -> DataFrame:
    """Return the distinct changes with a null in a required column, adding the rejection ``reason``."""
    return (
        extend(changes, reason=table.rejection).where("reason IS NOT NULL").distinct()
    )


def get_latest_changes(changes: DataFrame, table: KeyedTable) -> DataFrame:
    """Return the latest accepted change for each key, breaking ties by highest ``change_id``."""
    return last_per_key(
        filter_accepted_changes(changes, table),
        table.keys,
        [table.changed_at, "change_id"],
    )


def upsert(stored: DataFrame, updates: DataFrame, table: KeyedTable) -> DataFrame:
    """Upsert ``updates`` into ``stored``, replacing matched rows in full. ``updates`` must have unique keys.

    If ``updates`` lacks the table's timestamp column, it is set to the current time.
    """
    if table.changed_at not in updates.columns:
        updates = extend(updates, **{table.changed_at: "current_timestamp()"})
    unchanged = stored.join(updates, list(table.keys), "left_anti")
    return project(unchanged, *table.columns).union(project(updates, *table.columns))


def apply_changes(
    stored: DataFrame, changes: DataFrame, table: KeyedTable
) -> DataFrame:
    """Apply a change feed. The ledger is the source of truth, so its latest change replaces even a newer stored row."""
    return upsert(stored, get_latest_changes(changes, table), table)


def apply_all_changes(books: Books, changes: Books) -> Books:
    """Apply the change feeds to all three tables."""
    return Books(*map(apply_changes, books, changes, BOOK_TABLES))


def label_actions(
    merged: DataFrame, before: DataFrame, changes: DataFrame, table: KeyedTable
) -> DataFrame:
    """Add each key's ``previous`` row and ``action`` (inserted, updated or kept) to the merged table."""
    keys = list(table.keys)
    changed_keys = extend(
        filter_accepted_changes(changes, table).select(*keys).distinct(), changed="true"
    )
    joined = merged.join(changed_keys, keys, "left").join(
        project(before, *keys, previous="struct(*)"), keys, "left"
    )
    action = first_matching_label(
        {"kept": "changed IS NULL", "inserted": "previous IS NULL"}, otherwise="updated"
    )
    return project(joined, *table.columns, "previous", action=action)


def account_history(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 account history, with ``valid_from`` inclusive and ``valid_to`` exclusive.

    States are ordered by event time regardless of arrival order. An unchanged state does not start a new version.
    """
    states = filter_accepted_changes(changes, ACCOUNTS).unionByName(
        accounts, allowMissingColumns=True
    )
    deduplicated = project(
        last_per_key(states, [*ACCOUNTS.keys, "updated_at"], ["change_id"]),
        *ACCOUNTS.keys,
        valid_from="updated_at",
        state="struct(account_type, description, active)",
    )
    versions = (
        OrderedGroups.of(deduplicated, ACCOUNTS.keys, ["valid_from"])
        .with_before("previous", "max", "struct(valid_from, state)")
        .where("state IS DISTINCT FROM previous.state")
        .with_after("valid_to", "min", "valid_from")
    )
    return project(versions.rows, *ACCOUNTS.keys, "valid_from", "valid_to", "state.*")
