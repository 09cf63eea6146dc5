"""A versioned log of the purchase changes received for a stored table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillwise.operators.changes import (
    apply_changes,
    latest_changes,
    movements,
    unapplied_changes,
)
from tillwise.sources.key_ranges import build_key_range_filter
from tillwise.sources.scratch import materialize
from tillwise.sources.snapshots import require_same_snapshot
from tillwise.sources.stored import MergeOnReadTable


class ChangeLog:
    """Changes on top of a fixed purchases snapshot, with versions starting at 1.

    A derived table tracks the log version that it reflects (0 for the snapshot alone) and catches
    up by applying the deltas since that version. Replaying a feed is therefore idempotent, and a
    failure between logging and updating loses no data. A log created from a different snapshot is
    rejected.
    """

    def __init__(self, purchases: DataFrame, folder: str):
        require_same_snapshot(purchases, folder)
        self.purchases = purchases
        self._entries = MergeOnReadTable(
            purchases.sparkSession, folder, ["purchase_id"], latest_changes
        )

    def record(self, feed: DataFrame, version: int | None = None) -> int:
        """Append the changes that supersede what is already logged, and return the log version."""
        version = version or max(self._entries.next_number(), 1)
        logged_changes = self._entries.find(among=feed.select("purchase_id").distinct())
        new_changes = unapplied_changes(feed, logged_changes).withColumn(
            "logged_in", lit(version)
        )
        self._entries.append(new_changes, version)
        return version

    def lines(self, as_of: int | None = None) -> DataFrame:
        """Return the purchase lines as of a version, defaulting to the latest."""
        changes = self._entries.find(as_of)
        return (
            self.purchases
            if changes is None
            else apply_changes(self.purchases, changes)
        )

    def winners(self, since: int) -> DataFrame:
        """Return the latest change for each purchase line that changed after version `since`.

        `since` must be earlier than the latest version.
        """
        newer_entries = [
            entry for entry in self._entries.chain() if entry.number > since
        ]
        changes = self._entries.scan(newer_entries).filter(col("logged_in") > since)
        return latest_changes(changes) if newer_entries[1:] else changes

    def movements(self, since: int) -> DataFrame:
        """Return the signed purchase line deltas from version `since` to the latest version.

        Lines arrive roughly in id order, so the snapshot scan is pruned to the changed key ranges.
        """
        changes = self.winners(since)
        prior_changes = self._entries.find(since, among=changes.select("purchase_id"))
        pruned_snapshot = self.purchases.filter(
            build_key_range_filter(changes, "purchase_id")
        )
        return materialize(movements(pruned_snapshot, changes, prior_changes))
