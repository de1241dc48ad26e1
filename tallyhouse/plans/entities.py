"""Entity tables built from a feed, deduplicated to the first valid record per natural key."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.changes import insert_ignore
from tallyhouse.operators.dedupe import first_per_key
from tallyhouse.operators.numbering import assign_ids, max_id
from tallyhouse.operators.rules import Rule, passes_rules, required
from tallyhouse.plans.loading import Load, to_quarantine_entries
from tallyhouse.sources.warehouse import Append, Warehouse


@dataclass(frozen=True)
class Entity:
    """Specification for deriving one table from a feed.

    `entries` extracts one record per occurrence of the entity in the feed. `order` starts with
    the feed's ID column and uniquely orders the records. Keys are always required; `rules` adds
    further validation. Records include the keys of their `parents`.
    """

    table: str
    entries: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]
    order: Sequence[str]
    rules: Sequence[Rule] = ()
    id_column: str | None = None
    parents: Sequence["Entity"] = ()

    @property
    def all_rules(self) -> list[Rule]:
        """All validation rules, including the not-null checks on the keys."""
        return [*required(*self.keys), *self.rules]

    def valid_entries(self, feed_df: DataFrame) -> DataFrame:
        """Return all valid records, including duplicates."""
        return self.entries(feed_df).filter(passes_rules(self.all_rules))

    def winners(self, feed_df: DataFrame) -> DataFrame:
        """Return the first valid record for each key."""
        return first_per_key(self.valid_entries(feed_df), self.keys, self.order)

    def invalid_entries(self, feed_df: DataFrame) -> DataFrame:
        """Return quarantine entries for the records that fail validation."""
        invalid_df = (
            self.entries(feed_df).filter(~passes_rules(self.all_rules)).distinct()
        )
        return to_quarantine_entries(
            invalid_df, self.table, self.order[0], self.all_rules, "invalid"
        )

    def new_rows(self, warehouse: Warehouse, feed_df: DataFrame) -> DataFrame:
        """Return the first valid record per new key, with a surrogate ID if `id_column` is set."""
        valid_df = self.valid_entries(feed_df)
        if self.id_column:
            valid_df = valid_df.select(
                F.lit(None).cast("bigint").alias(self.id_column), "*"
            )
        existing_df = warehouse.read_or_empty(self.table, valid_df.schema)
        new_df = insert_ignore(existing_df, valid_df, self.keys, self.order)
        if not self.id_column:
            return new_df
        return assign_ids(
            new_df, {self.id_column: max_id(existing_df, self.id_column)}, self.order
        )

    def load(self, warehouse: Warehouse, job: str, feed_df: DataFrame) -> DataFrame:
        """Append new rows, quarantine invalid records and return the full table."""
        changes = {self.table: Append(self.new_rows(warehouse, feed_df))}
        Load(warehouse, job).publish(changes, refused=[self.invalid_entries(feed_df)])
        return warehouse.read(self.table)
