"""Fact table writes, and conflict resolution between source files and corrections.

A correction takes precedence over every source file, even one loaded after it. To enforce this, a
ledger table records every applied correction, including voids. Months and corrections can then be
loaded in any order, in batch or streaming mode, with the same result.
"""

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from farehouse.models.corrections import CORRECTION_ORDER
from farehouse.models.silver import DEDUPE_ORDER
from farehouse.models.star import build_trip_facts
from farehouse.operators import merge
from farehouse.plans.layout import Warehouse
from farehouse.storage.scratch import held
from farehouse.storage.table import Properties, Table

FACT_KEY = ("trip_sk",)


class FactStore(NamedTuple):
    """The fact table and its corrections ledger. All writes are idempotent and safe to retry."""

    table: Table
    ledger: Table

    @classmethod
    def of(cls, warehouse: Warehouse) -> "FactStore":
        return cls(warehouse.table("fact_trip"), warehouse.table("applied_corrections"))

    def load(
        self,
        silver: DataFrame,
        properties: Properties | None = None,
        *,
        arranged: bool = False,
        stored: bool = False,
    ) -> None:
        """Upsert silver trips into the fact table, skipping those that have been corrected.

        Set ``arranged`` if the input is already partitioned by pickup date, to skip the shuffle.
        Set ``stored`` if it is read from immutable files, to skip materializing it.
        """
        if self._is_blank:
            # Hash after repartitioning to keep the incompressible surrogate key out of the shuffle.
            trips = build_trip_facts(
                silver if arranged else self.table.partitioning.arrange(silver)
            )
            self.table.append(trips, properties, arranged=True)
        else:
            with self._held_uncorrected(silver, stored) as trips:
                merge.upsert(self.table, trips, FACT_KEY, properties, arranged=arranged)

    def load_unless_outdated(
        self,
        silver: DataFrame,
        properties: Properties | None = None,
        *,
        arranged: bool = False,
        stored: bool = False,
    ) -> None:
        """Upsert like ``load``, but never overwrite a trip from a later source file.

        The trips are first written as an uncommitted draft. Files in new date partitions are kept
        as written, and only rows that overlap existing partitions are read back.
        """
        if self._is_blank:
            self.load(silver, properties, arranged=arranged)
            return
        # With no corrections to look up, only the draft write reads the trips, so they need no
        # materialization and can be shuffled before the key is hashed.
        read_once = not self.ledger.partitions
        if read_once and not arranged:
            silver = self.table.partitioning.arrange(silver)
        with (
            self._held_uncorrected(silver, stored or read_once) as trips,
            self.table.draft(trips, arranged=arranged or read_once) as draft,
        ):
            merge.upsert_newer(
                draft,
                draft.overlap,
                FACT_KEY,
                DEDUPE_ORDER,
                properties,
                arranged=arranged,
            )

    def add_missing(self, silver: DataFrame) -> None:
        """Append uncorrected silver trips missing from the table, without rewriting any files."""
        with self._held_uncorrected(silver) as trips:
            self.table.append(merge.filter_new_rows(self.table, trips, FACT_KEY))

    def correct(self, latest_corrections: DataFrame) -> None:
        """Apply each trip's latest insert, update or delete, unless a newer one is already applied.

        The ledger is written last, so a retry after a failure only reapplies the same changes.
        """
        # Materialize only when there is a ledger lookup, which rereads the corrections.
        maybe_materialize = held if self.ledger.partitions else nullcontext
        with (
            maybe_materialize(latest_corrections) as latest,
            held(
                merge.filter_newer_rows(self.ledger, latest, FACT_KEY, CORRECTION_ORDER)
            ) as unapplied,
        ):
            upserts = unapplied.where(~col("is_void")).drop(
                "is_void", *CORRECTION_ORDER
            )
            merge.replace_rows(self.table, unapplied, upserts, FACT_KEY)
            self.ledger.append(
                unapplied.select(*FACT_KEY, "pickup_date", *CORRECTION_ORDER)
            )

    def uncorrected(self, trips: DataFrame) -> DataFrame:
        """Return the fact rows with no applied correction.

        ``trips`` is read twice, so materialize it first.
        """
        if not self.ledger.partitions:
            return trips
        return self._corrected_keys(trips).removed_from(trips, self.table.partitioning)

    def corrected(self, trips: DataFrame) -> DataFrame:
        """Return the fact rows with an applied correction, the complement of ``uncorrected``."""
        if not self.ledger.partitions:
            return trips.limit(0)
        return self._corrected_keys(trips).found_in(trips)

    def _corrected_keys(self, trips: DataFrame) -> merge.Keys:
        applied = self.ledger.read(self.ledger.partitions_of(trips))
        return merge.Keys.counted(applied.select(*FACT_KEY))

    @property
    def _is_blank(self) -> bool:
        return not (self.table.partitions or self.ledger.partitions)

    @contextmanager
    def _held_uncorrected(
        self, silver: DataFrame, stored: bool = False
    ) -> Iterator[DataFrame]:
        """Yield uncorrected fact rows, materializing ``silver`` if needed so cleaning runs once.

        The surrogate key is hashed on read because it would double the materialized size.
        """
        maybe_materialize = nullcontext if stored else held
        with maybe_materialize(silver) as cleaned:
            trips = build_trip_facts(cleaned)
            if not self.ledger.partitions:
                yield trips
                return
            with held(self.uncorrected(trips)) as uncorrected_trips:
                yield uncorrected_trips
