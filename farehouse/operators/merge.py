"""Upserts and other key-based merge operations on a partitioned table.

In every function the key must determine a row's partition, as a trip's key determines its pickup
date. Only the partitions of the incoming rows are then read, only the files with a removed row are
rewritten, and each change is a single commit. Incoming rows are read several times, so materialize
them first. ``arranged`` rows are already clustered by partition and are written without a shuffle.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    collect_list,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from farehouse.operators.frames import join_null_safe
from farehouse.operators.sieve import split_by_bloom_filter
from farehouse.storage.scratch import held
from farehouse.storage.table import Partitioning, Properties, Table, relative_file_path

# Keys are counted and only broadcast up to this limit, which is about 50 MB.
MAX_BROADCAST_KEYS = 500_000

# Up to this many stored rows are cheaper to shuffle than to write to separate files.
MAX_RESHUFFLED_ROWS = 1_000_000

# Sampling every Nth row of a file, including the first, is enough to list the file and size tasks.
ROWS_PER_TALLY = 256

_LOCATION_COLUMNS = ("_partition", "_file", "_tally")


class Keys(NamedTuple):
    """Join keys and their count, for null-safe lookups in a large DataFrame.

    Small key sets are broadcast. For large ones, only rows that pass a Bloom filter are shuffled.
    """

    values: DataFrame
    number: int

    @classmethod
    def counted(cls, values: DataFrame) -> "Keys":
        return cls(values, values.count())

    def found_in(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match one of the keys."""
        return self._join(
            (
                rows
                if self._are_few
                else split_by_bloom_filter(rows, self.values).doubtful
            ),
            "left_semi",
        )

    def marked_in(self, rows: DataFrame) -> DataFrame:
        """Add ``_hit``, which is true for matching rows and null otherwise. Keys must be unique."""
        if self._are_few:
            return self._marked(rows)
        candidates, unmatched = split_by_bloom_filter(rows, self.values)
        return self._marked(candidates).unionByName(unmatched, allowMissingColumns=True)

    def removed_from(self, rows: DataFrame, partitioning: Partitioning) -> DataFrame:
        """Return the rows that match none of the keys, preserving any clustering by partition."""
        if self._are_few:
            return self._join(rows, "left_anti")
        candidates, unmatched = split_by_bloom_filter(rows, self.values)
        # Avoid an anti join, which Spark would repeat with all the keys for each branch of a union.
        false_positives = self._marked(candidates).where(isnull("_hit")).drop("_hit")
        return unmatched.unionByName(partitioning.arrange(false_positives))

    @property
    def _are_few(self) -> bool:
        return self.number <= MAX_BROADCAST_KEYS

    def _marked(self, rows: DataFrame) -> DataFrame:
        return self._join(rows, "left", lit(True).alias("_hit"))

    def _join(self, rows: DataFrame, how: str, *marks: Column) -> DataFrame:
        keys = self.values.select("*", *marks)
        keys = broadcast(keys) if self._are_few else keys
        return join_null_safe(rows, keys, self.values.columns, how)


class _IncomingRows:
    """The keys and per-partition row counts of a batch being merged into a table."""

    def __init__(self, table: Table, rows: DataFrame, key: Sequence[str]):
        self._table = table
        self._keys = rows.select(*key, table.partitioning.label().alias("_partition"))
        self._counts = table.count_by_partition(rows)
        self.shared_partitions = [
            label for label in table.partitions if label in self._counts
        ]

    def keys_in(self, partitions: Iterable[str]) -> Keys:
        """Return the incoming keys in ``partitions``, possibly omitting those not in the table.

        Where a large batch outnumbers the stored rows, as on a new month's dates, it is first
        semi-joined to the stored keys. Unmatched keys would only saturate the Bloom filter.
        """
        labels = list(partitions)
        if (
            key_count := sum(self._counts[label] for label in labels)
        ) <= MAX_BROADCAST_KEYS:
            return Keys(self._all_keys_in(labels), key_count)
        stored_sizes = self._table.count_by_partition(self._table.read(labels))
        sparse = {
            label: size
            for label, size in stored_sizes.items()
            if size < self._counts[label]
        }
        dense = stored_sizes.keys() - sparse.keys()
        keys = self._all_keys_in(dense)
        if sparse:
            stored_keys = Keys(
                self._table.read(sparse).select(*keys.columns), sum(sparse.values())
            )
            keys = keys.unionByName(stored_keys.found_in(self._all_keys_in(sparse)))
        return Keys(
            keys, sum(self._counts[label] for label in dense) + sum(sparse.values())
        )

    def _all_keys_in(self, labels: Iterable[str]) -> DataFrame:
        return self._keys.where(col("_partition").isin(sorted(labels))).drop(
            "_partition"
        )


def upsert(
    table: Table,
    rows: DataFrame,
    key: Sequence[str],
    properties: Properties | None = None,
    *,
    arranged: bool = False,
) -> None:
    """Replace stored rows that match on ``key`` and insert the rest. Input keys must be unique."""
    replace_rows(table, rows, rows, key, properties, arranged=arranged)


def upsert_newer(
    table: Table,
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    properties: Properties | None = None,
    *,
    arranged: bool = False,
) -> None:
    """Upsert only the rows that have a new key or are newer than the stored row by ``order``.

    This is idempotent and independent of arrival order. Rows outside the existing partitions, such
    as most of a new month, skip the comparison. A single table lookup is used both to compare the
    remaining rows and to find the files to rewrite.
    """
    if not table.partitions:
        table.append(rows, properties, arranged=arranged)
        return
    in_stored_partition = table.partitioning.label().isin(table.partitions)
    candidates = rows.where(in_stored_partition)
    matches = find_stored_matches(table, candidates, key, placed=True)
    with (
        held(
            matches.select(*key, _stored_rank(order), *_LOCATION_COLUMNS),
            small_tasks=False,
        ) as stored,
        held(filter_newer_rows(table, candidates, key, order, among=stored)) as changes,
    ):
        changes_to_write = table.partitioning.arrange(changes) if arranged else changes
        added = changes_to_write.unionByName(rows.where(~in_stored_partition))
        replace_rows(
            table, changes, added, key, properties, arranged=arranged, among=stored
        )


def replace_rows(
    table: Table,
    removed: DataFrame,
    added: DataFrame,
    key: Sequence[str],
    properties: Properties | None = None,
    *,
    arranged: bool = False,
    among: DataFrame | None = None,
) -> None:
    """Delete stored rows whose key is in ``removed`` (one row per key) and insert ``added``.

    When many stored rows are affected, they are filtered without a full shuffle. To skip the table
    lookup, pass the result of ``find_stored_matches(..., placed=True)`` as ``among``.
    """
    if not table.partitions:
        table.append(added, properties, arranged=arranged)
        return
    incoming, matches = _IncomingRows(table, removed, key), []
    if shared := incoming.shared_partitions:
        stored = (
            _read_with_location(table, shared) if among is None else among
        ).select(*key, *_LOCATION_COLUMNS)
        matches = _find_matched_partitions(incoming.keys_in(shared).marked_in(stored))
    keys = incoming.keys_in(match.partition for match in matches)
    kept = keys.removed_from(_read_matched_files(table, matches), table.partitioning)
    _rewrite_files(table, matches, kept, added, properties, arranged)


def replace_where(
    table: Table,
    predicate: Column,
    added: DataFrame,
    properties: Properties | None = None,
) -> None:
    """Delete the stored rows that satisfy ``predicate`` and insert ``added``, without a join."""
    if not table.partitions:
        table.append(added, properties)
        return
    is_match = when(predicate, True)
    matches = _find_matched_partitions(
        table.read().select(is_match.alias("_hit"), *_place(table))
    )
    _rewrite_files(
        table,
        matches,
        _read_matched_files(table, matches).where(is_match.isNull()),
        added,
        properties,
    )


def _rewrite_files(
    table: Table,
    matches: list[Row],
    kept: DataFrame,
    added: DataFrame,
    properties: Properties | None,
    arranged: bool = False,
) -> None:
    """Replace the matched files with their ``kept`` rows plus the ``added`` rows."""
    if not arranged and sum(match.rows for match in matches) > MAX_RESHUFFLED_ROWS:
        added = table.partitioning.arrange(added)
        arranged = True
    unchanged_files = {match.partition: match.spared for match in matches}
    table.replace(
        unchanged_files,
        kept.unionByName(added),
        properties,
        arranged=arranged,
        spared=unchanged_files,
    )


def _read_matched_files(table: Table, matches: list[Row]) -> DataFrame:
    files = [file for match in matches for file in match.files]
    return table.read_files(files, sum(match.rows for match in matches))


def _place(table: Table) -> tuple[Column, Column, Column]:
    """Build ``_partition``, ``_file`` and ``_tally`` (a sampled row's weight, otherwise null)."""
    weight = when(col("_metadata.row_index") % ROWS_PER_TALLY == 0, ROWS_PER_TALLY)
    label = table.partitioning.label()
    return (
        label.alias("_partition"),
        relative_file_path().alias("_file"),
        weight.alias("_tally"),
    )


def _read_with_location(table: Table, partitions: Sequence[str]) -> DataFrame:
    # Only file scans expose file metadata, so even an empty result must be read from a partition.
    rows = table.read(partitions or table.partitions[:1]).select("*", *_place(table))
    return rows if partitions else rows.limit(0)


def _filter_matches_and_counts(flagged_rows: DataFrame) -> DataFrame:
    return flagged_rows.where(isnotnull("_hit") | isnotnull("_tally"))


def _find_matched_partitions(flagged_rows: DataFrame) -> list[Row]:
    """Summarize each ``partition`` containing a ``_hit``, given stored rows with location columns.

    ``files`` lists the files with a match, and ``spared`` lists the rest. ``rows`` is the total row
    count of the matched files, each rounded up to a multiple of ``ROWS_PER_TALLY``.
    """
    is_match, file = col("_hit"), col("_file")
    return (
        _filter_matches_and_counts(flagged_rows)
        .groupBy("_partition", "_file")
        .agg(bool_or(is_match.isNotNull()).alias("_hit"), F.sum("_tally").alias("rows"))
        .groupBy(col("_partition").alias("partition"))
        .agg(
            collect_list(when(is_match, file)).alias("files"),
            F.sum(when(is_match, col("rows"))).alias("rows"),
            sort_array(collect_list(when(~is_match, file))).alias("spared"),
        )
        .where(isnotnull("rows"))
        .collect()
    )


def filter_new_rows(table: Table, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in the table."""
    if not table.partitions:
        return rows
    return join_null_safe(
        rows, find_stored_matches(table, rows, key).select(*key), key, "left_anti"
    )


def filter_newer_rows(
    table: Table,
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    *,
    among: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that have a new key or are newer by ``order`` than every stored match.

    To skip the table lookup, pass the stored matches with their ``_stored_rank`` as ``among``.
    """
    if not table.partitions:
        return rows
    if among is None:
        among = find_stored_matches(table, rows, key).select(*key, _stored_rank(order))
    is_stale = col("_stored_rank") >= struct(*order)
    return join_null_safe(rows, among, key, "left_anti", is_stale)


def _stored_rank(order: Sequence[Column | str]) -> Column:
    return struct(*order).alias("_stored_rank")


def increment_totals(
    table: Table,
    increments: DataFrame,
    key: Sequence[str],
    properties: Properties | None = None,
) -> None:
    """Add each non-key column of ``increments`` to the stored totals for the same key."""
    if not table.partitions:
        table.append(increments, properties)
        return
    sums = [F.sum(name).alias(name) for name in increments.columns if name not in key]
    with held(increments) as added:
        affected_partitions = table.partitions_of(added)
        totals = (
            table.read(affected_partitions).unionByName(added).groupBy(*key).agg(*sums)
        )
        table.replace(affected_partitions, totals, properties)


def find_stored_matches(
    table: Table, rows: DataFrame, key: Sequence[str], *, placed: bool = False
) -> DataFrame:
    """Return the stored rows whose key appears in ``rows``, which must be unique by key.

    ``placed`` adds the location columns and includes the rows sampled to size each scanned file.
    """
    if not table.partitions:
        return rows.limit(0)
    incoming = _IncomingRows(table, rows, key)
    shared = incoming.shared_partitions
    keys = incoming.keys_in(shared)
    if placed:
        return _filter_matches_and_counts(
            keys.marked_in(_read_with_location(table, shared))
        ).drop("_hit")
    return keys.found_in(table.read(shared))
