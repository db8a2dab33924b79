"""Incrementally load hourly counts from deliveries, with support for retries and corrections.

The store tracks each named delivery's contribution alongside the totals. Storing a delivery replaces its
previous contribution, if any. Reruns are therefore idempotent, corrections need neither the original file
nor any other trips, and only the affected periods are rewritten.
"""

import hashlib
import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepulse.functions.clock import TimestampLike
from zonepulse.operators.summaries import (
    estimate_delivery_growth,
    build_delivery_sketches,
)
from zonepulse.operators.trips import hourly_zone_counts, merge_counts, valid_pickups
from zonepulse.schemas import COUNTS_SCHEMA, ZONE_HOUR_KEYS
from zonepulse.sources.scratch import materialize
from zonepulse.sources.store import Snapshot, StoredTable, TableStore, Transaction
from zonepulse.sources.tables import EmptyResultError

log = logging.getLogger(__name__)

TOTALS = StoredTable("counts", f"{COUNTS_SCHEMA}, n_batches bigint", "hour")
CONTRIBUTIONS = StoredTable(
    "contributions",
    f"delivery string, {COUNTS_SCHEMA}",
    "hour",
    group="sha2(delivery, 256)",
)
SKETCHES = StoredTable(
    "sketches", "file_month date, n_trips bigint, sketch binary", group="file_month"
)


class _ContributionPartition(NamedTuple):
    """Partition key of `CONTRIBUTIONS`: the digest of the delivery name and the period."""

    digest: str
    period: str


def _parse_contribution_partitions(
    partitions: Sequence[str],
) -> dict[str, _ContributionPartition]:
    return {
        partition: _ContributionPartition(*partition.split("_"))
        for partition in partitions
    }


def _digest(name: str) -> str:
    return hashlib.sha256(name.encode()).hexdigest()


def is_stored(snapshot: Snapshot, name: str) -> bool:
    return any(
        partition.digest == _digest(name)
        for partition in _parse_contribution_partitions(
            snapshot.partitions(CONTRIBUTIONS)
        ).values()
    )


def _replace_contributions(
    txn: Transaction, contributions: DataFrame, withdrawn: Sequence[str] = ()
) -> bool:
    """Upsert `contributions` by delivery, retract prior rows of `withdrawn` deliveries, and update the totals.

    Returns whether any contribution rows were written.
    """
    base_snapshot = txn.store.snapshot(txn.version)
    new_partitions = _parse_contribution_partitions(
        txn.overwrite(CONTRIBUTIONS, contributions)
    )
    replaced_digests = {
        *(partition.digest for partition in new_partitions.values()),
        *map(_digest, withdrawn),
    }
    old_partitions = {
        name: partition
        for name, partition in _parse_contribution_partitions(
            base_snapshot.partitions(CONTRIBUTIONS)
        ).items()
        if partition.digest in replaced_digests
    }
    txn.drop(CONTRIBUTIONS, old_partitions.keys() - new_partitions.keys())

    def to_deltas(df: DataFrame, sign: int) -> DataFrame:
        return df.selectExpr(
            *ZONE_HOUR_KEYS,
            f"{sign} * trip_count AS trip_count",
            f"{sign} AS n_batches",
        )

    affected_periods = {
        partition.period for partition in (old_partitions | new_partitions).values()
    }
    totals = merge_counts(
        txn.read(TOTALS, affected_periods),
        to_deltas(txn.read(CONTRIBUTIONS, new_partitions), +1),
        to_deltas(base_snapshot.read(CONTRIBUTIONS, old_partitions), -1),
    )
    txn.overwrite(TOTALS, totals.filter("trip_count > 0"), affected_periods)
    return bool(new_partitions)


def store_deliveries(store: TableStore, valid_trips: DataFrame) -> None:
    """Upsert any number of deliveries in one transaction, keyed by the `delivery` column of `valid_trips`."""
    with store.update() as txn:
        _replace_contributions(txn, hourly_zone_counts(valid_trips, by=["delivery"]))


def append_delivery(store: TableStore, name: str, counts: DataFrame) -> None:
    """Add a delivery's hourly counts. An empty delivery raises `EmptyResultError` and leaves the store unchanged.

    Appends are idempotent per delivery name; the same trips under a new name are counted again.
    """
    with store.update() as txn:
        if not _replace_contributions(txn, counts.withColumn("delivery", F.lit(name))):
            raise EmptyResultError(f"Delivery {name} has no valid trips")


def replace_delivery(store: TableStore, name: str, counts: DataFrame) -> None:
    """Replace a stored delivery with its corrected counts, deleting zone-hours that are left without trips.

    Non-empty counts for an unknown delivery raise `ValueError`, since a misspelled name would double-count them.
    """
    with store.update() as txn:
        delivery_exists = is_stored(txn, name)
        if (
            _replace_contributions(
                txn, counts.withColumn("delivery", F.lit(name)), withdrawn=[name]
            )
            and not delivery_exists
        ):
            raise ValueError(f"There is no delivery {name} to correct")


def append_file_months(
    store: TableStore,
    pickups: DataFrame,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
) -> list[str]:
    """Append each `file_month` that is not yet stored, oldest first, with one transaction per month.

    Months with no valid trips from `start` to `end` are rejected with a warning. Returns the rejected months.
    """
    counts = materialize(
        hourly_zone_counts(valid_pickups(pickups, start, end), by=["file_month"]),
        "monthly_counts",
    )
    snapshot = store.snapshot()
    rejected_months = []
    for month in sorted(
        str(month) for (month,) in pickups.select("file_month").distinct().collect()
    ):
        if is_stored(snapshot, month):
            log.info("Delivery %s is stored already", month)
            continue
        try:
            append_delivery(
                store,
                month,
                counts.filter(F.col("file_month") == month).drop("file_month"),
            )
        except EmptyResultError as error:
            log.warning("%s", error)
            rejected_months.append(month)
    return rejected_months


def summarize_file_months(store: TableStore, valid_trips: DataFrame) -> DataFrame:
    """Store a sketch per `file_month` and estimate growth over all stored months. Input months must be complete."""
    with store.update() as txn:
        txn.overwrite(SKETCHES, build_delivery_sketches(valid_trips))
    return estimate_delivery_growth(store.read(SKETCHES))
