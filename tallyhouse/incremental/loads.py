"""Load batches and the log that tracks which ones a store has applied."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import dates
from tallyhouse.operators.frames import union_by_name
from tallyhouse.sources.folders import Folder


@dataclass(frozen=True)
class Load:
    """New raw rows keyed by feed name. ``load_id`` is the idempotency key: the same ID must carry the same rows."""

    load_id: str
    tables: Mapping[str, DataFrame]

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", self.load_id):
            raise ValueError(
                f"load id {self.load_id!r} must name a folder: use only letters, digits, - and _"
            )


class IncrementalStore(ABC):
    """Base class for incrementally updated tables under one location. Supports only one writer at a time."""

    feeds: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._log = Folder(spark, f"{self.location}/loads")

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored result of all loads applied so far."""

    @abstractmethod
    def _merge(self, load: Load) -> None:
        """Merge a load into the tables. Every step must be idempotent so it can be retried after a crash."""

    def apply(self, load: Load) -> bool:
        """Merge a load and return True, or return False if it was already applied.

        An interrupted load must be retried before any other load can be applied.
        """
        pending_marker = f"{load.load_id}.pending"
        applied_marker = f"{load.load_id}.applied"
        if self._log.holds(applied_marker):
            return False
        if not self._log.holds(pending_marker):
            if interrupted_ids := self._logged("pending"):
                raise RuntimeError(
                    f"load {interrupted_ids.pop()} was interrupted; deliver it again first"
                )
            self._log.add_text(pending_marker, datetime.now(timezone.utc).isoformat())
        self._merge(load)
        self._log.rename(pending_marker, applied_marker)
        return True

    def applied_loads(self) -> set[str]:
        """Return the IDs of all fully merged loads."""
        return self._logged("applied")

    def backfill(
        self, read_raw: Callable[[str], DataFrame], cutoffs: Sequence[date] = ()
    ) -> list[Load]:
        """Apply the loads that ``new_loads`` finds in the raw tables, and return them."""
        loads = list(self.new_loads(read_raw, cutoffs).values())
        for load in loads:
            self.apply(load)
        return loads

    def new_loads(
        self, read_raw: Callable[[str], DataFrame], cutoffs: Sequence[date] = ()
    ) -> dict[int, Load]:
        """Return rows not yet backfilled as loads, keyed by exclusive ``loaded_at`` end bound in epoch microseconds.

        Loads are split at the ``cutoffs``. The last one ends at the newest row, which is the high-water mark for the
        next call. Rows added before that mark cannot be distinguished from applied rows and raise ``ValueError``.
        """
        tables = {feed: read_raw(feed) for feed in self.feeds}
        loaded_at = F.unix_micros("loaded_at")
        start, applied_count = max(
            self._backfills("applied"), default=(microsecond_of(date.min), 0)
        )
        interrupted = dict(self._backfills("pending"))
        bounds = [
            bound
            for bound in sorted(map(microsecond_of, cutoffs))
            if bound > max([start, *interrupted])
        ]
        load_times = union_by_name(
            table.select("loaded_at") for table in tables.values()
        )
        count_exprs = [F.count_if(loaded_at < bound) for bound in (start, *bounds)]
        max_end, prior_count, *counts = load_times.select(
            F.max(loaded_at) + 1, *count_exprs, F.count(loaded_at)
        ).first()
        if prior_count > applied_count:
            raise ValueError(
                f"{prior_count - applied_count} rows were added to loads that {self.location} has applied"
            )

        end_bounds = (
            [min(bound, max_end) for bound in (*bounds, max_end)] if counts[-1] else []
        )
        loads = {}
        for end, row_count in [*interrupted.items(), *zip(end_bounds, counts)]:
            if end > start:
                in_range = F.col("loaded_at").between(
                    *(F.timestamp_micros(F.lit(ts)) for ts in (start, end - 1))
                )
                batch_tables = {
                    feed: table.filter(in_range) for feed, table in tables.items()
                }
                loads[end], start = (
                    Load(f"before_{end}_rows_{row_count}", batch_tables),
                    end,
                )
        return loads

    def _backfills(self, state: str) -> list[tuple[int, int]]:
        """Return the end bound and cumulative row count of each backfill load in the given state."""
        matches = (
            re.fullmatch(r"before_(-?\d+)_rows_(\d+)", load_id)
            for load_id in self._logged(state)
        )
        return [(int(match[1]), int(match[2])) for match in matches if match]

    def _logged(self, state: str) -> set[str]:
        return {
            name.removesuffix(f".{state}") for name in self._log.names(f"*.{state}")
        }


def microsecond_of(day: date) -> int:
    """Return midnight UTC at the start of a date, in epoch microseconds."""
    return (day - date(1970, 1, 1)) // timedelta(microseconds=1)


def split_into_batches(
    tables: Mapping[str, DataFrame], cutoffs: Sequence[date]
) -> list[Load]:
    """Split landed tables into loads by ``loaded_at``, starting a new load at each cutoff (midnight UTC)."""
    bounds = [None, *sorted(cutoffs), None]
    loads = []
    for start, end in zip(bounds, bounds[1:]):
        in_range = F.lit(True)
        if start:
            in_range &= F.col("loaded_at") >= dates.utc_midnight(start)
        if end:
            in_range &= F.col("loaded_at") < dates.utc_midnight(end)
        batch_tables = {name: table.filter(in_range) for name, table in tables.items()}
        loads.append(Load(f"{start or 'start'}_to_{end or 'end'}", batch_tables))
    return loads
