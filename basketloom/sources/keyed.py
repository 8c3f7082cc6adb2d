"""A keyed table on plain Parquet that supports upserts and deletes."""

import uuid
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    expr,
    lit,
    max_by,
    shiftright,
    struct,
)
from pyspark.sql.types import StructType

from basketloom.operators.common.tuning import fits_broadcast, split_by_key_filter
from basketloom.sources import files
from basketloom.sources.scratch import write_table

# Lookup keys are grouped into up to roughly _NUM_KEY_BINS bins, which are merged into at most _MAX_KEY_RANGES ranges.
_NUM_KEY_BINS = 4_096
_MAX_KEY_RANGES = 32


def _build_range_filter(column: str, values: DataFrame) -> Column:
    """Build a predicate of a few tight ranges covering all the values, for data skipping with Parquet statistics."""
    value = col(values.columns[0])
    shifts = range(0, 64, 6)
    bin_counts = values.agg(
        *(approx_count_distinct(shiftright(value, shift), 0.2) for shift in shifts)
    ).first()
    shift = next(
        shift for shift, count in zip(shifts, bin_counts) if count <= _NUM_KEY_BINS
    )
    bins = values.groupBy(shiftright(value, shift)).agg(F.min(value), F.max(value))
    bounds = sorted(row[1:] for row in bins.collect())
    if not bounds:
        return lit(False)
    gaps = [float(curr[0] - prev[1]) for prev, curr in zip(bounds, bounds[1:])]
    splits = [0, *sorted(np.argsort(gaps)[1 - _MAX_KEY_RANGES :] + 1), len(bounds)]
    ranges = (
        f"{column} BETWEEN {bounds[start][0]}L AND {bounds[end - 1][1]}L"
        for start, end in zip(splits, splits[1:])
    )
    return expr(" OR ".join(ranges))


class KeyedTable:
    """A versioned merge-on-read table, stored as *runs* that each cover a version range. Supports one writer at a time.

    A commit writes only the changed rows to a new folder, then creates an empty marker file in ``_finished``.
    Until then readers see the previous version, so an interrupted commit is safe to retry.

    Every ``merge_every`` runs of the same span are compacted into one. As a result, readers open few runs, each change
    is rewritten a logarithmic number of times, and the initial load is never rewritten. Runs are sorted by the optional
    64-bit key column ``cluster_by``, which lets readers skip irrelevant files and pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str,
        cluster_by: str | None = None,
        merge_every: int = 16,
    ):
        self._spark = spark
        self._path = path
        self._cluster_by = cluster_by
        self._merge_every = merge_every
        self._keys = list(keys)
        self._columns = StructType.fromDDL(schema).names
        self._stored = StructType.fromDDL(f"{schema}, _version int, _deleted boolean")

    def _runs(self) -> dict[tuple[int, int], str]:
        """Return the folder of each committed run, keyed by its first and last version."""
        names = files.list_names(self._spark, f"{self._path}/_finished")
        return {
            tuple(map(int, name.split("-")[1:3])): f"{self._path}/{name}"
            for name in names
        }

    def _load(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self._spark.createDataFrame([], self._stored).limit(0)
        return self._spark.read.schema(self._stored).parquet(*folders)

    def _store(self, first: int, last: int, df: DataFrame) -> None:
        run_name = f"run-{first:09d}-{last:09d}-{uuid.uuid4().hex}"
        df = df.withColumn("_version", lit(last)).to(self._stored)
        if self._cluster_by:
            df = df.orderBy(self._cluster_by, *self._keys)
        write_table(df, f"{self._path}/{run_name}")
        files.create_file(self._spark, f"{self._path}/_finished/{run_name}")

    def _latest(
        self,
        first: int,
        last: int,
        near: DataFrame | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Return the latest change per key in a version range, including tombstones. The oldest run is not aggregated."""
        runs, folders = self._runs(), []
        while last >= first:
            start = min(start for start, end in runs if end == last and start >= first)
            folders.append(runs[start, last])
            last = start - 1
        base, deltas = self._load(folders[-1:]), self._load(folders[:-1])
        if near is not None and folders and not fits_broadcast(base.union(deltas)):
            range_filter = _build_range_filter(self._cluster_by, near)
            base, deltas = base.where(range_filter), deltas.where(range_filter)
        if keys is not None:
            base, deltas = (split_by_key_filter(df, keys)[0] for df in (base, deltas))
        unchanged = base.join(deltas.select(*self._keys), self._keys, "left_anti")
        if len(folders) > 2:
            latest = max_by(struct(*deltas.columns), "_version").alias("latest")
            deltas = deltas.groupBy(*self._keys).agg(latest).select("latest.*")
        return unchanged.unionByName(deltas)

    @property
    def version(self) -> int:
        """The number of completed commits."""
        return max((last for _, last in self._runs()), default=0)

    def changes(self, version: int) -> DataFrame:
        """Return the rows upserted or deleted by one commit."""
        return self._load([self._runs()[version, version]]).select(*self._columns)

    def read(
        self,
        version: int | None = None,
        near: DataFrame | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Read the table as of a version, by default the latest.

        ``near`` is a materialized column of ``cluster_by`` values. The result has all matching rows and possibly others.
        ``keys`` is a materialized table of full keys that prefilters unclustered rows the same way, before any shuffle.
        """
        df = self._latest(1, self.version if version is None else version, near, keys)
        return df.where("NOT _deleted").select(*self._columns)

    def commit(self, changes: DataFrame, deleted: str | None = None) -> int:
        """Upsert one row per changed key and return the new version. ``deleted`` is a SQL predicate marking deletes."""
        version, span = self.version + 1, 1
        self._store(
            version, version, changes.withColumn("_deleted", expr(deleted or "false"))
        )
        while version > 1 and (version - 1) % (span * self._merge_every) == 0:
            span *= self._merge_every
        if span > 1:
            self._store(
                version - span + 1, version, self._latest(version - span + 1, version)
            )
        return version
