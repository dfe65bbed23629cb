"""A versioned Parquet table with atomic commits.

Spark cannot overwrite a folder that it is reading, and its catalog cannot swap two tables atomically.
Data is therefore always staged in a new folder alongside the live data. It becomes visible once a
numbered commit file under ``_commits`` references that folder; readers use the latest commit. A job that
fails before committing leaves the table unchanged. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from itertools import chain, count
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from daicho.schemas import TableSpec
from daicho.session import create_local_df, clone_session
from daicho.storage.folders import Folder, ManagedFolder
from daicho.storage.scratch import observe

log = logging.getLogger(__name__)

DATA_PREFIX = "data"
MOST_FOLDERS = 32
SEARCHED_VALUES_PER_FILE = 100_000

# Setting the file open cost to the maximum partition size makes Spark read each file into its own partition.
_PARTITION_PER_FILE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "1g",
    "spark.sql.files.openCostInBytes": "1g",
}


@dataclass(frozen=True)
class Version:
    """An immutable table snapshot, with writer-supplied metadata in ``facts``.

    ``folders`` maps each data folder to its row count. ``number`` is the zero-based version number,
    assigned on commit. ``follows`` is the number of the version that was live when this one was staged.
    ``name`` is assigned when the version becomes a backup.
    """

    folders: dict[str, int] = field(default_factory=dict)
    highest_id: int | None = None
    facts: dict[str, Any] = field(default_factory=dict)
    follows: int | None = None
    number: int | None = None
    name: str | None = None

    @property
    def rows(self) -> int:
        return sum(self.folders.values())

    def noting(self, **metadata: Any) -> Version:
        """Return a copy with ``metadata`` merged into ``facts``. It is stored as JSON, with dates and times as text."""
        return replace(self, facts=self.facts | metadata)


@dataclass(frozen=True)
class _Commit:
    sequence: int
    schema: dict[str, Any]
    live: Version = field(default_factory=Version)
    backups: list[Version] = field(default_factory=list)
    next_number: int = 0
    last_id: int | None = None

    @classmethod
    def parse(cls, text: str) -> _Commit:
        payload = json.loads(text)
        backups = [Version(**backup) for backup in payload["backups"]]
        return cls(
            **{**payload, "live": Version(**payload["live"]), "backups": backups}
        )

    @property
    def folders(self) -> set[str]:
        return {
            folder
            for version in (self.live, *self.backups)
            for folder in version.folders
        }


class Table:
    """A versioned table stored at ``<root>/<spec.name>`` that retains up to ``keep_backups`` previous versions."""

    def __init__(
        self, spark: SparkSession, root: str, spec: TableSpec, keep_backups: int = 0
    ):
        self.spark = spark
        self.spec = spec
        self.keep_backups = keep_backups
        self.path = f"{root}/{spec.name}"
        self._commits = Folder(spark, f"{self.path}/_commits")
        self._newest: _Commit | None = None
        self._written: dict[str, ManagedFolder] = {}

    def exists(self) -> bool:
        return self._newest is not None or self._commits.has(_commit_name(0))

    def create(self) -> Table:
        """Create an empty table if none exists. Add any missing columns, which are null for existing rows."""
        if not self.exists():
            self._publish(_Commit(0, self.spec.schema.jsonValue()))
        current = self._current()
        if set(self.spec.columns) > set(StructType.fromJson(current.schema).names):
            self._publish(
                replace(
                    current,
                    sequence=current.sequence + 1,
                    schema=self.spec.schema.jsonValue(),
                )
            )
        return self

    @property
    def live(self) -> Version:
        return self._current().live

    @property
    def backups(self) -> list[Version]:
        """Earlier versions that can still be read, newest first."""
        return self._current().backups

    @property
    def next_number(self) -> int:
        """The next version number to be assigned."""
        return self._current().next_number

    @property
    def last_id(self) -> int:
        """The identity column's high-water mark, including deleted rows, or 0 if no ID has been stored."""
        return self._current().last_id or 0

    def backup(self, name: str | None = None) -> Version:
        """Return the backup called ``name``, or the latest backup by default."""
        for version in self.backups:
            if name in (None, version.name):
                return version
        raise LookupError(
            f"{self.spec.name} has no backup" + (f" called {name}" if name else "")
        )

    def locations(self, version: Version) -> list[str]:
        return [f"{self.path}/{folder}" for folder in version.folders]

    def read(self, version: Version | None = None) -> DataFrame:
        """Read ``version``, or the live version by default. Later commits do not affect the result."""
        return self._read(self.spark, self.locations(version or self.live))

    def files(
        self, version: Version, num_partitions: int
    ) -> tuple[list[str], list[str]]:
        """Split the data files of ``version`` into those from its first ``num_partitions`` partitions and the rest."""
        prefixes = {f"part-{i:05d}" for i in range(num_partitions)}
        matched_files = []
        other_files = []
        for location in self.locations(version):
            for name in Folder(self.spark, location).names():
                if not name.startswith(("_", ".")):
                    (
                        matched_files
                        if "-".join(name.split("-")[:2]) in prefixes
                        else other_files
                    ).append(f"{location}/{name}")
        return matched_files, other_files

    def read_files(self, paths: Sequence[str]) -> DataFrame:
        """Read the given data files with one partition per file, so that a copy preserves the file layout."""
        return self._read(self._file_by_file, paths)

    def build(
        self,
        rows: DataFrame,
        metrics: Mapping[str, Column] | None = None,
        keep: str = "true",
    ) -> Version:
        """Stage the ``rows`` matching the SQL predicate ``keep`` as an uncommitted version.

        ``metrics`` are aggregates over the unfiltered ``rows``, collected during the write and stored in
        the version's ``facts``. A null in a required column fails the entire write.
        """
        spec = self.spec
        base_version_number = self.live.number
        any_null = " OR ".join(
            ["false", *(f"{f.name} IS NULL" for f in spec.fields if not f.nullable)]
        )
        internal_metrics = {
            "_rows": expr(f"count_if({keep})"),
            "_incomplete": expr(f"count_if(({keep}) AND ({any_null}))"),
            "_highest_id": expr(
                f"max(IF({keep}, bigint({spec.identity or 'NULL'}), NULL))"
            ),
        }
        observed_df, observation = observe(
            rows, {**internal_metrics, **(metrics or {})}
        )
        cast_exprs = [
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in spec.fields
        ]
        folder = ManagedFolder(self.spark, self.path, DATA_PREFIX)
        try:
            writer = (
                observed_df.filter(keep)
                .selectExpr(*cast_exprs)
                .write.options(**_bloom_filter_options(spec))
            )
            writer.parquet(folder.path, compression=spec.compression)
            stats = observation.get
            if invalid_count := stats.pop("_incomplete"):
                raise ValueError(
                    f"{invalid_count} rows for {spec.name} have a null in a required column"
                )
        except Exception:
            folder.remove()
            raise
        self._written[folder.name] = folder
        return Version(
            {folder.name: stats.pop("_rows")},
            stats.pop("_highest_id"),
            stats,
            base_version_number,
        )

    def switch(self, version: Version, backup_name: str | None = None) -> Version:
        """Commit ``version`` as the live version. The previous live version becomes the latest backup."""
        current = self._current()
        if version.number is None:
            if version.follows != current.live.number:
                raise RuntimeError(
                    f"another job changed {self.spec.name} while this version was being built"
                )
            version = replace(version, number=current.next_number)
        backups = [
            backup for backup in current.backups if backup.number != version.number
        ]
        if current.live.folders:
            name = _unique_backup_name(
                backup_name or f"{self.spec.name}_v{current.live.number}", backups
            )
            backups.insert(0, replace(current.live, name=name))
        return self._advance(
            current, replace(version, name=None), backups[: self.keep_backups]
        )

    def restore(self, name: str | None = None) -> Version:
        """Roll back to a backup, the latest by default. The replaced version becomes a backup."""
        return self.switch(self.backup(name), f"{self.spec.name}_withdrawn")

    def extend(self, staged_version: Version) -> Version:
        """Append a staged version to the live data. Its ``facts`` replace the existing ones, which are now stale."""
        current = self._current()
        live_version = current.live
        new_version = Version(
            folders=live_version.folders | staged_version.folders,
            highest_id=_max_id(live_version.highest_id, staged_version.highest_id),
            facts=staged_version.facts,
            number=current.next_number,
        )
        if len(new_version.folders) > MOST_FOLDERS:
            new_version = self._gather_smallest(new_version, spare=staged_version)
        return self._advance(current, new_version, current.backups)

    def append(self, rows: DataFrame) -> Version:
        """Stage and append ``rows``. Return a version containing only the appended data."""
        staged_version = self.build(rows)
        self.extend(staged_version)
        return staged_version

    def append_once(self, rows: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently, skipping replays after a restart. Batch IDs must be increasing."""
        if batch_id > self.live.facts.get("batch_id", -1):
            self.extend(self.build(rows).noting(batch_id=batch_id))

    def truncate(self) -> None:
        """Remove all rows, preserving the schema, backups and ``last_id``."""
        current = self._current()
        if current.live.folders:
            self._advance(current, Version(number=current.next_number), current.backups)

    def discard_unpublished(self) -> None:
        """Delete data that this instance staged but never committed."""
        self._release(set(self._written) - self._current().folders)

    def leftovers(self) -> list[str]:
        """List orphaned data folders. Earlier runs wrote them, so cleanup is left to the table owner."""
        referenced = self._current().folders
        folder = Folder(self.spark, self.path)
        return [
            folder.path_of(n)
            for n in folder.names()
            if n.startswith(DATA_PREFIX) and n not in referenced
        ]

    def unused_bytes(self) -> int:
        """Return the total size in bytes of the orphaned folders listed by ``leftovers``."""
        return sum(Folder(self.spark, path).size() for path in self.leftovers())

    @cached_property
    def _file_by_file(self) -> SparkSession:
        return clone_session(self.spark, _PARTITION_PER_FILE_SETTINGS)

    def _read(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self._current().schema)
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_df(spark, [], schema)
        )

    def _gather_smallest(self, version: Version, spare: Version) -> Version:
        """Compact the smaller half of the folders into one, excluding those in ``spare``.

        This bounds the folder count under repeated appends while keeping write amplification low.
        """
        candidates = sorted(
            version.folders.keys() - spare.folders.keys(), key=version.folders.get
        )
        to_compact = {
            name: version.folders[name] for name in candidates[: MOST_FOLDERS // 2]
        }
        unchanged = {
            name: row_count
            for name, row_count in version.folders.items()
            if name not in to_compact
        }
        return replace(
            version,
            folders=unchanged | self.build(self.read(Version(to_compact))).folders,
        )

    def _advance(
        self, current: _Commit, new_version: Version, backups: list[Version]
    ) -> Version:
        commit = replace(
            current,
            sequence=current.sequence + 1,
            live=new_version,
            backups=backups,
            next_number=max(current.next_number, new_version.number + 1),
            last_id=_max_id(current.last_id, new_version.highest_id),
        )
        self._publish(commit)
        self._release(current.folders - commit.folders)
        return new_version

    def _publish(self, commit: _Commit) -> None:
        commit_json = json.dumps(asdict(commit), default=str)
        self._commits.publish_text(_commit_name(commit.sequence), commit_json)
        self._newest = _Commit.parse(commit_json)

    def _release(self, folders: set[str]) -> None:
        for name in folders:
            if name in self._written:
                self._written.pop(name).remove()
            else:
                log.info(
                    "%s/%s was written by an earlier run and is no longer used",
                    self.path,
                    name,
                )

    def _current(self) -> _Commit:
        """Return the latest commit. Sequence numbers are contiguous, so exponential search avoids a file listing."""
        cached_sequence = sequence = self._newest.sequence if self._newest else -1
        step = 1
        while step:
            if self._commits.has(_commit_name(sequence + step)):
                sequence, step = sequence + step, step * 2
            else:
                step //= 2
        if sequence < 0:
            raise FileNotFoundError(f"there is no table at {self.path}")
        if sequence > cached_sequence:
            self._newest = _Commit.parse(
                self._commits.read_text(_commit_name(sequence))
            )
        return self._newest


def replace_table(root: str, spec: TableSpec | str, rows: DataFrame) -> Table:
    """Create or overwrite a table with ``rows``. If ``spec`` is a table name, take the schema from ``rows``."""
    if isinstance(spec, str):
        spec = TableSpec(spec, tuple(rows.schema.toNullable()))
    table = Table(rows.sparkSession, root, spec).create()
    table.switch(table.build(rows))
    return table


def _bloom_filter_options(spec: TableSpec) -> dict[str, str]:
    """Return Parquet Bloom filter options, enabling data skipping where a column has no dictionary to filter on."""
    return {
        f"parquet.bloom.filter.expected.ndv#{name}": str(SEARCHED_VALUES_PER_FILE)
        for name in spec.searched
    }


def _commit_name(sequence: int) -> str:
    return f"{sequence:010d}.json"


def _max_id(*ids: int | None) -> int | None:
    return max((value for value in ids if value is not None), default=None)


def _unique_backup_name(name: str, backups: list[Version]) -> str:
    existing_names = {backup.name for backup in backups}
    candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
    return next(
        candidate for candidate in candidates if candidate not in existing_names
    )
