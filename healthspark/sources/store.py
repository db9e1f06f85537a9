"""Versioned Parquet tables with atomic commits.

Plain Parquet has no MERGE, and a failed overwrite loses data. Each write therefore goes to a new
numbered folder, ``<table>/<number>-<kind>[-<label>]``, and becomes visible only once its commit
file exists. That file records the table's schema, key and batches. As a result, a load writes only
its own batch, an interrupted load leaves the table unchanged, and nothing is ever deleted. Each
table supports only one writer at a time.

Each write first records its folder and the previous commit in ``<table>/_head.json``. The current
commit is always one of those two, so reads and writes do not need to list the table's history.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from healthspark.errors import MissingTable, SchemaMismatch
from healthspark.operators.merge import upsert
from healthspark.operators.rows import last_per_key, union_all
from healthspark.schemas import require_columns
from healthspark.sources.filesystem import Folder

_COMMIT_FILE = "_commit.json"
_HEAD_FILE = "_head.json"
_BATCH_NAME_PATTERN = re.compile(
    r"(?P<number>\d{8})-(?P<kind>[a-z]+)(?:-(?P<label>.+))?"
)

AuditHook = Callable[[str, DataFrame], None]


class _TableVersion(NamedTuple):
    table: str
    schema: StructType
    key: Sequence[str]
    batches: Sequence[str] = ()
    highest_id: int | None = None


class TableStore:
    """A collection of versioned Parquet tables under one root folder.

    ``audit`` is called with the table name and the newly written rows before they are committed,
    and can abort the write by raising. When a table exceeds ``max_batches``, its small recent
    batches are compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        audit: AuditHook | None = None,
        max_batches: int = 16,
    ):
        self.spark = spark
        self._folder = Folder(spark, location)
        self.location = self._folder.location
        self._audit = audit
        self._max_batches = max_batches

    def names(self) -> list[str]:
        return [name for name in self._folder.children() if self.exists(name)]

    def exists(self, name: str) -> bool:
        commit = self._last_commit(name)
        return commit is not None and _parse_batch_name_part(commit, "kind") != "drop"

    def has_batch(self, name: str, label: str) -> bool:
        """Return whether a batch with this label has already been committed to the table."""
        marker = self._labelled_write(name, label)
        return marker is not None and self._is_committed(name, marker["batch"])

    def highest_id(self, name: str) -> int | None:
        """Return the high-water mark of the ``id`` column, or None if none has been recorded."""
        return self._version(name).highest_id

    def read(self, name: str, before: str | None = None) -> DataFrame:
        """Read the current snapshot, or the one preceding the batch labelled ``before``."""
        return self._rows(self._version(name, before))

    def read_unmerged(self, name: str) -> DataFrame:
        """Read all batches in a single scan, including superseded rows. Useful for key lookups."""
        version = self._version(name)
        return self._scan(version, *version.batches)

    def replace(self, name: str, df: DataFrame, key: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table with ``df`` and return it. Later upserts require a ``key``."""
        return self._rows(
            self._commit(_TableVersion(name, df.schema, key), "replace", df)
        )

    def create(self, name: str, schema: StructType, key: Sequence[str] = ()) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists(name):
            self._commit(_TableVersion(name, schema, key), "create")

    def append(self, name: str, df: DataFrame, label: str | None = None) -> None:
        """Append rows, whose keys must be new. Skip the batch if ``label`` is already committed."""
        self._add(name, "append", df, label)

    def upsert(self, name: str, df: DataFrame, label: str | None = None) -> None:
        """Upsert rows, one per key. Skip the batch if ``label`` is already committed."""
        self._add(name, "upsert", df, label)

    def add_columns(self, name: str, schema: StructType) -> list[str]:
        """Add missing columns from ``schema`` and return their names. Existing rows get nulls."""
        version = self._version(name)
        missing = [field for field in schema if field.name not in version.schema.names]
        if missing:
            self._commit(
                version._replace(schema=StructType([*version.schema, *missing])),
                "alter",
            )
        return [field.name for field in missing]

    def drop(self, name: str) -> None:
        """Drop the table if it exists. Its files are retained and reported by ``superseded``."""
        if self.exists(name):
            self._commit(_TableVersion(name, StructType(), ()), "drop")

    def compact(self, name: str) -> None:
        """Compact a table's batches into one, sorted by key, so that reads need no merge."""
        version = self._version(name)
        if len(version.batches) > 1:
            df = self._rows(version)
            self.replace(
                name, df.orderBy(*version.key) if version.key else df, version.key
            )

    def superseded(self) -> Iterator[str]:
        """Yield the folders that new readers no longer need, for a retention job to remove."""
        for name in self._folder.children():
            last_commit = self._last_commit(name) or ""
            active_batches = self._version(name).batches if self.exists(name) else ()
            for batch in self._batch_folders(name):
                if batch < last_commit and batch not in active_batches:
                    yield f"{self.location}/{name}/{batch}"

    def _add(self, name: str, kind: str, df: DataFrame, label: str | None) -> None:
        if label and self.has_batch(name, label):
            return
        version = self._version(name)
        if kind == "upsert" and not version.key:
            raise SchemaMismatch(f"{name} has no key to upsert on")
        table_dtypes = {
            (field.name, field.dataType.simpleString()) for field in version.schema
        }
        if mismatched_columns := set(df.dtypes) - table_dtypes:
            raise SchemaMismatch(f"{name} has no columns {sorted(mismatched_columns)}")
        version = self._commit(version, kind, require_columns(df, version.key), label)
        if len(version.batches) > self._max_batches:
            self._merge_recent(version)

    def _merge_recent(self, version: _TableVersion) -> None:
        """Compact recent batches without rewriting large older ones.

        Start at the first batch that is no larger than all later batches combined.
        """
        sizes = [
            self._folder.size(f"{version.table}/{batch}") for batch in version.batches
        ]
        candidate_starts = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        start = next(candidate_starts, len(sizes) - 2)
        older = version.batches[:start]
        recent = version.batches[start:]
        needs_upsert = older and any(
            _parse_batch_name_part(batch, "kind") == "upsert" for batch in recent
        )
        merged_df = self._rows(version._replace(batches=recent))
        self._commit(
            version._replace(batches=older),
            "upsert" if needs_upsert else "append",
            merged_df,
        )

    def _commit(
        self,
        version: _TableVersion,
        kind: str,
        df: DataFrame | None = None,
        label: str | None = None,
    ) -> _TableVersion:
        """Commit ``version`` as the current version, with ``df`` as its latest batch if given."""
        batch = self._begin(version.table, kind, label)
        path = f"{version.table}/{batch}"
        if df is not None:
            # Sort by key so that subject filters can skip irrelevant row groups and pages.
            sorted_df = df.sortWithinPartitions(*version.key) if version.key else df
            sorted_df.write.parquet(f"{self.location}/{path}")
            version = self._with_batch(version, batch)
            if self._audit:
                self._audit(version.table, self._scan(version, batch))
        metadata = {**version._asdict(), "schema": version.schema.jsonValue()}
        self._folder.write_json(f"{path}/{_COMMIT_FILE}", metadata)
        return version

    def _begin(self, name: str, kind: str, label: str | None) -> str:
        """Allocate the next batch folder and write its head marker and optional label marker."""
        head = self._head(name)
        sequence_number = (
            int(_parse_batch_name_part(head["batch"], "number")) + 1 if head else 1
        )
        batch = f"{sequence_number:08d}-{kind}" + (f"-{label}" if label else "")
        marker = {"batch": batch, "after": self._commit_of(name, head)}
        self._folder.write_note(f"{name}/{_HEAD_FILE}", marker)
        if label:
            self._folder.write_note(_get_label_path(name, label), marker)
        return batch

    def _with_batch(self, version: _TableVersion, batch: str) -> _TableVersion:
        new_version = version._replace(batches=[*version.batches, batch])
        if not version.key or "id" not in version.schema.names:
            return new_version
        batches_to_scan = new_version.batches if version.highest_id is None else [batch]
        max_id = self._scan(version, *batches_to_scan).agg(F.max("id")).first()[0]
        return new_version._replace(
            highest_id=max(max_id or 0, version.highest_id or 0)
        )

    def _rows(self, version: _TableVersion) -> DataFrame:
        upserts = [
            batch
            for batch in version.batches
            if _parse_batch_name_part(batch, "kind") == "upsert"
        ]
        base = [batch for batch in version.batches if batch not in upserts]
        if len(upserts) > 1:
            batch_dfs = (
                self._scan(version, b).withColumn("_batch", F.lit(b)) for b in upserts
            )
            latest_df = last_per_key(union_all(batch_dfs), version.key, ["_batch"])
            changes_df = latest_df.select(version.schema.names)
        elif upserts:
            changes_df = self._scan(version, *upserts)
        else:
            return self._scan(version, *base)
        return (
            upsert(self._scan(version, *base), changes_df, version.key)
            if base
            else changes_df
        )

    def _scan(self, version: _TableVersion, *batches: str) -> DataFrame:
        folders = (f"{self.location}/{version.table}/{batch}" for batch in batches)
        return self.spark.read.schema(version.schema).parquet(*folders)

    def _version(self, name: str, before: str | None = None) -> _TableVersion:
        commit = self._last_commit(name, before)
        if commit is None or _parse_batch_name_part(commit, "kind") == "drop":
            raise MissingTable(f"there is no table {name} in {self.location}")
        metadata = self._folder.read_json(f"{name}/{commit}/{_COMMIT_FILE}")
        return _TableVersion(
            **{
                **metadata,
                "table": name,
                "schema": StructType.fromJson(metadata["schema"]),
            }
        )

    def _last_commit(self, name: str, before: str | None = None) -> str | None:
        if before and self.has_batch(name, before):
            return self._labelled_write(name, before)["after"]
        return self._commit_of(name, self._head(name))

    def _commit_of(self, name: str, marker: dict | None) -> str | None:
        """Return the marker's batch if it was committed, otherwise the previous commit."""
        return (
            marker
            and marker[
                "batch" if self._is_committed(name, marker["batch"]) else "after"
            ]
        )

    def _is_committed(self, name: str, batch: str) -> bool:
        return self._folder.exists(f"{name}/{batch}/{_COMMIT_FILE}")

    def _head(self, name: str) -> dict | None:
        return self._folder.read_note(f"{name}/{_HEAD_FILE}") or self._listed_write(
            name
        )

    def _labelled_write(self, name: str, label: str) -> dict | None:
        if not self._folder.exists(_get_label_path(name, label)):
            return None
        return self._folder.read_note(
            _get_label_path(name, label)
        ) or self._listed_write(name, label)

    def _listed_write(self, name: str, label: str | None = None) -> dict | None:
        """Reconstruct a missing or corrupt marker by listing the table's batch folders."""
        folders = self._batch_folders(name)[::-1]
        latest = next(
            (
                batch
                for batch in folders
                if label in (None, _parse_batch_name_part(batch, "label"))
            ),
            None,
        )
        prior_commits = (
            batch
            for batch in folders
            if batch < latest and self._is_committed(name, batch)
        )
        return latest and {"batch": latest, "after": next(prior_commits, None)}

    def _batch_folders(self, name: str) -> list[str]:
        """List all batch folders, including uncommitted ones, oldest first."""
        return list(filter(_BATCH_NAME_PATTERN.fullmatch, self._folder.children(name)))


def _get_label_path(name: str, label: str) -> str:
    return f"{name}/_labels/{label}.json"


def _parse_batch_name_part(batch: str, part: str) -> str | None:
    return _BATCH_NAME_PATTERN.fullmatch(batch)[part]
