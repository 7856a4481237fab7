"""A Parquet table with one row per key that supports atomic upserts and deletes."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.operators.changes import latest_per_key
from panelcast.operators.joins import KeyFilter, broadcast_if_small
from panelcast.sources.filesystem import (
    list_child_names,
    is_write_complete,
    remove_own_folder,
    get_size_in_bytes,
)
from panelcast.sources.readers import create_local_dataframe
from panelcast.sources.writers import write_parquet

_VERSION_NAME = re.compile(
    r"(\d{10})-(?:(full)|changes(?:-since-(\d+))?)(?:-tag-(.+))?"
)
_KEY_POSITION = "key_position"


class _Version(NamedTuple):
    """A table directory covering versions ``since`` through ``number``. A ``since`` of 0 marks a full snapshot."""

    number: int
    since: int
    tag: str | None

    @property
    def name(self) -> str:
        kind = {0: "full", self.number: "changes"}.get(
            self.since, f"changes-since-{self.since}"
        )
        return f"{self.number:010d}-{kind}" + (f"-tag-{self.tag}" if self.tag else "")


class KeyedTable:
    """A merge-on-read table stored as versioned directories: a full snapshot followed by change sets.

    A version becomes visible only once Spark has committed its write, and is then immutable. An interrupted job
    therefore leaves the table in either its old or its new state.

    A merge writes only the changed rows, sorted by key. When there are more than ``most_change_sets`` change sets, the
    newest and smallest are compacted into one to limit read amplification. Only :meth:`compact` rewrites the snapshot.

    Keys must not be null, and concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str],
        most_change_sets: int = 16,
    ):
        self._spark = spark
        self._path = path
        self._schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self._keys = list(keys)
        self._most_change_sets = most_change_sets
        self._written: set[_Version] = set()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "KeyedTable":
        """Open an existing table, reading its schema and keys from the snapshot."""
        if not (versions := _list_live_versions(spark, path)):
            raise FileNotFoundError(f"There is no stored table at {path}.")
        schema = spark.read.parquet(f"{path}/{versions[0].name}").schema
        positions = {
            field.name: field.metadata[_KEY_POSITION]
            for field in schema
            if _KEY_POSITION in field.metadata
        }
        return cls(spark, path, schema, sorted(positions, key=positions.get))

    def exists(self) -> bool:
        return bool(self._live())

    def tag(self) -> str | None:
        """Return the tag of the last merge that changed the table."""
        return next((version.tag for version in reversed(self._live())), None)

    def read(self, key_filter: KeyFilter | None = None) -> DataFrame:
        """Read the current rows, optionally restricted by ``key_filter``. The table is empty before the first write."""
        versions = self._live()
        apply_filter = key_filter or (lambda df: df)
        snapshot_df = apply_filter(self._rows_in(versions[:1])).drop("_deleted")
        if len(versions) < 2:
            return snapshot_df
        changes_df = apply_filter(
            self._rows_in(versions[1:]).withColumn(
                "_file", F.col("_metadata.file_path")
            )
        )
        unchanged_df = snapshot_df.join(
            broadcast_if_small(changes_df.select(*self._keys)), self._keys, "left_anti"
        )
        if len(versions) > 2:
            changes_df = latest_per_key(changes_df, self._keys, order_by=["_file"])
        return (
            changes_df.filter("NOT _deleted")
            .selectExpr(*self._schema.names)
            .unionByName(unchanged_df)
        )

    def written_rows(self) -> DataFrame:
        """Return the stored rows, which may include superseded ones. Unlike :meth:`read`, this is a plain scan."""
        return (
            self._rows_in(self._live()).filter("_deleted IS NOT TRUE").drop("_deleted")
        )

    def replace(self, df: DataFrame, tag: str | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from :meth:`read`."""
        df = df.selectExpr(*self._schema.names)
        for position, key in enumerate(self._keys):
            df = df.withMetadata(key, {_KEY_POSITION: position})
        self._supersede(df, since=0, tag=tag)

    def merge(
        self,
        changes_df: DataFrame,
        delete_if: Column | None = None,
        tag: str | None = None,
    ) -> None:
        """Upsert ``changes_df`` (one row per key), deleting the keys whose rows match ``delete_if``.

        Nothing is written if ``changes_df`` is empty or the last merge had the same ``tag``. The changes are always
        fully evaluated, as stateful streaming requires.
        """
        is_deleted = F.lit(False) if delete_if is None else delete_if
        changes_df = (
            changes_df.withColumn("_deleted", is_deleted)
            .selectExpr(*self._schema.names, "_deleted")
            .persist()
        )
        try:
            if changes_df.count() == 0 or (tag and tag == self.tag()):
                return
            if not self.exists():
                self.replace(
                    changes_df.filter("NOT _deleted").orderBy(*self._keys), tag
                )
                return
            self._write(changes_df.orderBy(*self._keys), since=None, tag=tag)
        finally:
            changes_df.unpersist()
        self._fold_newest()

    def compact(self) -> None:
        """Compact all change sets into a new snapshot, sorted by key. This rewrites the whole table."""
        if len(self._live()) > 1:
            self.replace(self.read().orderBy(*self._keys), self.tag())

    def outdated_folders(self) -> list[str]:
        """List the directories the table no longer reads. Those from earlier runs are left for their owner to expire."""
        live = self._live()
        outdated = (
            version
            for version in _list_versions(self._spark, self._path)
            if version not in live
        )
        return [
            self._folder(version)
            for version in outdated
            if live and version.number < live[-1].number
        ]

    def _fold_newest(self) -> None:
        """Compact the two newest change sets, plus each preceding one that is no larger than all newer ones combined."""
        change_sets = self._live()[1:]
        if len(change_sets) <= self._most_change_sets:
            return
        sizes = [
            get_size_in_bytes(self._spark, self._folder(version))
            for version in change_sets
        ]
        start = len(sizes) - 2
        while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        changes_df = self._rows_in(change_sets[start:]).withColumn(
            "_file", F.col("_metadata.file_path")
        )
        latest_df = (
            latest_per_key(changes_df, self._keys, order_by=["_file"])
            .drop("_file")
            .orderBy(*self._keys)
        )
        self._supersede(latest_df, change_sets[start].since, change_sets[-1].tag)

    def _supersede(self, df: DataFrame, since: int, tag: str | None) -> None:
        """Write a version that supersedes others, which are retained for active readers until the next call."""
        outdated = self._written - set(self._live())
        self._write(df, since, tag)
        self._written -= outdated
        for version in outdated:
            remove_own_folder(self._spark, self._folder(version))

    def _write(self, df: DataFrame, since: int | None, tag: str | None) -> None:
        next_number = 1 + max(
            (version.number for version in _list_versions(self._spark, self._path)),
            default=0,
        )
        version = _Version(next_number, next_number if since is None else since, tag)
        write_parquet(df, self._folder(version))
        self._written.add(version)

    def _rows_in(self, versions: Sequence[_Version]) -> DataFrame:
        schema = StructType(list(self._schema)).add("_deleted", "boolean")
        if not versions:
            return create_local_dataframe(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(*map(self._folder, versions))

    def _live(self) -> list[_Version]:
        return _list_live_versions(self._spark, self._path)

    def _folder(self, version: _Version) -> str:
        return f"{self._path}/{version.name}"


def _list_versions(spark: SparkSession, path: str) -> list[_Version]:
    parsed_names = (
        match.groups()
        for match in map(_VERSION_NAME.fullmatch, list_child_names(spark, path))
        if match
    )
    return [
        _Version(int(number), 0 if full else int(since or number), tag)
        for number, full, since, tag in parsed_names
    ]


def _list_live_versions(spark: SparkSession, path: str) -> list[_Version]:
    """List the committed versions that have not been superseded, starting with the snapshot."""
    live: list[_Version] = []
    for version in reversed(_list_versions(spark, path)):
        if (not live or version.number < live[0].since) and is_write_complete(
            spark, f"{path}/{version.name}"
        ):
            live.insert(0, version)
    return live
