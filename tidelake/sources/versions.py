"""Parquet tables in parts, of which every version stays readable.

A table is cut into parts by a rule of its user, such as a hash of the key or
the load day.  A change writes new folders for the parts it touches and then
adds one small file to the log, which names them.  Readers follow the log, so
they see a change as a whole or not at all, a change that fails leaves nothing
behind but unread files, and parts that a change doesn't touch are never
rewritten.

A table with a key can also be added to.  An addition writes only its own rows,
in one more folder for each part it touches, and readers combine the folders of
a part to one row for each key.  A part that has ``FOLDERS`` of them is
rewritten with the next addition, so both sides stay cheap.

``<root>/data/<change>/table_part=<part>/`` holds the rows and ``<root>/log/``
the changes.  One writer at a time may change a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PART = "table_part"
INCOMING = "table_incoming"
_LOG = "version long, label string, part string, folder string, added boolean"

#: Folders of a part that readers combine at most.
FOLDERS = 16


def part_by_hash(key: str, parts: int) -> Column:
    """Spread rows over ``parts`` parts of about equal size by a hash of ``key``; nulls have a part too."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(parts))


class VersionedTable:
    """The table of ``schema`` below ``root``; it has no rows until its first change.

    A table that is added to needs ``combine``: it gets rows and the columns to
    keep beside the key, and returns one row for each key.  Their order and how
    often rows were combined before must not matter.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType | str,
                 combine: Callable[..., DataFrame] | None = None):
        self.spark, self.root, self.schema, self.combine = spark, root.rstrip("/"), schema, combine
        try:
            rows = spark.read.schema(_LOG).parquet(f"{self.root}/log").collect()
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = []
        self._log = sorted((tuple(r) for r in rows), key=lambda r: (r[0], bool(r[4])))

    @property
    def version(self) -> int:
        """The number of the last change, 0 before the first."""
        return self._log[-1][0] if self._log else 0

    def changes(self) -> dict[str, int]:
        """The label of each change and its version, in order."""
        return {label: version for version, label, *_ in self._log}

    def folders(self, version: int | None = None) -> dict[str, tuple[str, ...]]:
        """Each part that holds rows in a version, by default the last, and its folders."""
        now: dict[str, tuple[str, ...]] = {}
        for at, _, part, folder, added in self._log:
            if part is not None and (version is None or at <= version):
                now[part] = (now.get(part, ()) if added else ()) + ((folder,) if folder is not None else ())
        return {part: folders for part, folders in now.items() if folders}

    def read(self, version: int | None = None, parts: Iterable[str] | None = None) -> DataFrame:
        """The rows of a version, by default the last, or of some of its parts."""
        folders = self.folders(version)
        wanted = list(folders.values()) if parts is None else [folders[p] for p in parts if p in folders]
        whole, added = [f for f, *more in wanted if not more], [f for found in wanted if len(found) > 1 for f in found]
        if not added:
            return self._rows(whole)
        combined = self.combine(self._rows(added))
        return combined.unionByName(self._rows(whole)) if whole else combined

    def _rows(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{self.root}/{folder}" for folder in folders))

    def replace(self, rows: DataFrame, label: str, parts: Iterable[str] = ()) -> int:
        """Replace the parts that ``rows`` holds, named by its column ``table_part``, and return the new version.

        Those of ``parts`` that have no row are emptied.
        """
        folder = self._write(rows)
        found = self.spark.read.schema(f"{PART} string").parquet(f"{self.root}/{folder}").distinct().collect()
        return self._commit(label, {**dict.fromkeys(parts, ()), **{part: (f"{folder}/{PART}={part}",) for part, in found}})

    def merge(self, rows: DataFrame, label: str, part: Column, combine: Callable[[DataFrame], DataFrame]) -> int:
        """Merge ``rows`` into the parts they belong to and return the new version.

        ``combine`` gets the old and new rows of these parts and returns what
        the parts hold from now on, at least one row each.  It groups by ``table_part`` and the key,
        which needs no further shuffle; ``table_incoming`` tells new rows.
        """
        rows = rows.withColumn(PART, part.cast("string")).persist()
        try:
            touched = [r[0] for r in rows.select(PART).distinct().collect()]
            old = self.read(parts=touched).withColumn(PART, part.cast("string"))
            both = old.withColumn(INCOMING, F.lit(False)).unionByName(rows.withColumn(INCOMING, F.lit(True)))
            folder = self._write(combine(both.repartition(PART)))
        finally:
            rows.unpersist()
        return self._commit(label, {part: (f"{folder}/{PART}={part}",) for part in touched})

    def add(self, rows: DataFrame, label: str, part: Column) -> int:
        """Add ``rows``, one for each key, to the parts they belong to and return the new version."""
        seen = Observation(f"added_{uuid.uuid4().hex[:8]}")
        folder = self._write(rows.withColumn(PART, part.cast("string")).observe(seen, F.collect_set(PART).alias("parts")))
        held = self.folders()
        new = {p: (f"{folder}/{PART}={p}",) for p in seen.get.get("parts") or []}
        full = [p for p in new if len(held.get(p, ())) >= FOLDERS]
        if full:
            both = self._rows([f for p in full for f in held[p] + new[p]]).withColumn(PART, part.cast("string"))
            folder = self._write(self.combine(both, PART))
            new.update({p: (f"{folder}/{PART}={p}",) for p in full})
        return self._commit(label, new, added=new.keys() - set(full))

    def restore(self, version: int, label: str, parts: Iterable[str] | None = None) -> int:
        """Give parts, by default all, the rows they had in an earlier version; no data is copied."""
        then = self.folders(version)
        wanted = {*then, *self.folders()} if parts is None else parts
        return self._commit(label, {part: then.get(part, ()) for part in wanted})

    def unused_folders(self, oldest: int) -> list[str]:
        """Folders that no version from ``oldest`` on reads; once they are deleted, older versions are gone."""
        used = {folder for v in range(oldest, self.version + 1) for found in self.folders(v).values() for folder in found}
        return sorted({f"{self.root}/{folder}" for _, _, _, folder, _ in self._log if folder and folder not in used})

    def _write(self, rows: DataFrame) -> str:
        folder = f"data/{uuid.uuid4().hex}"
        rows.write.partitionBy(PART).parquet(f"{self.root}/{folder}")
        return folder

    def _commit(self, label: str, folders: Mapping[str, Sequence[str]], added: Collection[str] = ()) -> int:
        """Give parts these folders, or for those in ``added`` these besides their own."""
        version = self.version + 1
        log = [(version, label, part, folder, part in added or n > 0)
               for part, found in sorted(folders.items()) for n, folder in enumerate(found or (None,))]
        log = log or [(version, label, None, None, False)]
        self.spark.createDataFrame(log, _LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/log")
        self._log += log
        return version
