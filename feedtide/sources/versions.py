"""Versioned directories that isolate readers from failed or in-progress writes."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import SparkSession

from feedtide.sources.files import SharedPath

BATCH_ID = "batch_id"
# The single partition of a table that is not partitioned by day.
UNPARTITIONED_FOLDER = "rows"

_COMPLETE_MARKER = "_COMPLETE"


class VersionFolders:
    """Version directories named ``<root>/v<n>``. Readers use the latest committed version.

    An in-progress or interrupted write therefore leaves the previous version readable. Old
    versions are retained until the caller deletes them.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def add(self, write: Callable[[str], str | None]) -> str:
        """Call ``write`` on the next version's directory, commit it and return its path.

        Any string returned by ``write`` is stored as version metadata, available via ``note``.
        """
        version_dir = f"{self.root}/v{max(self.numbers(), default=0) + 1}"
        metadata = write(version_dir)
        SharedPath(self.spark, f"{version_dir}/{_COMPLETE_MARKER}").create(
            metadata or ""
        )
        return version_dir

    def latest(self) -> str | None:
        """Return the path of the latest committed version, if any."""
        committed_versions = self.numbers(f"v*/{_COMPLETE_MARKER}")
        return f"{self.root}/v{max(committed_versions)}" if committed_versions else None

    def note(self) -> str | None:
        """Return the metadata stored with the latest committed version."""
        version_dir = self.latest()
        return (
            version_dir
            and SharedPath(self.spark, f"{version_dir}/{_COMPLETE_MARKER}").text()
        )

    def numbers(self, pattern: str = "v*") -> list[int]:
        """List version numbers matching ``pattern``, including uncommitted ones by default."""
        names = SharedPath(self.spark, self.root).names(pattern)
        return [int(name[1:]) for name in names if name[1:].isdigit()]


class TableSnapshot:
    """A point-in-time view of the directories that make up a table.

    Writers append ``batch_id=<n>`` directories. Each version ``v<n>`` has a manifest of compacted
    batches and the partitions holding their rows. Unchanged partitions stay in earlier versions.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._versions = VersionFolders(spark, root)
        self._root = SharedPath(spark, root)
        committed_dirs = self._root.names(f"{BATCH_ID}=*/_SUCCESS")
        manifest = json.loads(self._versions.note() or "{}")
        self._parts: dict[str, str] = manifest.get("parts", {})
        self._absorbed: list[list[int]] = manifest.get("absorbed", [])
        self._batches = [
            n for n in map(_parse_batch_id, committed_dirs) if not self.has_absorbed(n)
        ]

    @property
    def parts(self) -> dict[str, str]:
        """Partition paths by name. A plain Parquet directory counts as a single partition."""
        if not self._parts and self._root.glob("*.parquet"):
            return {UNPARTITIONED_FOLDER: f"{self._root.location}/*.parquet"}
        return {
            name: f"{self._root.location}/{version}/{name}"
            for name, version in self._parts.items()
        }

    @property
    def batches(self) -> list[str]:
        """Paths of committed batches that have not been compacted yet."""
        return [
            get_batch_folder(self._root.location, batch_id)
            for batch_id in self._batches
        ]

    def has_absorbed(self, batch_id: int) -> bool:
        """Return whether the batch has been compacted into a version."""
        return any(start <= batch_id <= end for start, end in self._absorbed)

    def revise(
        self, write: Callable[[str], None], retained_partitions: Iterable[str] = ()
    ) -> None:
        """Commit a version with only ``retained_partitions`` and those that ``write`` creates."""

        def write_version(version_dir: str) -> str:
            version_path = SharedPath(self._versions.spark, version_dir)
            version_path.make_own_folder()
            write(version_dir)
            partitions = {name: self._parts[name] for name in retained_partitions}
            partitions |= dict.fromkeys(
                version_path.names("[^_.]*"), version_dir.rpartition("/")[2]
            )
            compacted = _merge_adjacent_ranges(
                [*self._absorbed, *([batch_id, batch_id] for batch_id in self._batches)]
            )
            return json.dumps({"parts": partitions, "absorbed": compacted})

        self._versions.add(write_version)

    def obsolete(self) -> list[str]:
        """List paths that are no longer referenced. Unsafe while a version is being written."""
        batch_ids = map(_parse_batch_id, self._root.names(f"{BATCH_ID}=*"))
        paths = [
            get_batch_folder(self._root.location, n)
            for n in batch_ids
            if self.has_absorbed(n)
        ]
        if self._parts:
            paths += self._root.glob("*.parquet")
        for version in (f"v{number}" for number in self._versions.numbers()):
            version_path = SharedPath(
                self._versions.spark, f"{self._root.location}/{version}"
            )
            if (
                version in self._parts.values()
                or version_path.location == self._versions.latest()
            ):
                unused = [
                    name
                    for name in version_path.names("[^_.]*")
                    if self._parts.get(name) != version
                ]
                paths += [f"{version_path.location}/{name}" for name in unused]
            else:
                paths.append(version_path.location)
        return paths


def get_batch_folder(root: str, batch_id: int) -> str:
    """Return the directory of a batch in the table at ``root``."""
    return f"{root}/{BATCH_ID}={batch_id}"


def _parse_batch_id(name: str) -> int:
    return int(name.removeprefix(f"{BATCH_ID}="))


def _merge_adjacent_ranges(ranges: Iterable[list[int]]) -> list[list[int]]:
    """Sort inclusive integer ranges and merge adjacent ones."""
    merged = []
    for start, end in sorted(ranges):
        if merged and start == merged[-1][1] + 1:
            merged[-1][1] = end
        else:
            merged.append([start, end])
    return merged
