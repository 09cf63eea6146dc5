"""Atomic, versioned publishing that never overwrites existing files.

Each write goes to a new numbered directory and is committed by an empty marker of the same name:

    customer_spend/000000-full-9f2c…/     customer_spend/_published/000000-full-9f2c…
    customer_spend/000001-patch-41d7…/    customer_spend/_published/000001-patch-41d7…

An interrupted job leaves a directory without a marker, which readers ignore. Republishing a version
number is a no-op, so batch retries are idempotent. Only one job may write to a location at a time.

Superseded versions are deleted only if the current run wrote them. Those from earlier runs are
listed for the user's own retention job.
"""

from collections.abc import Callable
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

from tillwise.sources import files

FULL = "full"
PATCH = "patch"

_written_in_this_run: set[str] = set()


class Version(NamedTuple):
    """A published directory containing either a full snapshot or a patch to earlier versions."""

    number: int
    kind: str
    path: str
    marker: str

    @property
    def is_own(self) -> bool:
        """Whether this run wrote the version and may therefore delete it."""
        return self.path in _written_in_this_run


class VersionedDirectory:
    """A directory whose contents are replaced or patched atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def versions(self) -> list[Version]:
        """Return all published versions, oldest first."""
        return sorted(
            map(self._version, files.list_names(self.spark, f"{self.path}/_published"))
        )

    def latest(self) -> int | None:
        """Return the latest published version number, or None if there is none."""
        return max((version.number for version in self.versions()), default=None)

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self.latest() is not None

    def next_number(self) -> int:
        """Return the next version number, starting at 0."""
        latest = self.latest()
        return 0 if latest is None else latest + 1

    def chain(self, as_of: int | None = None) -> list[Version]:
        """Return the last full version up to `as_of`, followed by its patches."""
        versions = [v for v in self.versions() if as_of is None or v.number <= as_of]
        base_index = max(
            (i for i, v in enumerate(versions) if v.kind == FULL), default=0
        )
        return versions[base_index:]

    def required_chain(self, as_of: int | None = None) -> list[Version]:
        """Like `chain`, but raise `MissingTableError` if the chain is empty."""
        chain = self.chain(as_of)
        if not chain:
            raise files.MissingTableError(f"no table is stored at {self.path}")
        return chain

    def superseded(self, keep: int = 2) -> list[Version]:
        """Return versions before the last `keep` full ones. Keeping two protects active readers."""
        versions = self.versions()
        full_indices = [i for i, version in enumerate(versions) if version.kind == FULL]
        return versions[: full_indices[-keep]] if len(full_indices) >= keep else []

    def publish(
        self,
        write_fn: Callable[[str], None],
        number: int | None = None,
        kind: str = FULL,
    ) -> None:
        """Write a version with `write_fn` and commit it. No-op if `number` <= the latest one."""
        next_number = self.next_number()
        if number is not None and number < next_number:
            return
        number = next_number if number is None else number
        version = self._version(f"{number:06d}-{kind}-{uuid4().hex}")
        write_fn(version.path)
        files.create_marker(self.spark, version.marker)
        _written_in_this_run.add(version.path)

    def drop_own_superseded(self, keep: int = 2) -> None:
        """Delete the `superseded` versions written by this run."""
        for version in self.superseded(keep):
            self._drop_if_own(version)

    def _drop_if_own(self, version: Version) -> None:
        if version.is_own:
            files.remove_owned_path(self.spark, version.marker)
            files.remove_owned_path(self.spark, version.path)
            _written_in_this_run.remove(version.path)

    def _version(self, name: str) -> Version:
        number, kind, _ = name.split("-")
        return Version(
            int(number), kind, f"{self.path}/{name}", f"{self.path}/_published/{name}"
        )
