"""Versioned output directories with atomic commits: a failed run leaves the previous output intact.

Each run writes a new numbered subdirectory and commits it by writing a marker file last::

    reports/v000001/_FINISHED
    reports/v000001/audit/part-...
    reports/v000002/audit/part-...      (uncommitted, so invisible to readers)

Readers use the latest committed version, so a rerun replaces the previous output atomically. No
rename or delete is needed, so this also works on object stores. Concurrent writers to the same
directory are not supported.

Each marker lists the earlier versions that were never committed. The latest marker therefore acts
as a manifest for the whole directory, and readers do not need to check each version individually.
"""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from firsttry.sources import files

FINISHED_MARKER = "_FINISHED"
VERSION_NAME_PATTERN = re.compile(r"v([0-9]{6,})")


class MissingOutputError(FileNotFoundError):
    """Raised when a required upstream job has no committed output."""


@dataclass(frozen=True)
class OutputVersion:
    """The named tables and JSON metadata files written by a single run."""

    spark: SparkSession
    path: str

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return files.exists(self.spark, self.path_of(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it back."""
        df.write.parquet(self.path_of(name))
        return self.spark.read.schema(df.schema).parquet(self.path_of(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path_of(name))

    def write_note(self, name: str, content: dict) -> None:
        """Write metadata, such as metrics or settings, to a small JSON file."""
        files.write_text(
            self.spark, self.path_of(f"{name}.json"), json.dumps(content, indent=2)
        )

    def read_note(self, name: str) -> dict:
        return json.loads(files.read_text(self.spark, self.path_of(f"{name}.json")))


@dataclass(frozen=True)
class OutputFolder:
    spark: SparkSession
    path: str

    def versions(self) -> Iterator[OutputVersion]:
        """Iterate over the committed versions, newest first."""
        return map(self._version, self._finished(self._numbers()))

    def latest(self) -> OutputVersion | None:
        return next(self.versions(), None)

    def require(self, description: str) -> OutputVersion:
        """Return the latest committed version, or raise an error that includes ``description``."""
        version = self.latest()
        if version is None:
            raise MissingOutputError(f"{self.path} holds no finished {description}.")
        return version

    @contextmanager
    def new_version(self) -> Iterator[OutputVersion]:
        """Yield a new version to write to, and commit it only if the block exits without error."""
        version_numbers = self._numbers()
        manifest = {
            "unfinished": sorted(
                set(version_numbers) - set(self._finished(version_numbers))
            )
        }
        version = self._version(max(version_numbers, default=0) + 1)
        yield version
        files.write_text(
            self.spark, version.path_of(FINISHED_MARKER), json.dumps(manifest)
        )

    def read_latest(
        self, name: str, schema: str, incremental_name: str | None = None
    ) -> DataFrame:
        """Read the tables at ``latest_paths``. The result is empty if no version has them."""
        return self.spark.read.schema(schema).parquet(
            *self.latest_paths(name, incremental_name)
        )

    def latest_paths(self, name: str, incremental_name: str | None = None) -> list[str]:
        """Return paths to the latest committed ``name`` and later ``incremental_name`` tables."""
        paths = []
        for version in self.versions():
            if version.has(name):
                return [*paths, version.path_of(name)]
            if incremental_name and version.has(incremental_name):
                paths.append(version.path_of(incremental_name))
        return paths

    def paths_of(self, name: str) -> list[str]:
        """Return the path of the named table in each committed version."""
        return [version.path_of(name) for version in self.versions()]

    def _finished(self, version_numbers: list[int]) -> Iterator[int]:
        remaining = iter(sorted(version_numbers, reverse=True))
        for number in remaining:
            marker_path = self._version(number).path_of(FINISHED_MARKER)
            if files.exists(self.spark, marker_path):
                yield number
                # The marker is empty if the writer was interrupted between creating and writing it.
                if manifest := files.read_text(self.spark, marker_path):
                    uncommitted = set(json.loads(manifest)["unfinished"])
                    yield from (
                        earlier for earlier in remaining if earlier not in uncommitted
                    )

    def _numbers(self) -> list[int]:
        matches = map(
            VERSION_NAME_PATTERN.fullmatch, files.list_names(self.spark, self.path)
        )
        return [int(match[1]) for match in matches if match]

    def _version(self, number: int) -> OutputVersion:
        return OutputVersion(self.spark, f"{self.path}/v{number:06d}")
