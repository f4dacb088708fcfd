"""A commit log that makes multiple Spark writes visible atomically.

Overwriting partitions in place deletes the old files before all new ones are written, so a
failure in between loses data. Instead, Spark writes each change to a new directory, and a small
numbered commit file lists the active directories. Commits never delete data, so a DataFrame keeps
reading the snapshot it was created from.
"""

from bisect import bisect_left
from dataclasses import dataclass, field
from typing import Any

from shortlist.sources.files import Folder

CommitMetadata = dict[str, Any]


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. Its version is kept, and this change is not visible."""


@dataclass(frozen=True)
class Version:
    """A committed snapshot: its data directories and commit metadata."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    notes: CommitMetadata = field(default_factory=dict)


def get_latest_version(root: Folder) -> Version:
    """Return the latest version. Numbers are contiguous, so no directory listing is needed."""
    bound = 1
    while root.has(_commit_file_path(bound)):
        bound *= 2
    version = bisect_left(
        range(1, bound), True, key=lambda n: not root.has(_commit_file_path(n))
    )
    return (
        Version(version, **root.read_json(_commit_file_path(version)))
        if version
        else Version()
    )


def commit(
    root: Folder,
    base: Version,
    folders: list[str],
    metadata: CommitMetadata | None = None,
) -> None:
    """Commit ``folders`` as the version after ``base``, or raise ``ConcurrentWriteError``."""
    manifest = {"folders": folders, "notes": {**base.notes, **(metadata or {})}}
    try:
        root.publish_json(_commit_file_path(base.number + 1), manifest)
    except FileExistsError as error:
        message = f"{root.uri} changed after version {base.number} was read"
        raise ConcurrentWriteError(message) from error


def _commit_file_path(version: int) -> str:
    return f"commits/{version:08d}.json"
