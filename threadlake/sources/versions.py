"""Versioned directories whose tables are replaced atomically, without deleting any files.

Each version is a numbered subdirectory that becomes visible once its marker file exists. The marker
is written last, so readers see either all the new tables or all the previous ones. Older versions
remain readable until their owner deletes them.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from threadlake.runtime import files

_PUBLISHED_MARKER = "_PUBLISHED"


def get_current_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest published version, or ``folder`` itself if there is none."""
    markers = files.glob_paths(spark, f"{folder}/version-*/{_PUBLISHED_MARKER}")
    return max(markers).removesuffix(f"/{_PUBLISHED_MARKER}") if markers else folder


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield an empty version directory, publishing it on success and deleting it on failure."""
    version_numbers = (
        int(path.split("-")[-2])
        for path in files.glob_paths(spark, f"{folder}/version-*-*")
    )
    version_dir = files.ManagedFolder(
        spark, folder, f"version-{max(version_numbers, default=0) + 1:06}"
    )
    try:
        yield version_dir.path
    except BaseException:
        version_dir.remove()
        raise
    version_dir.keep()
    files.mark(spark, f"{version_dir.path}/{_PUBLISHED_MARKER}")
