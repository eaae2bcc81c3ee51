"""Change the suffix of newly committed output files, since Spark's writers don't make it configurable."""

import posixpath
import string
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, Row, SparkSession

from playmart.concurrency import map_concurrently
from playmart.files import Folder

FileSystemResolver = Callable[[str], tuple[FileSystem, str]]
"""Resolves a directory URI to an Arrow file system and a path within it, like ``FileSystem.from_uri``."""


def replace_suffix(
    spark: SparkSession,
    path: str,
    old: str,
    new: str,
    locate: FileSystemResolver | None = None,
) -> None:
    """Rename the ``part-`` files in the directory ``path``, replacing the suffix ``old`` with ``new``.

    Renames run on the executors, since each one is a copy on an object store. A retried task skips files that were
    already renamed. Files the executors can't access through ``locate`` fall back to Spark's own connector, with
    limited concurrency, and only a failure in that fallback raises an error.
    """
    uris = _list_part_files(spark, path, old).select("_metadata.file_path")
    uris.foreachPartition(partial(_rename_accessible_files, old, new, locate))
    folder = Folder(spark, path)
    remaining_files = map(
        posixpath.basename, _list_part_files(spark, path, old).inputFiles()
    )
    map_concurrently(
        spark,
        lambda name: folder.rename(name, name.removesuffix(old) + new),
        remaining_files,
    )


def _list_part_files(spark: SparkSession, path: str, suffix: str) -> DataFrame:
    return spark.read.load(
        path, "binaryFile", pathGlobFilter=f"part-*{suffix}", ignoreMissingFiles=True
    )


def _rename_accessible_files(
    old: str, new: str, locate: FileSystemResolver | None, rows: Iterator[Row]
) -> None:
    # Spark leaves non-ASCII characters in URIs unescaped, but Arrow requires them to be percent-encoded.
    if not (uris := [quote(row.file_path, safe=string.punctuation) for row in rows]):
        return
    with suppress(OSError, pa.ArrowInvalid, pa.ArrowNotImplementedError):
        fs, folder = (locate or FileSystem.from_uri)(posixpath.dirname(uris[0]))
        for stem in (posixpath.basename(uri).removesuffix(old) for uri in uris):
            with suppress(FileNotFoundError):
                fs.move(f"{folder}/{stem}{old}", f"{folder}/{stem}{new}")
                # On a local file system, Hadoop stores each file's checksums in a hidden sidecar file.
                if isinstance(fs, LocalFileSystem):
                    fs.move(f"{folder}/.{stem}{old}.crc", f"{folder}/.{stem}{new}.crc")
