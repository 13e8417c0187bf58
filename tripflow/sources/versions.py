"""Results behind fixed names: a rerun replaces the earlier one in a single step.

Each result is written whole to a folder of its own. Only then is its name pointed there, by
renaming one small file into place, so a reader finds the old result or the new one and never
half of one. Earlier results stay for readers that still use them.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from tripflow.session import shared_root


def _folder(spark: SparkSession, name: str):
    """The file system of the shared root, and the folder of the name's pointers."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{shared_root(spark)}/tripflow/named/{name}/pointers")
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _pointers(files, folder) -> list[tuple[int, str]]:
    """(number, version) of each pointer, whose file name holds both."""
    if not files.exists(folder):
        return []
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    return sorted((int(n), version) for n, _, version in (name.partition("-") for name in names) if n.isdigit())


def publish(spark: SparkSession, name: str, write: Callable[[str], None]) -> str:
    """Let ``write`` store a result in a fresh folder, then point ``name`` to it."""
    version = uuid.uuid4().hex
    path = f"{shared_root(spark)}/tripflow/named/{name}/{version}"
    write(path)
    files, folder = _folder(spark, name)
    files.mkdirs(folder)
    new = spark._jvm.org.apache.hadoop.fs.Path(folder, f"next-{version}")
    files.create(new, False).close()
    number = max((n for n, _ in _pointers(files, folder)), default=0) + 1
    if not files.rename(new, spark._jvm.org.apache.hadoop.fs.Path(folder, f"{number:012d}-{version}")):
        raise RuntimeError(f"could not publish {name!r}")
    return path


def current(spark: SparkSession, name: str) -> str:
    """The folder of the result that ``name`` stands for now."""
    pointers = _pointers(*_folder(spark, name))
    if not pointers:
        raise LookupError(f"nothing is published as {name!r}")
    return f"{shared_root(spark)}/tripflow/named/{name}/{pointers[-1][1]}"


def files_state(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and times of the files below ``path``; their content is not read."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    listed = where.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(where, True)
    found = []
    while listed.hasNext():
        status = listed.next()
        found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()


def derived(spark: SparkSession, name: str, source: str, write: Callable[[str], None]) -> str:
    """The folder of a result derived from the files below ``source``.

    ``write`` runs only if no earlier job stored the result for these very files. Where it
    comes to do something else, give the result another name.
    """
    name = f"{name}/{files_state(spark, source)}"
    try:
        return current(spark, name)
    except LookupError:
        return publish(spark, name, write)
