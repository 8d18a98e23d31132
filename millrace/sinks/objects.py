"""Files that hold exactly the given bytes, written from within tasks."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """(file system, path in it) of a folder; without a scheme it is a mounted path."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), unquote(urlsplit(folder).path)
    if "://" in folder:
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), folder


def put_object(folder: str, name: str, data: bytes | memoryview) -> None:
    """Write ``data`` as ``folder``/``name``, which may hold further folders.

    The file gets its name once it is complete, so nobody sees a part of it, and a task
    that runs again just replaces what its first attempt has written.
    """
    system, root = file_system(folder)
    path = f"{root.rstrip('/')}/{name}"
    above, _, last = path.rpartition("/")
    system.create_dir(above, recursive=True)
    draft = f"{above}/_{last}.{uuid.uuid4().hex}"
    with system.open_output_stream(draft) as out:
        out.write(data)
    system.move(draft, path)


def object_name(keys: Sequence[str], values: Sequence[object]) -> str:
    """Folders key=value for each key, as partitioned tables name them, and the file ``content``."""
    folders = [f"{k}={'__HIVE_DEFAULT_PARTITION__' if v is None else quote(str(v), safe=' ')}"
               for k, v in zip(keys, values)]
    return "/".join([*folders, "content"])


def with_objects(df: DataFrame, folder: str, keys: Sequence[str], value: str) -> DataFrame:
    """``df``, each row of which is also written as a file that holds exactly its ``value``.

    Files are named after ``keys``, which must differ from row to row, and are written when the
    result is evaluated. A null value gives an empty file.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = zip(*(batch.column(k).to_pylist() for k in keys))
            for at, text in zip(names, batch.column(value)):
                put_object(folder, object_name(keys, at), (text.as_py() or "").encode())
            yield batch

    return df.mapInArrow(write, df.schema)
