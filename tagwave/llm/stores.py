"""Binary files in the shared folder, opened alike on every machine.

Spark writes tables; archives and token files are byte streams of their own
format, so tasks open them through Arrow's file systems (a mounted path, HDFS,
S3 or GCS).
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyarrow import fs

#: Hadoop's names of object stores and Arrow's.
SCHEMES = {"s3a://": "s3://", "s3n://": "s3://"}


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of ``uri``."""
    for hadoop, arrow in SCHEMES.items():
        if uri.startswith(hadoop):
            uri = arrow + uri.removeprefix(hadoop)
    return fs.FileSystem.from_uri(uri)


@contextlib.contextmanager
def new_file(folder: str, suffix: str) -> Iterator[tuple[str, object]]:
    """A new file in ``folder``: its URI and an output stream.

    The name is unique, so two attempts of one task never share a file. A file
    counts once the caller's task has reported its name; one whose writing fails
    is removed.
    """
    uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
    store, path = locate(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    try:
        with store.open_output_stream(path, compression=None) as out:
            yield uri, out
    except BaseException:
        with contextlib.suppress(OSError):
            store.delete_file(path)
        raise
