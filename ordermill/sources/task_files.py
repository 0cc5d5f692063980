"""Access to files from inside Python tasks. It goes through PyArrow, which has its own connectors and credentials."""

import sys

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow file system and path."""
    scheme, location = uri.split(":", 1)
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{location}")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads of its raw bytes."""
    filesystem, path = resolve_uri(uri)
    return filesystem.open_input_file(path)


def require_access(uri: str) -> None:
    """Fail fast with a clear error, before any job starts, if PyArrow can't access a URI that Spark can."""
    try:
        filesystem, path = resolve_uri(uri)
        filesystem.get_file_info(path)
    except (OSError, pa.ArrowException) as error:
        hint = "Tasks open it through PyArrow, which doesn't use the session's Hadoop settings or credentials"
        raise OSError(f"Can't reach {uri}. {hint}.") from error


# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
