"""Helpers for the few functions that run in Python workers on executors."""

import os
import re
import sys
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so that executors do not need this package installed.

    These functions may depend only on third-party packages and other modules that are pickled by value.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def resolve_arrow_path(location: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path or URI to an Arrow file system and a path within it."""
    location = re.sub("^s3[an]:", "s3:", location)
    return FileSystem.from_uri(
        quote(location, safe=":/@") if ":/" in location else os.path.abspath(location)
    )


register_pickle_by_value(__name__)
