"""Files that tasks write themselves, on any store pyarrow can open."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import TaskContext

from fleetspark.functions.shipping import ship_by_value
from fleetspark.sources.fs import open_input

__all__ = ["create", "open_input"]


def create(folder: str, name: str, ending: str) -> tuple[str, pa.NativeFile]:
    """A new file for this task attempt, and its URI.

    Every attempt writes under a name of its own, so a task that is run again
    never meets half a file; readers take the names that finished tasks return.
    """
    place = folder if "://" in folder else "file://" + folder.removeprefix("file:")
    store, path = pafs.FileSystem.from_uri(place)
    store.create_dir(path, recursive=True)
    full = f"{name}-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:12]}.{ending}"
    return f"{place}/{full}", store.open_output_stream(f"{path}/{full}", compression=None)


ship_by_value(__name__)
