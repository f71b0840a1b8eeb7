"""Numpy arrays in a shared folder, written by tasks and memory-mapped by others."""

from __future__ import annotations

import io
import tempfile
import uuid

import numpy as np
from pyarrow import fs


def save_array(folder: str, name: str, values: np.ndarray) -> None:
    """Write ``values`` as ``name``; a repeated task replaces its own file whole."""
    store, root = _open(folder)
    store.create_dir(root, recursive=True)
    part = f"{root}/.{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        header = io.BytesIO()
        np.lib.format.write_array_header_1_0(header, np.lib.format.header_data_from_array_1_0(values))
        out.write(header.getvalue())
        out.write(values.tobytes())
    store.move(part, f"{root}/{name}.npy")


def saved_arrays(folder: str) -> set[str]:
    """Names of all arrays in ``folder``."""
    store, root = _open(folder)
    found = store.get_file_info(fs.FileSelector(root, allow_not_found=True))
    return {f.base_name.removesuffix(".npy") for f in found if f.base_name.endswith(".npy")}


def map_array(folder: str, name: str) -> np.ndarray:
    """A read-only view of an array, paged in as it is used.

    From a store without memory mapping, the file is first copied to an
    unnamed local file, which goes when the view does.
    """
    store, root = _open(folder)
    if isinstance(store, fs.LocalFileSystem):
        return np.load(f"{root}/{name}.npy", mmap_mode="r")
    with tempfile.TemporaryFile() as local, store.open_input_stream(f"{root}/{name}.npy") as source:
        while chunk := source.read(1 << 24):
            local.write(chunk)
        local.seek(0)
        np.lib.format.read_magic(local)
        shape, _, kind = np.lib.format.read_array_header_1_0(local)
        return np.memmap(local, kind, "r", local.tell(), shape) if shape[0] else np.zeros(shape, kind)


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
