"""Locate and read tokenizer files."""

import os
from pathlib import Path


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read the file at `path`, or `default_name` in `TOKENIZER_DIR` if no path is given.

    The file is read on the driver and serialized with the tasks, so executors need no local copy.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"give a path, or set TOKENIZER_DIR to the folder of {default_name}"
            )
        return Path(os.environ["TOKENIZER_DIR"], default_name).read_bytes()
    return Path(path).read_bytes()
