"""Helpers for tokenizer vocabulary files and the binary column format of token ids."""

import os
from pathlib import Path

import numpy as np
from pyspark.sql import Column

from apklake.llm.batches import make_row_udf

# A ``token_ids`` column is binary and packs ids in this dtype, so data loaders can read it without parsing.
TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_VOCABULARY_BYTES = 256 * 2**20


def resolve_vocabulary_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of ``file_name`` in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file on the driver. Its bytes are shipped with the tasks, so executors need no local copy."""
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to be a tokenizer's vocabulary")
    return Path(path).read_bytes()


def unpack_token_ids(token_ids: Column | str) -> Column:
    return make_row_udf(
        lambda ids: (
            None if ids is None else np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()
        ),
        "array<long>",
    )(token_ids)
