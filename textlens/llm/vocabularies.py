"""Public tokenizer files, read once by Spark's driver and sent to the tasks as bytes."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

#: The split pattern that belongs to the byte-level rank files.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file of ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@lru_cache(maxsize=4)
def byte_encoding(rank_file: bytes):
    """A tiktoken encoding of the ranks in ``rank_file``, without special tokens."""
    import tiktoken

    ranks = {base64.b64decode(token): int(rank)
             for token, rank in (line.split() for line in rank_file.splitlines() if line)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
