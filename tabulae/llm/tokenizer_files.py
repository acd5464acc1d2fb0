"""Rank files of byte-level BPE vocabularies."""

from __future__ import annotations

import base64
import os

# How texts are split before merging; each match is encoded on its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"


def read_ranks(path: str | None = None) -> bytes:
    """A rank file's bytes: the named file, or the 50k vocabulary in the folder ``TOKENIZER_DIR`` names.

    They are read on the driver and travel to the tasks, so executors need no such file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def parse_ranks(data: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}
