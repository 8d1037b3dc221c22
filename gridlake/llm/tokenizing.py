"""Byte-level BPE inside tasks, from a rank file given by its path."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken

# How the tokenizer's vocabulary expects a text to be split before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# White space as the split pattern knows it, in runs that are too long for it.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


def rank_file(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """Path of a rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_ids(encoding: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """Ids of a whole text; control strings in it are ordinary text, and null is empty.

    The split pattern overflows the stack on very long white space, so that is cut out first. It
    is one piece for the vocabulary anyway, but for its last character if a word follows."""
    text, ids, at = text or "", [], 0
    for space in LONG_SPACE.finditer(text):
        end = space.end() - (space.end() < len(text))
        ids += encoding.encode_ordinary(text[at:space.start()])
        ids += encoding._encode_single_piece(text[space.start():end])
        at = end
    return np.array(ids + encoding.encode_ordinary(text[at:]), np.dtype("<u4"))
