"""Token ids of a byte-level vocabulary, for texts of any content.

``tiktoken`` merges fast, but its split pattern looks ahead after white space and gives up
on a very long run of it.  Such runs are cut out first: all of a run but its last
character, or the whole run at the end of a text, is what the pattern takes as one piece.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import tiktoken

VOCABULARY = "byte_bpe_50k.tiktoken"
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

# The way the vocabulary's byte-level tokenizer splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Runs of the characters that Unicode calls white space, too long for that pattern.
LONG_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


def read_vocabulary(folder: str | None = None) -> dict[bytes, int]:
    """Ranks of the byte-level vocabulary in ``folder`` (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


class ByteLevelEncoder:
    """Encodes whole texts.  The strings of ``special`` tokens inside a text become those
    tokens; without any, they are plain text."""

    def __init__(self, vocabulary: dict[bytes, int], special: dict[str, int] | None = None):
        self.texts = tiktoken.Encoding("texts", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens=special or {})
        self.pieces = tiktoken.Encoding("pieces", pat_str=r"(?s).+", mergeable_ranks=vocabulary, special_tokens={})

    def _encode(self, text: str) -> np.ndarray:
        return self.texts.encode_to_numpy(text, allowed_special="all", disallowed_special=())

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text as unsigned 32-bit integers."""
        found, start = [], 0
        for run in LONG_BLANKS.finditer(text) if len(text) >= 100_000 else ():
            end = run.end() if run.end() == len(text) else run.end() - 1
            found += [self._encode(text[start : run.start()]), self.pieces.encode_to_numpy(text[run.start() : end])]
            start = end
        if not found:
            return self._encode(text)
        return np.concatenate([*found, self._encode(text[start:])])
