"""Token ids of whole texts, from the vocabulary files of a tokenizer.

Merge ranks are much the fastest way from a text to its ids, but their
splitting pattern runs out of memory on about a million blanks in a row. Texts
with such a run go through the tokenizer's full definition, to the same ids.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np

END = 0  # the token that follows every document

# How the byte-level vocabulary parts a text before it merges bytes.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPECIAL = "<|endoftext|>"  # one token where a text holds it; its id follows the last rank
LONGEST_GAP = 250_000  # blanks in a row that the splitting pattern is trusted with


def read_vocabulary(ranks_path: str | None = None) -> tuple[bytes, str]:
    """A file of merge ranks and the .json definition beside it; by default
    byte_bpe_50k in the folder that TOKENIZER_DIR names."""
    path = Path(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return path.read_bytes(), path.with_suffix(".json").read_text()


def encoder(vocabulary: tuple[bytes, str]) -> Callable[[str | None], np.ndarray]:
    """A function from a text, or null, to its ids and ``END`` as
    little-endian unsigned 32-bit numbers."""
    import tiktoken

    ranks, definition = vocabulary
    merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    fast = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={SPECIAL: len(merges)})

    def encode(text: str | None) -> np.ndarray:
        text = text or ""
        if _longest_gap(text) > LONGEST_GAP:
            from tokenizers import Tokenizer
            ids = Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
        else:
            ids = fast.encode_to_numpy(text, allowed_special={SPECIAL})
        return np.append(ids, END).astype("<u4")

    return encode


def _longest_gap(text: str) -> int:
    if len(text) <= LONGEST_GAP:
        return 0
    return max((m.end() - m.start() for m in re.finditer(r"\s+", text)), default=0)
