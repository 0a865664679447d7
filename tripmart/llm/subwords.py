"""Subword ids of whole texts, encoding every distinct piece of text once per worker.

A byte-level BPE with the usual split pattern starts a new pre-token at every
space that follows a non-space, so a text can be cut there and its parts
encoded apart. Words repeat, so remembering each part's ids makes encoding
several times faster than encoding whole texts, with the same ids.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np

# The split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A space between white space on both sides belongs to one run of white space.
WHITE_RUN = re.compile(r" (?<=\s )(?=\s|\Z)")
CUT = re.compile(r"(?<=\S)(?= \S)")

# Parts remembered by one worker before it starts afresh (about 200 bytes each).
MEMORY = 1_000_000


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_definition(path: str) -> str:
    """The tokenizer definition as text, read where the job starts and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def cut(text: str) -> list[str]:
    """Parts of a text that encode independently; every part but the first lacks its leading space."""
    if WHITE_RUN.search(text):
        first, *rest = CUT.split(text)
        return [first, *(part[1:] for part in rest)]
    return text.split(" ")


def byte_alphabet() -> dict[str, int]:
    """The printable stand-in of each byte in byte-level vocabularies.

    Printable bytes of Latin-1 stand for themselves; the others take the code
    points from 256 on, in order.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def part_encoder(definition: str) -> Callable[[str], list[int]]:
    """Encodes one part of a text.

    Parts that hold one of the vocabulary's special strings, and vocabularies
    of any other kind than plain byte-level BPE, go through the tokenizers
    library itself; for the rest the same merges run in tiktoken, which takes
    a third of the time.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(definition)
    spec = json.loads(definition)
    pre, model = spec.get("pre_tokenizer") or {}, spec["model"]
    plain = (
        pre.get("type") == "ByteLevel"
        and not pre.get("add_prefix_space")
        and pre.get("use_regex", True)
        and not spec.get("normalizer")
        and model.get("type") == "BPE"
    )

    def by_library(part: str) -> list[int]:
        return library.encode(part, add_special_tokens=False).ids

    if not plain:
        return by_library

    import tiktoken

    special = [token["content"] for token in spec.get("added_tokens", [])]
    alphabet = byte_alphabet()
    ranks = {
        bytes(alphabet[c] for c in token): rank for token, rank in model["vocab"].items() if token not in special
    }
    encode = tiktoken.Encoding("parts", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def by_merges(part: str) -> list[int]:
        return by_library(part) if any(s in part for s in special) else encode(part)

    return by_merges


class TextEncoder:
    """Whole texts to ids, as little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str, memory: int = MEMORY):
        self.encode_part = part_encoder(definition)
        self.memory = memory
        self.known: dict[str, bytes] = {}

    def pack(self, part: str) -> bytes:
        return np.array(self.encode_part(part), dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        first, *rest = cut(text)
        known = self.known
        try:
            return b"".join([self.pack(first), *map(known.__getitem__, rest)])
        except KeyError:
            if len(known) > self.memory:
                known.clear()
            for part in rest:
                if part not in known:
                    known[part] = self.pack(" " + part)
            return b"".join([self.pack(first), *map(known.__getitem__, rest)])


@lru_cache(maxsize=2)
def text_encoder(definition: str) -> TextEncoder:
    """One encoder per worker, kept between tasks."""
    return TextEncoder(definition)
