"""Byte-level BPE vocabularies and Arrow helpers shared by the token jobs."""

from __future__ import annotations

import functools
import json
import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Runs of blanks that are cut out first: the split pattern looks ahead after blanks, and its matcher gives up on long runs.
LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in ascending order.
    """
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@functools.lru_cache(maxsize=4)
def load_encoding(path: str) -> tiktoken.Encoding:
    """A fast encoder for a byte-level BPE file of the ``tokenizers`` library.

    Requires what makes both libraries agree: merges numbered in the order in
    which they apply, and the standard split pattern.  Anything else is an
    error, never a different result.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    split = spec["pre_tokenizer"]
    if spec["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"]:
        raise ValueError(f"{path}: not a plain byte-level BPE vocabulary")
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    symbols = _byte_symbols()
    ranks = {bytes(symbols[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    merged = [ranks[bytes(symbols[c] for pair in ("".join(m if isinstance(m, list) else m.split(" ")),) for c in pair)]
              for m in spec["model"]["merges"]]
    if any(a >= b for a, b in zip(merged, merged[1:])):
        raise ValueError(f"{path}: merges are not numbered in order")
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def _encode_with_long_blanks(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of a text without special tokens; the last blank of a run belongs to the word after it."""
    ids, at = [], 0
    for run in LONG_BLANKS.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[at:run.start()])
        ids += encoding._encode_single_piece(text[run.start():end])
        at = end
    return ids + encoding.encode_ordinary(text[at:])


def encode(encoding: tiktoken.Encoding, text: str | None, special: bool = True) -> np.ndarray:
    """Token ids of a whole text as little-endian uint32; null counts as empty.

    Strings of special tokens inside the text become those tokens, or stay plain text without ``special``.
    """
    if not text:
        return np.empty(0, "<u4")
    if LONG_BLANKS.search(text):
        named = encoding.special_tokens_set if special else ()
        cut = re.split(f"({'|'.join(map(re.escape, named))})", text) if named else [text]
        ids = [[encoding.encode_single_token(part)] if i % 2 else _encode_with_long_blanks(encoding, part)
               for i, part in enumerate(cut)]
        return np.fromiter(chain.from_iterable(ids), "<u4")
    return encoding.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=()).astype("<u4", copy=False)


def crc32(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``max_bytes`` of text (one row at least)."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(text)).fill_null(0)
        start, held = 0, 0
        for i, size in enumerate(sizes.to_pylist()):
            if i > start and held + size > max_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if batch.num_rows > start:
            yield batch.slice(start)
