"""Token counts of whole texts with a compiled finite-state tokenizer.

The vocabulary's split rule is compiled into a deterministic transducer over
character classes whose transitions say where a piece of the text begins.  A
second table annotates each piece with the number of tokens it emits.

Texts of a batch are laid end to end (an end mark resets the automaton) and
cut into blocks of equal length without regard to words or documents.  Every
block is run from all states at once, which gives its state map; the maps are
composed by a parallel prefix scan, so each block learns the state in which it
really starts, and one more run marks the pieces.  A text may therefore be of
any length, and no text is cut or read only in part.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlens.llm.tokens import load_encoding, slices, vocabulary_path
from fleetlens.sources.tables import table_path

# Character classes.
LETTER, NUMBER, OTHER, SPACE, BLANK, END, APOSTROPHE, SUFFIX, R_OR_V, L, E, UNKNOWN = range(12)
# States: what the piece that is open just now consists of.
(NEW, IN_LETTERS, IN_NUMBERS, IN_OTHER, ONE_SPACE, ONE_BLANK, MORE_SPACE, MORE_BLANK, AFTER_APOSTROPHE,
 APOSTROPHE_RV, APOSTROPHE_L) = STATES = range(11)
# What a transition marks: a piece begins at this character, or at the one before.
HERE, BEFORE = 1, 2

BLOCK = 256
MEMO = 400_000


def _transition(state: int, kind: int) -> tuple[int, int]:
    """Next state and marks for a character of class ``kind`` read in ``state``."""
    letters = kind in (LETTER, SUFFIX, R_OR_V, L, E)
    if (state, kind) in ((APOSTROPHE_RV, E), (APOSTROPHE_L, L)) or state == AFTER_APOSTROPHE and kind == SUFFIX:
        return NEW, 0  # 's 't 'm 'd 're 've 'll are complete
    if state == AFTER_APOSTROPHE and kind in (R_OR_V, L):
        return (APOSTROPHE_L if kind == L else APOSTROPHE_RV), 0
    marks = 0
    if state in (APOSTROPHE_RV, APOSTROPHE_L):  # no suffix after all: the letter began a piece
        state, marks = IN_LETTERS, BEFORE
    if kind == END:
        return NEW, marks | HERE
    if kind in (SPACE, BLANK):
        if state in (ONE_SPACE, ONE_BLANK, MORE_SPACE, MORE_BLANK):
            return (MORE_SPACE if kind == SPACE else MORE_BLANK), marks
        return (ONE_SPACE if kind == SPACE else ONE_BLANK), marks | HERE
    if state in (MORE_SPACE, MORE_BLANK):  # the last blank of a run belongs to what follows
        marks |= BEFORE
    spaced = state in (ONE_SPACE, MORE_SPACE)
    if letters:
        return IN_LETTERS, marks if spaced or state == IN_LETTERS else marks | HERE
    if kind == NUMBER:
        return IN_NUMBERS, marks if spaced or state == IN_NUMBERS else marks | HERE
    if spaced or state in (IN_OTHER, AFTER_APOSTROPHE):
        return IN_OTHER, marks
    return (AFTER_APOSTROPHE if kind == APOSTROPHE else IN_OTHER), marks | HERE


def _class_of(char: str) -> int:
    if char in "'stmdrvle":
        return {"'": APOSTROPHE, "r": R_OR_V, "v": R_OR_V, "l": L, "e": E}.get(char, SUFFIX)
    if char == " ":
        return SPACE
    if re.match("[\t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]", char):
        return BLANK
    category = unicodedata.category(char)
    return UNKNOWN if category == "Cn" else {"L": LETTER, "N": NUMBER}.get(category[0], OTHER)


class TokenCounter:
    """Counts tokens of texts exactly as the vocabulary's own library does."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.encoding = load_encoding(path)
        with open(path, encoding="utf-8") as f:
            special = [re.escape(t["content"]) for t in json.load(f)["added_tokens"]]
        self.special = re.compile("|".join(special) or r"(?!)")
        self.next = np.zeros((12, len(STATES)), np.uint8)
        self.marks = np.zeros((12, len(STATES)), np.uint8)
        for kind in range(12):
            for state in STATES:
                self.next[kind, state], self.marks[kind, state] = _transition(state, min(kind, E))
        self.classes = np.full(0x110000, UNKNOWN, np.uint8)
        self.seen = np.zeros(0x110000 >> 8, bool)
        self.emitted: dict[str, int] = {}

    def _classes(self, chars: np.ndarray) -> np.ndarray:
        for page in np.flatnonzero(np.bincount(chars >> 8, minlength=len(self.seen)).astype(bool) & ~self.seen):
            self.classes[page << 8:(page + 1) << 8] = [_class_of(chr(c)) for c in range(page << 8, (page + 1) << 8)]
            self.seen[page] = True
        kinds = self.classes[chars]
        if (kinds == UNKNOWN).any():  # characters newer than this Python: ask the tokenizer
            for c in np.unique(chars[kinds == UNKNOWN]):
                joins = lambda before: len(self.tokenizer.pre_tokenizer.pre_tokenize_str(before + chr(c))) == 1
                self.classes[c] = LETTER if joins("a") else NUMBER if joins("1") else OTHER
            kinds = self.classes[chars]
        return kinds

    def piece_starts(self, chars: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Positions where a piece or an end mark begins; ``ends`` are the marks' positions."""
        kinds = self._classes(chars)
        kinds[ends] = END
        n = len(kinds)
        blocks = np.full(-(-n // BLOCK) * BLOCK, END, np.uint8)
        blocks[:n] = kinds
        steps = np.ascontiguousarray(blocks.reshape(-1, BLOCK).T).astype(np.int32) * len(STATES)
        follow, marks = self.next.ravel().astype(np.int32), self.marks.ravel()

        maps = np.tile(np.arange(len(STATES), dtype=np.int32), (steps.shape[1], 1))
        for step in steps:
            maps = follow[step[:, None] + maps]
        width = 1
        while width < len(maps):  # prefix scan: maps[i] becomes the map of blocks 0..i
            maps[width:] = np.take_along_axis(maps[width:], maps[:-width], axis=1)
            width *= 2

        state = np.concatenate([[NEW], maps[:-1, NEW]]).astype(np.int32)
        found = np.empty(steps.shape, np.uint8)
        for i, step in enumerate(steps):
            at = step + state
            found[i] = marks[at]
            state = follow[at]
        found = found.T.ravel()[:n]
        starts = (found & HERE).astype(bool)
        starts[:-1] |= (found[1:] & BEFORE).astype(bool)
        return np.flatnonzero(starts)

    def _emit(self, pieces: list[str]) -> np.ndarray:
        """Tokens that each piece emits; the table is refilled when it reaches ``MEMO`` pieces."""
        if len(self.emitted) > MEMO:
            self.emitted.clear()
        known = self.emitted
        counts = list(map(known.get, pieces))
        if None in counts:
            for i, n in enumerate(counts):
                if n is None:
                    piece = pieces[i]
                    if piece not in known:
                        known[piece] = len(self.encoding._encode_single_piece(piece.encode()))
                    counts[i] = known[piece]
        return np.array(counts, np.int64)

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Tokens per text; special tokens inside a text count as one, null as none."""
        parts, owner, out = [], [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            if text:
                cut = self.special.split(text)
                out[i] = len(cut) - 1
                parts += cut
                owner += [i] * len(cut)
        if not parts:
            return out
        joined = "\n".join(parts) + "\n"
        ends = np.cumsum([len(p) + 1 for p in parts]) - 1
        starts = self.piece_starts(np.frombuffer(joined.encode("utf-32-le"), np.uint32), ends)
        at = starts.tolist()
        counts = self._emit([joined[a:b] for a, b in zip(at, at[1:] + [len(joined)])])
        part = np.searchsorted(ends, starts)
        counts[starts == ends[part]] = 0  # the end marks themselves
        np.add.at(out, np.array(owner)[part], counts)
        return out


@functools.lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 512) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) per row.

    Counts are those of the ``tokenizers`` library for the file ``vocabulary``
    (a path that every executor can read), without begin or end tokens.  Null
    and empty texts have 0 bytes and 0 tokens; repeated rows are counted each;
    other columns are ignored.  The work is one pass without a shuffle.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary)
        for batch in slices(batches, max_bytes=4 << 20):
            texts = batch.column("text").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t.encode()) if t else 0 for t in texts], pa.int64()),
                 pa.array(counter.count(texts))], ["doc_id", "n_bytes", "n_tokens"])

    counted = rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document with the 50k byte-level vocabulary."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return count_tokens(docs, vocabulary_path("byte_bpe_50k.json"))
