"""Count the word pieces of texts without building them.

Texts are lower-cased and cut into words: runs of letters (any non-ASCII
character counts as one), of digits, or of other signs. Each word is split into
the longest piece of the vocabulary that it starts with, then the longest that
the rest starts with, and so on. A word that can't be split this way to its end
counts as one unknown token.

The count takes one step per byte (Song et al., 2021): a trie of the pieces has
failure links that lead, when no piece goes on with the next byte, to the state
after the finished pieces, and numbers that say how many those are. Both are
worked out beforehand for every state and byte, and all words of a slice of text
take their steps together.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wayfarer.llm.words import text_slices

#: A step is the next state plus the number of finished pieces times PIECE.
PIECE = 1 << 20
SPACE, LETTER, DIGIT, SIGN = range(4)


class Automaton(NamedTuple):
    columns: np.ndarray  #: the column of every byte in steps
    steps: np.ndarray  #: by state and column
    last: np.ndarray  #: pieces that a word's end finishes, by state; -1: unknown


def read_pieces(path: str | None = None) -> set[bytes]:
    """The pieces of a byte-level vocabulary in the JSON format of the tokenizers
    library, without its marks for word ends. The default is the lower-case
    vocabulary in the folder that TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    # Printable bytes stand for themselves, the others for the characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable}
    byte_of.update({chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(printable))})
    texts = (piece.removesuffix("</w>") for piece in vocabulary if not piece.startswith("<|"))
    return {bytes(byte_of[c] for c in text) for text in texts if text}


def build_automaton(pieces: Iterable[bytes]) -> Automaton:
    """The automaton of a vocabulary. State 0 is a word's start, 1 is unknown,
    and 2 follows any piece that no longer piece starts with."""
    pieces = set(pieces)
    prefixes = sorted({p[:i] for p in pieces for i in range(1, len(p))}, key=lambda p: (len(p), p))
    state = {b"": 0, **{p: 3 + i for i, p in enumerate(prefixes)}}
    columns = np.zeros(256, np.int32)
    used = sorted({b for p in pieces for b in p})
    columns[used] = np.arange(1, len(used) + 1)
    children: dict[int, list[tuple[int, int]]] = {}
    for p in pieces | set(prefixes):
        children.setdefault(state[p[:-1]], []).append((int(columns[p[-1]]), state.get(p, 2)))

    steps = np.full((len(prefixes) + 3, len(used) + 1), 1, np.int32)
    last = np.full(len(steps), -1, np.int32)
    last[0] = 0
    for column, child in children.get(0, []):
        steps[0, column] = child
    fails: dict[bytes, tuple[int, int]] = {}

    def follow(at: int, fail: int, finished: int) -> None:
        """Beyond its own children, a state steps as its failure state does."""
        row = steps[fail]
        steps[at] = np.where(row == 1, 1, row + finished * PIECE)
        last[at] = last[fail] + finished if last[fail] >= 0 else -1

    follow(2, 0, 1)
    for p in prefixes:
        at = state[p]
        if p in pieces:
            fail, finished = 0, 1
        elif len(p) > 1 and fails[p[:-1]][0] != 1:
            parent, before = fails[p[:-1]]
            step = int(steps[parent, columns[p[-1]]])
            fail, finished = step % PIECE, before + step // PIECE
        else:
            fail, finished = 1, 0
        fails[p] = fail, finished
        if fail != 1:
            follow(at, fail, finished)
        for column, child in children.get(at, []):
            steps[at, column] = child
    return Automaton(columns, steps, last)


def _kinds() -> np.ndarray:
    kinds = np.full(256, SIGN, np.int8)
    kinds[:33] = SPACE
    kinds[48:58] = DIGIT
    kinds[65:91] = kinds[97:123] = kinds[128:] = LETTER
    return kinds


def piece_counts(automaton: Automaton, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of pieces of every lower-case text in a slice."""
    kinds = _kinds()[data]
    border = np.ones(len(data) + 1, bool)
    border[1:-1] = kinds[1:] != kinds[:-1]
    border[offsets] = True
    edges = np.flatnonzero(border)
    starts, lengths = edges[:-1], np.diff(edges)
    words = kinds[starts] != SPACE
    starts, lengths = starts[words], lengths[words]
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    columns, flat, width = automaton.columns[data], automaton.steps.ravel(), automaton.steps.shape[1]
    states, counts = np.zeros(len(starts), np.int32), np.zeros(len(starts), np.int64)
    active = len(starts)
    for at in range(int(lengths[0]) if len(lengths) else 0):
        active = int(np.searchsorted(-lengths[:active], -at, "left"))
        step = flat[states[:active] * width + columns[starts[:active] + at]]
        states[:active] = step % PIECE
        counts[:active] += step // PIECE
    counts = np.where(automaton.last[states] < 0, 1, counts + automaton.last[states])
    return np.bincount(np.searchsorted(offsets, starts, "right") - 1, counts, len(offsets) - 1).astype(np.int64)


def token_counts(documents: DataFrame, pieces: Iterable[bytes]) -> DataFrame:
    """Per document doc_id and n_tokens; 0 for null and empty texts."""
    shared = documents.sparkSession.sparkContext.broadcast(tuple(build_automaton(pieces)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton(*shared.value)
        lowered = (pa.RecordBatch.from_arrays([b.column("doc_id"), pc.utf8_lower(b.column("text"))], names=["doc_id", "text"])
                   for b in batches)
        for rows, data, offsets in text_slices(lowered):
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(piece_counts(automaton, data, offsets))],
                                             names=["doc_id", "n_tokens"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_tokens bigint")
