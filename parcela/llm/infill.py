"""Training texts for filling in the middle, by piece tables.

A document is a list of descriptors, each a range of an immutable buffer: the text, or the marks that stand before
prefix, suffix and middle.  Cutting splits a descriptor, an arrangement permutes them, and the inverse permutation
restores the text.  Only descriptors move; the text itself is read when it is hashed or written.
"""

from __future__ import annotations

import hashlib
import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from parcela.llm.batches import map_texts
from parcela.llm.hashing import BLANK

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKS = PREFIX + SUFFIX + MIDDLE
# order of the parts (0 prefix, 1 middle, 2 suffix) behind their marks
FORMS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
_MARK_AT = {0: 0, 2: 3, 1: 6}
Piece = tuple[int, int, int]


@dataclass(frozen=True)
class PieceTable:
    """A text as ranges ``(buffer, start, stop)`` of immutable buffers."""

    buffers: tuple[bytes, ...]
    pieces: tuple[Piece, ...]

    def cut(self, which: int, *places: int) -> PieceTable:
        """Split one piece at places of its buffer."""
        buffer, start, stop = self.pieces[which]
        edges = (start, *places, stop)
        new = tuple((buffer, a, b) for a, b in zip(edges, edges[1:]))
        return PieceTable(self.buffers, self.pieces[:which] + new + self.pieces[which + 1:])

    def take(self, *order: int) -> PieceTable:
        """The pieces at the given places, in that order."""
        return PieceTable(self.buffers, tuple(self.pieces[k] for k in order))

    def sha256(self) -> str:
        state = hashlib.sha256()
        for buffer, start, stop in self.pieces:
            state.update(memoryview(self.buffers[buffer])[start:stop])
        return state.hexdigest()

    def __bytes__(self) -> bytes:
        return b"".join(memoryview(self.buffers[buffer])[start:stop] for buffer, start, stop in self.pieces)


def unit_ends(text: bytes) -> np.ndarray:
    """Where each unit ends: a word with the blanks before it, or the blanks that close the text."""
    blank = BLANK[np.frombuffer(text, dtype=np.uint8)]
    after = np.ones(len(blank), dtype=bool)
    after[:-1] = blank[1:]
    after &= ~blank
    after[-1:] = True
    return np.flatnonzero(after) + 1


def arrange(text: bytes, form: str, first: int, second: int) -> PieceTable:
    """Cut a text at two places and put its parts behind their marks in the order of ``form``."""
    whole = PieceTable((text, MARKS), ((0, 0, len(text)),))
    if form == "plain":
        return whole
    parts = whole.cut(0, first, second).pieces
    return PieceTable(whole.buffers, tuple(
        p for part in FORMS[form] for p in ((1, _MARK_AT[part], _MARK_AT[part] + 3), parts[part])))


def restore(output: bytes, form: str) -> PieceTable:
    """The text that ``arrange`` got, from its output: cut at the marks and put back in order."""
    whole = PieceTable((output,), ((0, 0, len(output)),))
    if form == "plain":
        return whole
    edges, at = [], 0
    for part in FORMS[form]:
        at = output.index(MARKS[_MARK_AT[part]:_MARK_AT[part] + 3], at)
        edges += [at, at + 3]
        at += 3
    # after cutting, every second piece is a mark; the first is the nothing before the first mark
    return whole.cut(0, *edges).take(*(2 + 2 * FORMS[form].index(part) for part in range(3)))


def _choose(doc_id: object, text: bytes, seed: int, rate: int, suffix_first: int) -> tuple[int, str, int, int]:
    """Number of units, form, and the places of both cuts, as the id and the seed draw them."""
    ends = unit_ends(text)
    name = "" if doc_id is None else doc_id
    a, b, some, order = struct.unpack(">4I", hashlib.sha256(f"{seed}:{name}".encode()).digest()[:16])
    if not text or some % 100 >= rate or PREFIX in text or SUFFIX in text or MIDDLE in text:
        return len(ends), "plain", 0, 0
    first, second = (int(ends[k - 1]) if k else 0 for k in sorted((a % (len(ends) + 1), b % (len(ends) + 1))))
    return len(ends), "spm" if order % 100 < suffix_first else "psm", first, second


def _characters(text: memoryview) -> int:
    return int(np.count_nonzero(np.frombuffer(text, dtype=np.uint8) & 0xC0 != 0x80))


def _transform(docs: DataFrame, columns: dict[str, str], finish, seed: int, rate: int, suffix_first: int, id_col: str,
               text_col: str) -> DataFrame:
    def work(ids, texts):
        rows = []
        for doc_id, text in zip(ids.to_pylist(), texts):
            n, form, first, second = _choose(doc_id, text, seed, rate, suffix_first)
            view = memoryview(text)
            sizes = (None, None) if form == "plain" else (_characters(view[:first]), _characters(view[first:second]))
            rows.append((n, form, *sizes, *finish(arrange(text, form, first, second), form)))
        return {id_col: ids} | {c: pa.array(v, pa.int64() if t == "bigint" else pa.string())
                                for (c, t), v in zip(columns.items(), zip(*rows))}

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, id_col, text_col, work,
                     ", ".join([f"`{id_col}` {kind}", *[f"{c} {t}" for c, t in columns.items()]]))


_CUTS = {"n": "bigint", "form": "string", "prefix_chars": "bigint", "middle_chars": "bigint"}


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, output)`` of every document.

    ``rate`` percent of the texts are cut into prefix, middle and suffix at two of their ``n`` units' borders; of
    these, ``suffix_first`` percent begin with the suffix (``spm``), others with the prefix (``psm``).  All other texts
    stay ``plain``, and so do empty ones and those that hold a mark already.  The id and the seed alone decide; rows
    that share an id are drawn alike, and a null id counts as an empty one.  A null text is empty.
    """
    return _transform(docs, _CUTS | {"output": "string"}, lambda table, form: [bytes(table).decode("utf-8", "replace")],
                      seed, rate, suffix_first, id_col, text_col)


def infill_digests(docs: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """As ``fill_in_middle``, with SHA-256 digests of the output and of the text restored from it instead of the output."""
    return _transform(docs, _CUTS | {"output_sha256": "string", "restored_sha256": "string"},
                      lambda table, form: [table.sha256(), restore(bytes(table), form).sha256()],
                      seed, rate, suffix_first, id_col, text_col)
