"""Encode text to SentencePiece ids, and decode it, for models of the merge (BPE) type.

A merge-type encoding is the only sequence of pieces in which each two neighbours, spelled out
and merged again, come out as themselves.  So a word is read from left to right: an
Aho-Corasick automaton over the pieces gives those that start at a place, the longest that
gets on with the piece before it is taken, and where none does, the last piece is given up for
a shorter one.  A bit for each place remembers those from which no way led to the end.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from functools import cache
from itertools import groupby

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.session import ship_package

SPACE = "▁"
CACHED_WORDS = 300_000
LONGEST_CACHED = 60
NO_IDS = np.zeros(0, dtype=np.int32)
UNKNOWN = " \u2047 ".encode()
WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
codecs.register_error("one mark per byte", lambda e: ("\ufffd" * (e.end - e.start), e.end))


class PieceCodec:
    """Encodes and decodes with the pieces and scores of one model file."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.normalize, self.end = model.normalize, model.eos_id()
        ids = range(model.get_piece_size())
        self.ids = {model.id_to_piece(i): i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        if len(self.bytes) != 256:
            raise ValueError("the model has no pieces for single bytes")
        spelled = {i: piece.encode() for piece, i in self.ids.items()} | {i: bytes([b]) for b, i in self.bytes.items()}
        self.spelling = [spelled.get(i, UNKNOWN if model.is_unknown(i) else b"") for i in ids]
        self.score = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.splits_at_spaces = not any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        self.fits: dict[tuple[str, str], bool] = {}
        self.shortened: dict[str, str] = {}
        self.words: dict[str, bytes] = {}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()

    def merge(self, text: str) -> list[str]:
        """Pieces by the definition: merge the best-scored neighbours, the leftmost first, until none form a piece."""
        parts = list(text)
        while len(parts) > 1:
            scored = [(-self.score[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score]
            if not scored:
                break
            k = min(scored)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def neighbours(self, left: str, right: str) -> bool:
        """True if both pieces stay as they are when their text is merged anew; ``left`` may be empty."""
        known = self.fits.get((left, right))
        if known is None:
            if len(self.fits) >= CACHED_WORDS:
                self.fits.clear()
            known = self.fits[left, right] = self.merge(left + right) == [p for p in (left, right) if p]
        return known

    def shorter(self, piece: str) -> str:
        """The longest piece that ``piece`` starts with, other than itself; empty if none."""
        known = self.shortened.get(piece)
        if known is None:
            starts = (piece[:k] for k in range(len(piece) - 1, 0, -1))
            known = self.shortened[piece] = next((start for start in starts if start in self.ids), "")
        return known

    def segment(self, text: str) -> list[str]:
        """Pieces of a text all of whose characters are pieces."""
        # Matches come in the order of their ends, so the longest from each start is the last.
        longest = {last - len(piece): piece for last, piece in self.automaton.iter(text)}
        size, fits, failed, taken, at, left = len(text), self.fits, 0, [], 0, ""
        piece = longest[-1] if text else ""
        while at < size:
            while piece:
                to = at + len(piece)
                if not (failed and failed >> to & 1):
                    good = fits.get((left, piece))
                    if good or (good is None and self.neighbours(left, piece)):
                        break
                piece = self.shorter(piece)
            if piece:
                taken.append(piece)
                at, left = to, piece
                piece = longest.get(at - 1, "")
            else:
                failed |= 1 << at
                piece = taken.pop()
                at -= len(piece)
                left, piece = taken[-1] if taken else "", self.shorter(piece)
        return taken

    def word(self, text: str) -> bytes:
        """Ids of a word as 32-bit integers; characters that are no piece are spelled in bytes."""
        known = self.words.get(text)
        if known is not None:
            return known
        if self.ids.keys() >= set(text):
            ids = [self.ids[p] for p in self.segment(text)]
        else:
            ids = []
            for char, run in groupby(text, key=lambda c: c if c not in self.ids else ""):
                part = "".join(run)
                ids += [self.bytes[b] for b in part.encode("utf-8", "replace")] if char else [self.ids[p] for p in self.segment(part)]
        made = array("i", ids).tobytes()
        if len(text) <= LONGEST_CACHED:
            if len(self.words) >= CACHED_WORDS:
                self.words.clear()
            self.words[text] = made
        return made

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text and the end id; a null text is an empty one."""
        text = self.normalize(text or "")
        # Where no piece has a space after another character, none reaches over the start of a word.
        words = WORD.findall(text) if self.splits_at_spaces else [text]
        found = b"".join(map(self.word, words))
        return np.append(np.frombuffer(found, dtype=np.int32), np.int32(self.end))

    def decode(self, ids: np.ndarray | None) -> str:
        """The text of ids; ids for control have none, and bytes that are no UTF-8 become U+FFFD each."""
        text = b"".join(map(self.spelling.__getitem__, [] if ids is None else ids.tolist())).decode("utf-8", "one mark per byte")
        return text.removeprefix(SPACE).replace(SPACE, " ")


@cache
def codec(file_name: str) -> PieceCodec:
    """The codec of a model file that was added to the Spark application, once per process."""
    return PieceCodec(SparkFiles.get(file_name))


def _share(docs: DataFrame, model_file: str) -> str:
    """Give the model file and this package to the executors; returns the file's name there."""
    ship_package(docs.sparkSession)
    docs.sparkSession.sparkContext.addFile(model_file)
    return os.path.basename(model_file)


def encode(docs: DataFrame, model_file: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with an array of the ids of each whole text, the end id last.

    Null and empty texts have the end id only.  A column named ``ids_col`` is replaced; all
    other columns stay as they are.
    """
    name = _share(docs, model_file)

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        made = [codec(name).encode(t.as_py()) for t in texts]
        ends = np.cumsum([0, *map(len, made)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*made, NO_IDS])))

    return docs.withColumn(ids_col, ids(docs[text_col]))


def decode(docs: DataFrame, model_file: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``docs`` with the text of each array of ids, which is empty for a null array."""
    name = _share(docs, model_file)

    @F.pandas_udf("string")
    def texts(ids: pd.Series) -> pd.Series:
        return pd.Series([codec(name).decode(i) for i in ids], dtype=object)

    return docs.withColumn(text_col, texts(docs[ids_col]))
