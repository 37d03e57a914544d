"""Encoding into subword pieces and decoding, losslessly, with the vocabulary of a piece model.

All pieces sit in one Aho-Corasick automaton.  A single pass over a text follows its output links,
so that at each position every piece ending there may better the best score of that position;
walking back from the end gives the best segmentation (Viterbi).  No piece has a space after
another character, and hardly any joins letters to other signs.  So texts fall apart there, and equal
words are solved once.

Scores are log probabilities under Zipf's law over the order of the vocabulary, since a model made by merges
ranks its pieces but has no probabilities.  Characters without a piece become one piece per byte.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import islice, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # how vocabularies write a space
#: A character spelled in bytes costs more than any piece.
BYTE_SCORE = -30.0
#: Words whose pieces a task remembers; past this it keeps the half met first, which has the common ones.
REMEMBERED = 800_000
LETTER = re.compile(r"[^\W\d_]")

Vocabulary = tuple[tuple[str, bool], ...]


def vocabulary(folder: str | None = None) -> Vocabulary:
    """Each id's piece (with plain spaces) and whether it stands for a single byte.

    Control pieces are empty strings.  ``folder`` defaults to the one that TOKENIZER_DIR names.
    """
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return tuple(
        ("" if model.is_control(i) or model.is_unknown(i) else model.id_to_piece(i).replace(SPACE, " "), model.is_byte(i))
        for i in range(model.vocab_size())
    )


def segment_pattern(pieces: Iterable[str]) -> re.Pattern[str]:
    """Matches parts of a text that no piece reaches across.

    Parts are spaces with the letters, or with the other signs, that follow them.  Letters that a piece joins to
    a sign count as signs, and so do those that a piece joins to such letters.
    """
    pairs = {x for piece in pieces for x in pairwise(piece.lstrip(" "))}
    letters = {x for pair in pairs for x in pair if LETTER.match(x)}
    signs: set[str] = set()
    while joined := {x for a, b in pairs if (a in letters) != (b in letters) for x in (a, b) if x in letters}:
        letters -= joined
        signs |= joined
    letter = rf"[^\W\d_{re.escape(''.join(sorted(signs)))}]"
    return re.compile(rf" *(?:{letter}+|(?:(?!{letter})[^ ])+)| +")


class PieceCoder:
    def __init__(self, pieces: Vocabulary):
        self.automaton = ahocorasick.Automaton()
        self.byte_ids, self.written = [0] * 256, []
        ranked = [i for i, (piece, is_byte) in enumerate(pieces) if piece and not is_byte]
        spread = math.log(sum(1 / r for r in range(1, len(ranked) + 1)))
        rank = {i: r for r, i in enumerate(ranked, 1)}
        for i, (piece, is_byte) in enumerate(pieces):
            if is_byte:
                value = int(piece[3:-1], 16)  # written <0x0A>
                self.byte_ids[value] = i
                self.written.append(bytes([value]))
                continue
            self.written.append(piece.encode())
            if piece and not piece.lstrip(" ").count(" "):
                self.automaton.add_word(piece, (len(piece), i, -math.log(rank[i]) - spread))
        self.automaton.make_automaton()
        self.segments = segment_pattern(self.automaton.keys())
        self.known: dict[str, bytes] = {}

    def _solve(self, segment: str) -> bytes:
        """The ids of the best segmentation, as 32-bit integers."""
        n = len(segment)
        best, back = [0.0] + [-math.inf] * n, [(0, -1)] * (n + 1)
        settled = 0

        def settle(to: int) -> None:
            nonlocal settled
            while settled < to:
                score = best[settled] + BYTE_SCORE
                settled += 1
                if score > best[settled]:
                    best[settled], back[settled] = score, (settled - 1, -1)

        for last, (length, i, own) in self.automaton.iter(segment):
            if settled < last:
                settle(last)
            score = best[last + 1 - length] + own
            if score > best[last + 1]:
                best[last + 1], back[last + 1] = score, (last + 1 - length, i)
        settle(n)
        ids: list[int] = []
        while n:
            at, i = back[n]
            ids += [i] if i >= 0 else [self.byte_ids[x] for x in reversed(segment[at:n].encode())]
            n = at
        return np.array(ids[::-1], np.int32).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Piece ids; a leading space is added, as the vocabulary expects of a first word."""
        if not text:
            return np.zeros(0, np.int32)
        known, segments = self.known, self.segments.findall(" " + text)
        if len(known) > REMEMBERED:
            self.known = known = dict(islice(known.items(), REMEMBERED // 2))
        for segment in set(segments).difference(known):
            known[segment] = self._solve(segment)
        return np.frombuffer(b"".join(map(known.__getitem__, segments)), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The text's UTF-8 bytes."""
        return b"".join(map(self.written.__getitem__, ids.tolist()))[1:]


@lru_cache(maxsize=2)
def _coder(pieces: Vocabulary) -> PieceCoder:
    return PieceCoder(pieces)


def encoded(pieces: Vocabulary, column: str = "text") -> Column:
    """Piece ids of each text; null stays null, an empty text has none."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        coder = _coder(pieces)
        ids = [coder.encode(x.as_py()) if x.is_valid else np.zeros(0, np.int32) for x in texts]
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
        values = pa.array(np.concatenate([*ids, np.zeros(0, np.int32)]))
        missing = pa.array(texts.is_null().to_numpy(zero_copy_only=False)) if texts.null_count else None
        return pa.ListArray.from_arrays(pa.array(offsets), values, mask=missing)

    return encode(F.col(column))


def decoded(pieces: Vocabulary, column: str) -> Column:
    """The text that an array of piece ids stands for; null stays null."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        coder = _coder(pieces)
        return pa.array(
            [coder.decode(x.values.to_numpy()).decode() if x.is_valid else None for x in ids], pa.string()
        )

    return decode(F.col(column))


def piece_encodings(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Each document's piece ids, their number, and whether decoding them gives its text again."""
    pieces = vocabulary(tokenizer_folder)
    ids = docs.select("doc_id", "text", encoded(pieces).alias("piece_ids"))
    return ids.select(
        "doc_id", F.coalesce(F.size("piece_ids"), F.lit(0)).cast("long").alias("n_pieces"), "piece_ids",
        decoded(pieces, "piece_ids").eqNullSafe(F.col("text")).alias("round_trip"),
    )
