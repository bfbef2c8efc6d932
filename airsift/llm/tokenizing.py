"""Fast token ids for many texts, with the tokenizers library."""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Encoding, Tokenizer

#: Pieces of text that one task remembers at most.
REMEMBERED = 600_000

_TOGETHER = 512

#: Pieces whose ids are put in place at once.
_PLACED = 1 << 20

#: Ends of pieces that are tokens of their own after a letter; what special tokens and "'s" are made of is left out.
_ENDS = ",.!?;:%&$*#"

#: The same as a pattern: a letter that stays one when lower-cased, such ends, and the end of the piece.
_LETTER_AND_END = "([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f])([,.!?;:%&$*#]+)( |$)"


def read_tokenizer(path: str | None, name: str) -> str:
    """The tokenizer file's content; without a path, the file ``name`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class Piece(NamedTuple):
    """Token ids of a piece, and each token's first and last character in it (32-bit integers)."""

    ids: bytes
    first: bytes
    last: bytes


class PieceEncoder:
    """Encodes texts piece by piece, each distinct piece once.

    For tokenizers that drop white space and never join letters with
    punctuation, a text's ids are those of its pieces between spaces, one after
    the other. Words repeat, so remembering them saves most of the work.
    Other tokenizers are refused.
    """

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(content)
        self.folds = self._whole("Aa") == self._whole("aa")
        #: Pieces met lately and before: when the first table is full it becomes the second.
        self.ids: tuple[dict[str, bytes], dict[str, bytes]] = {}, {}
        self.pieces: tuple[dict[str, Piece], dict[str, Piece]] = {}, {}
        probe = "Well, it's 12 o'clock.\nA  b (c) d! E%%% f.!? \u0130. \u00c9&&& e\u0301,"
        if self._whole(probe) != self.encode(pa.array([probe]))[0].tobytes():
            raise ValueError("this tokenizer's ids depend on white space between words")

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin and the last one's end; null is an empty text."""
        text = pc.replace_substring(texts.fill_null(""), "\n", " ")
        lists = pc.split_pattern(pc.replace_substring_regex(text, _LETTER_AND_END, r"\1 \2\3"), " ")
        pieces = lists.flatten().dictionary_encode()
        distinct = pieces.dictionary
        if self.folds:
            plain = pc.and_not(pc.string_is_ascii(distinct), pc.match_substring(distinct, "<"))
            distinct = pc.if_else(plain, pc.ascii_lower(distinct), distinct)
        distinct = distinct.dictionary_encode()
        found = self._found(distinct.dictionary.to_numpy(zero_copy_only=False).tolist(), "ids")
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts, known = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(found), np.int32)
        numbers, ids, ends = distinct.indices.to_numpy()[pieces.indices.to_numpy()], [known[:0]], [np.zeros(1, np.int64)]
        for at in range(0, len(numbers), _PLACED):
            number = numbers[at : at + _PLACED]
            size = sizes[number]
            end = np.cumsum(size)
            ids.append(known[np.repeat(starts[number] - end + size, size) + np.arange(end[-1])])
            ends.append(end + ends[-1][-1])
        return np.concatenate(ids), np.concatenate(ends)[np.append(0, np.cumsum(lists.value_lengths().to_numpy()))]

    def spans(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, first and last characters of the text's tokens."""
        pieces = (text or "").replace("\n", " ").split(" ")
        found = self._found(pieces, "pieces")
        begins = np.cumsum(np.fromiter(map(len, pieces), np.int32, len(pieces)) + 1, dtype=np.int32)
        begins = np.concatenate([[0], begins[:-1]]).astype(np.int32)
        shift = np.repeat(begins, np.fromiter((len(f.ids) // 4 for f in found), np.int32, len(found)))
        ids, first, last = (np.frombuffer(b"".join(column), np.int32) for column in zip(*found))
        return ids, first + shift, last + shift

    def _found(self, pieces: list[str], table: str) -> list:
        """What the table says of each piece; it learns those it does not know."""
        lately, before = getattr(self, table)
        if len(lately) > REMEMBERED // 2:
            lately, before = {}, lately
            setattr(self, table, (lately, before))
        missing = {piece for piece in pieces if piece not in lately}
        known = {piece: before[piece] for piece in missing if piece in before}
        lately.update(known)
        self._learn(missing.difference(known), lately, table == "pieces")
        return list(map(lately.__getitem__, pieces))

    def _parts(self, piece: str) -> tuple[str, str]:
        """A piece's word and the punctuation at its end, where the tokenizer keeps them apart.

        It does after a letter, but some letters become a letter and a mark when lower-cased.
        """
        word = piece.rstrip(_ENDS)
        last = word[-1:].lower()
        apart = len(last) == 1 and last < "\u0530" and last.isalpha()
        return (word, piece[len(word) :]) if apart else (piece, "")

    def _learn(self, new: set[str], known: dict, with_spans: bool) -> None:
        if not with_spans:
            known.update(self._encoded_ids(list(new)))
            return
        parts = {piece: self._parts(piece) for piece in new}
        missing = [p for p in {x for pair in parts.values() for x in pair} if p not in known]
        known.update(self._encoded_spans(missing))
        for piece, (word, rest) in parts.items():
            if rest:
                a, b = known[word], known[rest]
                moved = [(np.frombuffer(x, np.int32) + np.int32(len(word))).tobytes() for x in b[1:]]
                known[piece] = Piece(a.ids + b.ids, a.first + moved[0], a.last + moved[1])

    def _together(self, pieces: list[str]) -> Iterator[tuple[list[str], Encoding]]:
        """Groups of pieces with their common encoding."""
        groups = [pieces[i : i + _TOGETHER] for i in range(0, len(pieces), _TOGETHER)]
        yield from zip(groups, self.tokenizer.encode_batch([" ".join(g) for g in groups], add_special_tokens=False))

    def _encoded_ids(self, pieces: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each piece's ids. Pieces of letters alone are one word to the tokenizer, so word numbers tell them apart."""
        rest = [piece for piece in pieces if not piece.isalpha()]
        for group, encoding in self._together([piece for piece in pieces if piece.isalpha()]):
            numbers = np.array(encoding.word_ids, dtype=np.int32)
            cuts = np.flatnonzero(numbers[1:] != numbers[:-1]) + 1
            if len(cuts) != len(group) - 1:
                rest += group
                continue
            packed, begin = np.array(encoding.ids, dtype=np.int32).tobytes(), 0
            for piece, cut in zip(group, [*(4 * cuts).tolist(), len(packed)]):
                yield piece, packed[begin:cut]
                begin = cut
        yield from ((piece, found.ids) for piece, found in self._encoded_spans(rest))

    def _encoded_spans(self, pieces: list[str]) -> Iterator[tuple[str, Piece]]:
        """Each piece's ids and the places of its tokens."""
        for group, encoding in self._together(pieces):
            begins = np.cumsum([0] + [len(p) + 1 for p in group], dtype=np.int32)
            spans = np.array(encoding.offsets, dtype=np.int32).reshape(-1, 2)
            cuts = np.searchsorted(spans[:, 0], begins)
            spans -= np.repeat(begins[:-1], np.diff(cuts))[:, None]
            ids, first, last = (x.astype(np.int32).tobytes() for x in (np.array(encoding.ids), spans[:, 0], spans[:, 1] - 1))
            cuts = (4 * cuts).tolist()
            for piece, a, b in zip(group, cuts[:-1], cuts[1:]):
                yield piece, Piece(ids[a:b], first[a:b], last[a:b])


_encoders: dict[int, PieceEncoder] = {}


def shared_encoder(content: str) -> PieceEncoder:
    """This process's encoder for a tokenizer. Spark's workers outlive tasks, and with them the words they know."""
    key = crc32(content.encode())
    if key not in _encoders:
        _encoders[key] = PieceEncoder(content)
    return _encoders[key]
