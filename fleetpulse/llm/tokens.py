"""Token ids of whole texts, by a public tokenizer file and the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import unicodedata
import zlib
from array import array
from collections.abc import Callable, Iterable
from contextlib import suppress
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from fleetpulse.llm.words import text_batches

#: Memory that a Python worker gives to each half of its cache of words.
CACHE_BYTES = 96 << 20
#: Longer words and parts of words are rarely met again and are not kept.
CACHED_LENGTH = 100
_ENTRY_BYTES = 200  # of an entry besides its text and ids
#: Below this character, folding to lower case gives the same text in Python as in the library.
_PLAIN_BELOW = "ɐ"


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_characters() -> dict[int, str]:
    """The printable character by which byte-level vocabularies write each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordCache(dict):
    """Ids of words, which ``find`` gives when a word is first looked up.

    A full cache becomes the older half and a new one is begun, into which words
    that are met again are taken over. So frequent words stay, however many rare
    ones come between.
    """

    def __init__(self, find: Callable[[bytes], bytes]) -> None:
        self.find, self.older, self.used = find, {}, 0

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.find(word)
        if len(word) <= CACHED_LENGTH:
            self.used += len(word) + len(ids) + _ENTRY_BYTES
            if self.used > CACHE_BYTES:
                self.older, self.used = dict(self), 0
                self.clear()
            self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts as the library does when it adds no special tokens; a string that spells one gives its id.

    Where the tokenizer drops white space, the ids of a text are those of its
    words in order. Each distinct word is then encoded once per worker, which is
    many times faster than encoding texts. Other tokenizers get whole texts, and so
    does this one where a text contains the string of an added token.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        steps = [s["type"] for s in (spec.get("normalizer") or {}).get("normalizers", [])]
        cuts = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
        self.by_word = (
            steps == ["NFC", "Replace", "Lowercase"]
            and [c["type"] for c in cuts] == ["Split", "ByteLevel"]
            and (cuts[0]["behavior"], cuts[0]["invert"]) == ("Removed", True)
            and not cuts[1]["add_prefix_space"]
            and "(?" not in cuts[0]["pattern"]["Regex"]  # without look-around, a piece by itself is cut no further
        )
        added = spec.get("added_tokens") or []
        self.added = [t["content"] for t in added]
        self.by_word &= not any(t["normalized"] for t in added)  # those are looked for in the normalized text
        if self.by_word:
            self.pieces = regex.compile(cuts[0]["pattern"]["Regex"]).findall
            self.model = self.tokenizer.model
        self.bytes = _byte_characters()
        self.words = WordCache(self._word)

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if not self.by_word or any(token in text for token in self.added):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        with suppress(UnicodeEncodeError):
            text.encode("latin-1")  # such a text is in normal form already
            text = text.lower()
        return b"".join(map(self.words.__getitem__, text.encode().split()))

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        if not text.isascii():
            if max(text) >= _PLAIN_BELOW:
                return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
            text = unicodedata.normalize("NFC", text)
        text = text.lower()
        pieces = [text] if text.isalpha() else self.pieces(text)  # letters alone are one piece
        if len(pieces) == 1:
            return self._piece(pieces[0])
        return b"".join([self.words[piece.encode()] for piece in pieces])

    def _piece(self, piece: str) -> bytes:
        spelled = piece if piece.isascii() and piece.isprintable() else piece.encode().decode("latin-1").translate(self.bytes)
        return array("I", [t.id for t in self.model.tokenize(spelled)]).tobytes()


@lru_cache(maxsize=4)
def text_encoder(path: str) -> TextEncoder:
    return TextEncoder(path)


def encoded_batches(batches: Iterable[pa.RecordBatch], path: str, end_id: int):
    """``(rows, ids of each row)`` for slices of batches whose column ``text`` holds the texts.

    Each text's ids are followed by ``end_id``; a null text has only that.
    """
    encoder, end = text_encoder(path), np.array([end_id], "<u4").tobytes()
    for batch in batches:
        done = 0
        for texts in text_batches(batch.column("text")):
            yield batch.slice(done, len(texts)), [encoder.encode(t or "") + end for t in texts.to_pylist()]
            done += len(texts)


def list_array(rows: list[bytes]) -> pa.Array:
    """Rows of little-endian 32-bit ids as an Arrow column of integer lists."""
    ends = np.cumsum([0, *(len(r) // 4 for r in rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(rows))]))


@F.arrow_udf(T.LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """CRC-32 of each list's ids as little-endian unsigned 32-bit integers; 0 for none."""
    values = ids.values.cast(pa.int32()).to_numpy(zero_copy_only=False).astype("<u4", copy=False)
    ends = ids.offsets.to_numpy()
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:], strict=False)], pa.int64())
