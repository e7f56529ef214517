"""Encode and decode whole texts with a byte-pair tokenizer file.

Most words of a text occur again and again, so texts are cut at white space,
each distinct word is encoded once, and its ids are put back at every position
of the word. Every worker process keeps a table of the words it has met, up to
MOST_WORDS; a table shared by all workers would move every word position of
the corpus through a shuffle, several times the size of the texts. Decoding
looks ids up in the table of pieces and puts the pieces back by position.

This needs a tokenizer for which white space only separates words; the
constructor checks the file for that.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paddock.llm.text import Block, column_function, per_block, split_rows

WORDS_PER_CALL = 20_000
MOST_WORDS = 1_000_000
SEPARATOR = "|"


@dataclass(frozen=True)
class Ids:
    """Token ids of some texts, end to end; text i has ids[bounds[i]:bounds[i + 1]]."""
    ids: np.ndarray
    bounds: np.ndarray


def gather(values: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """values[start[i]:start[i] + length[i]] for all i, end to end."""
    ends = np.cumsum(length)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(start - (ends - length), length)]


class WordTokenizer:
    def __init__(self, definition: str):
        spec = json.loads(definition)
        steps = (spec["normalizer"] or {}).get("normalizers", [])
        if not any(s["type"] == "Replace" and s["pattern"] == {"Regex": r"\s+"} for s in steps):
            raise ValueError("this tokenizer keeps white space inside tokens")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.separator_id, = self._encode(SEPARATOR)
        self._forget()

    def _forget(self) -> None:
        """Empty the word table: sorted word hashes, and where each word's ids
        start in ids and how many they are."""
        self.hashes = np.zeros(0, np.uint64)
        self.first = np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encode new words. Many go through the tokenizer in one call, a
        separator between them; words that hold the separator go alone."""
        alone = np.array([SEPARATOR in w for w in words], bool)
        order = np.concatenate([np.flatnonzero(~alone), np.flatnonzero(alone)])
        parts, lengths = [self.ids], []
        plain = [w for w in words if SEPARATOR not in w]
        for lo in range(0, len(plain), WORDS_PER_CALL):
            ids = np.array(self._encode(f" {SEPARATOR} ".join(plain[lo:lo + WORDS_PER_CALL])), np.uint32)
            cuts = np.concatenate([[-1], np.flatnonzero(ids == self.separator_id), [len(ids)]])
            lengths.append(np.diff(cuts) - 1)
            parts.append(ids[ids != self.separator_id])
        for w in words:
            if SEPARATOR in w:
                parts.append(np.array(self._encode(w), np.uint32))
                lengths.append(np.array([len(parts[-1])]))
        length = np.concatenate(lengths).astype(np.int64)
        first = len(self.ids) + np.cumsum(length) - length
        by_hash = np.argsort(hashes[order])
        hashes, first, length = hashes[order][by_hash], first[by_hash], length[by_hash]
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.first = np.insert(self.first, at, first)
        self.length = np.insert(self.length, at, length)
        self.ids = np.concatenate(parts)

    def encode(self, texts: pa.Array) -> Ids:
        """Ids of whole texts, as the tokenizer gives them without special tokens."""
        block = Block(texts)
        start, stop = block.words()
        distinct, example, code = np.unique(block.hashes(start, stop), return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, distinct)
        new = np.append(self.hashes, np.uint64(0))[at] != distinct
        new |= at == len(self.hashes)
        if len(self.hashes) + new.sum() > MOST_WORDS:
            self._forget()
            new[:] = True
        if new.any():
            data = block.data.tobytes()
            self._learn(distinct[new], [data[a:b].decode() for a, b in zip(
                start[example[new]].tolist(), stop[example[new]].tolist())])
        word = np.searchsorted(self.hashes, distinct)[code]
        length = self.length[word]
        before = np.concatenate([[0], np.cumsum(length)])
        return Ids(gather(self.ids, self.first[word], length), before[np.searchsorted(start, block.bounds)])

    @property
    def pieces(self) -> list[str]:
        """The text of every id, in order of ids."""
        if not hasattr(self, "_pieces"):
            size = self.tokenizer.get_vocab_size()
            self._pieces = [self.tokenizer.id_to_token(i) or "" for i in range(size)]
        return self._pieces

    def decode(self, ids: bytes) -> str:
        """Pieces joined by single spaces, special tokens included."""
        pieces = self.pieces
        return " ".join([pieces[i] for i in np.frombuffer(ids, "<u4").tolist()])


@lru_cache(maxsize=4)
def _tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per worker process, whatever number of tasks it runs."""
    return WordTokenizer(definition)


class Bpe:
    """Column functions for one tokenizer file.

    The file is read where the job starts and sent to the workers, which need
    no copy of their own; vocabulary files hold a few megabytes.
    """

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as f:
            definition = f.read()
        WordTokenizer(definition)
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(self, text: Column) -> Column:
        """Ids of the whole text as a binary column: unsigned 32-bit numbers,
        least significant byte first. A null or empty text has no ids."""
        definition = self._definition

        def ids_of(texts: pa.Array) -> pa.Array:
            tokens = _tokenizer(definition.value).encode(texts)
            offsets = pa.py_buffer((4 * tokens.bounds).astype(np.int32))
            ids = pa.py_buffer(tokens.ids.astype("<u4"))
            return pa.Array.from_buffers(pa.binary(), len(texts), [None, offsets, ids])

        return column_function(per_block(ids_of), "binary")(text)

    def round_trip(self, text: Column) -> Column:
        """Struct of the ids of each text and the text that they decode to, both as
        in encode and decode, from one pass of one worker."""
        definition = self._definition

        def both(texts: pa.Array) -> pa.Array:
            tokenizer = _tokenizer(definition.value)
            tokens = tokenizer.encode(texts)
            ids = [tokens.ids[lo:hi].astype("<u4").tobytes() for lo, hi in zip(tokens.bounds[:-1], tokens.bounds[1:])]
            return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(tokenizer.decode, ids), pa.string())],
                                              names=["ids", "text"])

        return column_function(per_block(both), "struct<ids: binary, text: string>")(text)

    def decode(self, ids: Column) -> Column:
        """The text of each row of ids: pieces joined by spaces, as the
        tokenizer decodes them with its special tokens. Null has no ids."""
        definition = self._definition

        def text_of(column: pa.Array) -> pa.Array:
            tokenizer = _tokenizer(definition.value)
            parts = split_rows(pc.fill_null(column.cast(pa.large_binary()), b""))
            return pa.concat_arrays([pa.array(map(tokenizer.decode, part.to_pylist()), pa.string()) for part in parts])

        return column_function(text_of, "string")(ids)


def n_tokens(ids: Column) -> Column:
    """How many ids a binary column of ids holds."""
    return (F.octet_length(ids) / 4).cast("long")
