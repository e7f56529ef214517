"""Remove passages that an earlier document already has.

A passage repeats if 13 consecutive words also stand in a document with a
smaller id. An FM-index finds such passages, but one index of the whole corpus
fits no machine, and searching every document in every shard of it would cost
the square of the corpus. So text is routed: each window of 13 words has an
anchor, the smallest hash among its 7-word groups, and equal windows have
equal anchors. Anchors seen in one document only are set aside at once; runs
of windows around the others go to the shard of their anchor, equal runs only
once. Where very many documents share an anchor, the windows themselves choose
the shards, so no shard has to take all of them. Each shard builds its index,
streams its runs through it, and reports for each window the first document
that has it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.bpe import gather
from paddock.llm.fm_index import FmIndex
from paddock.llm.text import Block, column_function, covered, per_block, split_rows, text_array, windows
from paddock.session import scratch_root

# Longer groups are rarely shared by chance, shorter ones give fewer anchors.
GROUP = 7


class Passages:
    """The words of some texts and the anchors of their windows."""

    def __init__(self, texts: pa.Array, width: int):
        self.block = Block(texts)
        self.start, self.stop = self.block.words()
        self.row = self.block.row_of(self.start)
        self.words = self.block.hashes(self.start, self.stop)
        self.window, self.whole = windows(self.words, self.row, width)
        groups = windows(self.words, self.row, GROUP)[0]
        anchor = groups[:len(self.window)].copy()
        for k in range(1, width - GROUP + 1):
            np.minimum(anchor, groups[k:k + len(anchor)], out=anchor)
        self.anchor = anchor
        self.first = np.searchsorted(self.start, self.block.bounds)

    def runs(self, key: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First window and number of windows of every run with one key in one text."""
        new, row = np.ones(len(key), bool), self.row[:len(key)]
        new[1:] = (key[1:] != key[:-1]) | (row[1:] != row[:-1]) | ~wanted[:-1]
        begin = np.flatnonzero(new & wanted)
        last = np.ones(len(key), bool)
        last[:-1] = new[1:] | ~wanted[1:]
        return begin, np.flatnonzero(last & wanted) - begin + 1


def _lists(values: pa.Array, row: np.ndarray, rows: int) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(rows + 1)).astype(np.int32)), values)


def anchors(text: Column, width: int) -> Column:
    """The anchors of a text's windows, each at least once."""
    def found(texts: pa.Array) -> pa.Array:
        p = Passages(texts, width)
        begin, _ = p.runs(p.anchor, p.whole)
        return _lists(pa.array(p.anchor[begin].view(np.int64)), p.row[begin], len(texts))
    return column_function(per_block(found), "array<long>")(text)


_RUN = pa.struct([("start", pa.int32()), ("key", pa.int64()), ("run", pa.int64()), ("words", pa.binary())])


def runs_to_search(text: Column, shared: Column, crowded: Column, width: int, with_words: bool) -> Column:
    """Runs of windows whose anchor is shared: start (word number), key of the
    shard, run (hash of the words) and, if asked for, words as 8-byte hashes."""
    def found(texts: pa.Array, shared: pa.Array, crowded: pa.Array) -> pa.Array:
        out, lo = [], 0
        for part in split_rows(text_array(texts)):
            p = Passages(part, width)
            near, many = (np.sort(c.slice(lo, len(part)).flatten().to_numpy(zero_copy_only=False).view(np.uint64))
                          for c in (shared, crowded))
            lo += len(part)
            key = np.where(np.isin(p.anchor, many), p.window, p.anchor)
            begin, count = p.runs(key, p.whole & np.isin(p.anchor, near))
            length = count + width - 1
            words = gather(p.words, begin, length)
            ends = np.cumsum(length)
            mixed = np.concatenate([np.zeros(1, np.uint64), np.cumsum(
                gather(p.window, begin, count) * (2 * gather(np.arange(len(p.window)), begin, count) -
                                                  2 * np.repeat(begin, count) + 1).astype(np.uint64), dtype=np.uint64)])
            to = np.cumsum(count)
            offsets = np.concatenate([[0], 8 * ends]).astype(np.int32)
            payload = pa.Array.from_buffers(pa.binary(), len(begin), [
                None, pa.py_buffer(offsets), pa.py_buffer(words)]) if with_words else pa.nulls(len(begin), pa.binary())
            out.append(_lists(pa.StructArray.from_arrays(
                [pa.array((begin - p.first[p.row[begin]]).astype(np.int32)), pa.array(key[begin].view(np.int64)),
                 pa.array((mixed[to] - mixed[to - count]).view(np.int64)), payload], fields=list(_RUN)),
                p.row[begin], len(part)))
        return pa.concat_arrays(out)
    return column_function(found, "array<struct<start: int, key: long, run: long, words: binary>>")(text, shared, crowded)


def search_shard(table: pa.Table, width: int) -> pa.Table:
    """For every run (key, run, words, doc_id), the first document of each window."""
    words = table["words"].combine_chunks()
    length = np.diff(np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1]) // 8
    flat = np.frombuffer(b"".join(words.to_pylist()), np.uint64)
    number = np.unique(flat, return_inverse=True)[1] + 1
    ends = np.cumsum(length)
    place = np.arange(len(flat)) + np.repeat(np.arange(len(length)), length)
    sequence = np.zeros(len(flat) + len(length), np.int64)
    sequence[place] = number
    count = length - width + 1
    start = gather(np.arange(len(sequence)), ends - length + np.arange(len(length)), count)
    doc = np.repeat(table["doc_id"].to_numpy(), count)
    low, _ = FmIndex(sequence, width).search(sequence, start, width)
    first = np.full(len(sequence), np.iinfo(np.int64).max)
    np.minimum.at(first, low, doc)
    offsets = pa.array(np.concatenate([[0], np.cumsum(count)]).astype(np.int32))
    return pa.table({"key": table["key"], "run": table["run"],
                     "firsts": pa.ListArray.from_arrays(offsets, pa.array(first[low]))})


def without_windows(text: Column, windows_: Column, width: int) -> Column:
    """Struct of n_words, n_removed and kept (the words left, one space apart)
    of a text without the words of the given windows."""
    def cut(texts: pa.Array, starts: pa.Array) -> pa.Array:
        out, lo = [], 0
        for part in split_rows(text_array(texts)):
            own = starts.slice(lo, len(part))
            lo += len(part)
            block = Block(part)
            start, stop = block.words()
            first = np.searchsorted(start, block.bounds)
            size = np.nan_to_num(own.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
            at = own.flatten().to_numpy(zero_copy_only=False) + np.repeat(first[:-1], size)
            keep = ~covered(at.astype(np.int64), width, len(start))
            words_before = np.concatenate([[0], np.cumsum(keep)])[first]
            length = (stop - start)[keep] + 1
            data = gather(np.append(block.data, np.uint8(32)), start[keep], length)
            ends = np.cumsum(length)
            data[ends - 1] = 32
            bytes_before = np.concatenate([[0], ends])[words_before]
            texts_ = [data[a:max(a, b - 1)].tobytes().decode() for a, b in zip(bytes_before[:-1], bytes_before[1:])]
            out.append(pa.StructArray.from_arrays(
                [pa.array(np.diff(first)), pa.array(np.diff(first) - np.diff(words_before)), pa.array(texts_, pa.string())],
                names=["n_words", "n_removed", "kept"]))
        return pa.concat_arrays(out)
    return column_function(cut, "struct<n_words: long, n_removed: long, kept: string>")(text, windows_)


def remove_repeats(docs: DataFrame, width: int = 13, crowd: int = 1000, shard_words: int = 400_000) -> DataFrame:
    """doc_id, n_words, n_removed and kept text of every document.

    A word goes if it lies in width consecutive words that also stand in a
    document with a smaller doc_id, judged on the texts as given. Words are
    compared as they are. A null or empty text has no words. doc_id must be
    unique and not null. An anchor in more than crowd documents is split over
    the shards; a shard takes about shard_words words.
    """
    scratch_root(docs.sparkSession)
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    found = docs.select("doc_id", F.explode(anchors(F.col("text"), width)).alias("anchor"))
    shared = (found.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"),
                                          F.count(F.lit(1)).alias("rows"))
              .where("a < b").select("anchor", (F.col("rows") > crowd).alias("crowded")).checkpoint())
    own = (found.join(shared, "anchor").groupBy("doc_id")
           .agg(F.collect_set("anchor").alias("shared"),
                F.collect_set(F.when(F.col("crowded"), F.col("anchor"))).alias("crowded")).checkpoint())

    def runs(with_words: bool) -> DataFrame:
        return (docs.join(own, "doc_id")
                .select("doc_id", F.explode(runs_to_search(
                    F.col("text"), F.col("shared"), F.col("crowded"), width, with_words)).alias("r"))
                .select("doc_id", "r.*"))

    distinct = runs(True).groupBy("key", "run").agg(F.min("doc_id").alias("doc_id"), F.first("words").alias("words")).checkpoint()
    total = distinct.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    shards = max(1, total // 8 // shard_words + 1)
    firsts = (distinct.groupBy(F.pmod("key", F.lit(shards)))
              .applyInArrow(lambda t: search_shard(t, width), "key long, run long, firsts array<long>"))
    repeated = (runs(False).drop("words").join(firsts, ["key", "run"])
                .select("doc_id", F.expr("""transform(filter(transform(firsts, (f, i) -> struct(f, start + i as at)),
                    x -> x.f < doc_id), x -> x.at)""").alias("at"))
                .where("size(at) > 0").groupBy("doc_id").agg(F.flatten(F.collect_list("at")).alias("at")))
    return (docs.join(repeated, "doc_id", "left")
            .select("doc_id", without_windows(F.col("text"), F.coalesce("at", F.expr("cast(array() as array<int>)")), width).alias("r"))
            .select("doc_id", "r.*"))
