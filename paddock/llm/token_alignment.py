"""Which tokens of two tokenizers stand for the same pieces of text.

Both tokenizers cut a text into byte ranges. Where both have a boundary, the
text falls into groups, and within a group every token of one side is linked to
every token of the other. A pair of ids that many documents link is a likely
translation, and for each id of the first side the pair in most documents is
the best one.

Pairs are counted like an external sort. Each block of texts writes its records
(pair, document, times) as compressed runs, one for each radix of the first
side's id, sorted by pair. Runs are merged with a heap, which gives the count of
each pair and, as all pairs of an id follow one another, each id's highest
count. The counts then go back along the same runs to the documents. A radix
with many runs is merged in shares first, so neither a frequent id nor a large
corpus gathers more than SHARE_BYTES of runs in a task; what the last merge
holds is bounded by the two vocabularies, not by the corpus.

Defined results: texts that are NULL or empty, or that a tokenizer does not
reproduce byte by byte, have no tokens and so only zeros. Rows that repeat a
doc_id are documents of their own. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pyspark.taskcontext import TaskContext

from paddock.llm.bpe import gather
from paddock.llm.text import split_rows, text_array
from paddock.session import new_run_folder

RADIX = 32
SHARE_BYTES = 16 << 20
BLOCK_BYTES = 4 << 20
# Ids of the second side must be smaller than this; a pair is one number.
SECOND_IDS = 1 << 15

# How byte-level vocabularies of this kind split text before merging bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
RUN = "part int, pairs binary, documents binary, places binary, times binary"


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself
    if it is printable and no space, else the next free one from 256 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteLevelTokens:
    """A byte-level BPE tokenizer file whose ids are in order of their merges."""

    def __init__(self, definition: bytes):
        spec = json.loads(definition)
        special = {t["content"] for t in spec["added_tokens"]}
        byte_of = byte_characters()
        ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("byte level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.pieces = [b""] * (max(ranks.values()) + 1)
        for piece, i in ranks.items():
            self.pieces[i] = piece

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(" " + text), np.int64)


class SentencePieceTokens:
    """A sentencepiece model that puts a space before the text by itself."""

    def __init__(self, definition: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=definition)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.pieces = [bytes([int(n[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", n) else n.replace("▁", " ").encode()
                       for n in names]

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.model.encode(text), np.int64)


class TokenizerPair:
    def __init__(self, first: bytes, second: bytes):
        self.sides = (ByteLevelTokens(first), SentencePieceTokens(second))
        if len(self.sides[1].pieces) > SECOND_IDS:
            raise ValueError(f"the second tokenizer has more than {SECOND_IDS} ids")
        self.lengths = [np.array([len(p) for p in side.pieces]) for side in self.sides]
        # Each id as text, followed by what separates it from the next id.
        self.marked = [np.array([f"{i}{mark}" for i in range(len(side.pieces)) for mark in marks], "S")
                       for side, marks in zip(self.sides, (",|", ",;"))]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both sides; none if one does not reproduce the text."""
        ids = [side.encode(text) for side in self.sides] if text else []
        whole = (" " + text).encode()
        if not ids or any(b"".join([side.pieces[i] for i in found.tolist()]) != whole for side, found in zip(self.sides, ids)):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return ids[0], ids[1]


@lru_cache(maxsize=2)
def _tokenizers(first: bytes, second: bytes) -> TokenizerPair:
    """One pair of tokenizers per worker process."""
    return TokenizerPair(first, second)


def pack(values: np.ndarray) -> bytes:
    return zstandard.compress(values.astype("<i8").tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), "<i8")


@dataclass(frozen=True)
class Records:
    """For each pair and document (its place in the block) that links it: how many times."""
    pair: np.ndarray
    place: np.ndarray
    times: np.ndarray

    def runs(self) -> Iterator[tuple[int, bytes, bytes, bytes, bytes]]:
        part = self.pair // SECOND_IDS % RADIX
        for radix in range(RADIX):
            of_part = np.flatnonzero(part == radix)
            if len(of_part):
                pairs, documents = np.unique(self.pair[of_part], return_counts=True)
                yield radix, pack(pairs), pack(documents), pack(self.place[of_part]), pack(self.times[of_part])


def distinct_in_groups(group: np.ndarray, ids: np.ndarray, n_groups: int) -> tuple[np.ndarray, ...]:
    """Different ids of each group: their group, id and number, and how many each group has."""
    found, times = np.unique(group << 17 | ids, return_counts=True)
    return found >> 17, found & (1 << 17) - 1, times, np.bincount(found >> 17, minlength=n_groups)


def align(texts: list[str], tokenizers: TokenizerPair) -> tuple[dict[str, list], Records]:
    """Counts and group digests of each text, and the records of all of them."""
    encoded = [tokenizers.encode(text) for text in texts]
    n_a, n_b = (np.array([len(e[side]) for e in encoded], np.int64) for side in (0, 1))
    a, b = (np.concatenate([e[side] for e in encoded] or [np.zeros(0, np.int64)]) for side in (0, 1))
    # Both sides cover the same bytes, so their ends can be compared over the whole block.
    end_a, end_b = np.cumsum(tokenizers.lengths[0][a]), np.cumsum(tokenizers.lengths[1][b])
    ends = np.zeros((end_a[-1] if len(end_a) else 0) + 1, np.int8)
    ends[end_a] += 1
    ends[end_b] += 1
    last_a, last_b = ends[end_a] == 2, ends[end_b] == 2
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    place_a = np.repeat(np.arange(len(texts)), n_a)
    place_of_group = place_a[last_a]
    n = len(place_of_group)

    in_a, id_a, times_a, _ = distinct_in_groups(group_a, a, n)
    in_b, id_b, times_b, many_b = distinct_in_groups(group_b, b, n)
    partners = many_b[in_a]
    other = gather(np.arange(len(in_b)), (np.cumsum(many_b) - many_b)[in_a], partners)
    pair = np.repeat(id_a, partners) * SECOND_IDS + id_b[other]
    times = np.repeat(times_a, partners) * times_b[other]
    place = np.repeat(place_of_group[in_a], partners)
    n_links = np.zeros(len(texts), np.int64)
    np.add.at(n_links, place, times)
    order = np.argsort(pair << 32 | place)
    pair, place, times = pair[order], place[order], times[order]
    new = np.flatnonzero(np.diff(pair, prepend=-1) | np.diff(place, prepend=-1)) if len(pair) else np.zeros(0, np.int64)
    records = Records(pair[new], place[new], np.add.reduceat(times, new) if len(new) else times)

    return {"n_a": n_a.tolist(), "n_b": n_b.tolist(), "n_links": n_links.tolist(),
            "n_groups": np.bincount(place_of_group, minlength=len(texts)).tolist(),
            "groups_sha256": list(_group_digests((a, b), (group_a, group_b), (last_a, last_b), n_a + n_b, tokenizers))}, records


def _group_digests(ids, groups, lasts, n_tokens: np.ndarray, tokenizers: TokenizerPair) -> Iterator[str]:
    """SHA-256 of each text's groups written as ids: first side | second side; next group."""
    a, b = ids
    size_a, size_b = np.bincount(groups[0]), np.bincount(groups[1])
    written = np.zeros(len(a) + len(b), tokenizers.marked[0].dtype)
    written[np.arange(len(a)) + (np.cumsum(size_b) - size_b)[groups[0]]] = tokenizers.marked[0][2 * a + lasts[0]]
    written[np.arange(len(b)) + np.cumsum(size_a)[groups[1]]] = tokenizers.marked[1][2 * b + lasts[1]]
    stop = np.cumsum(n_tokens)
    for lo, hi in zip((stop - n_tokens).tolist(), stop.tolist()):
        text = written[lo:hi].tobytes().replace(b"\0", b"")[:-1]
        yield hashlib.sha256(text).hexdigest() if text else ""


def merge(runs: Iterable[tuple[bytes, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs in order and the documents of each, from runs of sorted pairs and their documents."""
    streams = [zip(unpack(pairs).tolist(), unpack(documents).tolist()) for pairs, documents in runs]
    totals = [(pair, sum(map(itemgetter(1), same))) for pair, same in groupby(heapq.merge(*streams), itemgetter(0))]
    pairs, documents = np.array(totals, np.int64).reshape(-1, 2).T
    return pairs, documents


def is_best(pairs: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Whether each of the sorted pairs is in as many documents as any other pair of its first id."""
    first = np.flatnonzero(np.diff(pairs // SECOND_IDS, prepend=-1))
    return documents == np.repeat(np.maximum.reduceat(documents, first), np.diff(first, append=len(pairs)))


def _merge_share(key: tuple, runs: pa.Table) -> pa.Table:
    pairs, documents = merge(zip(runs["pairs"].to_pylist(), runs["documents"].to_pylist()))
    return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "pairs": [pack(pairs)], "documents": [pack(documents)]})


def _contribute(key: tuple, runs: pa.Table, totals: pa.Table) -> pa.Table:
    """For each run, what its pairs add to each document of its block."""
    pairs, counts = (unpack(totals[c][0].as_py()) for c in ("pairs", "documents"))
    best = is_best(pairs, counts)
    out = []
    for run in runs.select(["block", "pairs", "documents", "places", "times"]).to_batches(max_chunksize=1):
        block, *columns = (column[0].as_py() for column in run.columns)
        run_pairs, documents, place, times = map(unpack, columns)
        at = np.repeat(np.searchsorted(pairs, run_pairs), documents)
        n_best, count_sum = np.zeros((2, int(place.max()) + 1), np.int64)
        np.add.at(n_best, place, times * best[at])
        np.add.at(count_sum, place, times * counts[at])
        out.append((block, pack(n_best), pack(count_sum)))
    return pa.table(dict(zip(("block", "n_best", "count_sum"), map(list, zip(*out)))))


def _finish(key: tuple, documents: pa.Table, added: pa.Table) -> pa.Table:
    """The documents of a block with the sums of what the runs add to them."""
    place = documents["place"].to_numpy()
    out = documents.drop_columns(["block", "place"])
    for name in ("n_best", "count_sum"):
        total = np.zeros(int(place.max()) + 1, np.int64)
        for data in added[name].to_pylist():
            values = unpack(data)
            total[:len(values)] += values
        out = out.append_column(name, pa.array(total[place]))
    return out


def align_documents(docs: DataFrame, first_path: str, second_path: str) -> DataFrame:
    """Per document: tokens of both sides (n_a, n_b), n_groups, n_links, groups_sha256,
    n_best (links whose pair is a best one) and count_sum (documents of the pair,
    summed over links). first_path names a byte-level BPE tokenizer file, second_path
    a sentencepiece model; both are read where the job starts and sent to the workers."""
    spark = docs.sparkSession
    files = []
    for path in (first_path, second_path):
        with open(path, "rb") as f:
            files.append(f.read())
    definitions = spark.sparkContext.broadcast(tuple(files))
    written_as = StructType.fromDDL(f"block long, place long, {DOCUMENT}, {RUN}")
    run_names, schema = StructType.fromDDL(RUN).names, to_arrow_schema(written_as)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers(*definitions.value)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            at = 0
            for texts in split_rows(text_array(batch["text"]), BLOCK_BYTES):
                if len(texts):
                    counts, records = align(texts.to_pylist(), tokenizers)
                    rows = [{"block": block, "place": i, "doc_id": doc_id, **dict(zip(counts, values))} for i, (doc_id, values)
                            in enumerate(zip(batch["doc_id"].slice(at, len(texts)).to_pylist(), zip(*counts.values())))]
                    rows += [{"block": block, **dict(zip(run_names, run))} for run in records.runs()]
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    at += len(texts)
                    block += 1

    path = new_run_folder(spark, "alignment")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(blocks, written_as).write.parquet(path)
    written = spark.read.parquet(path)
    documents = written.where("part is null").select("block", "place", *StructType.fromDDL(DOCUMENT).names)

    # At most RADIX rows: into how many shares each part's runs go.
    sizes = written.where("part is not null").groupBy("part").agg(F.sum(F.octet_length("places") + F.octet_length("pairs"))).collect()
    shares = F.element_at(F.create_map(*[F.lit(x) for part, size in sizes for x in (part, size // SHARE_BYTES + 1)])
                          if sizes else F.create_map(F.lit(0), F.lit(1)), F.col("part"))
    runs = written.where("part is not null").withColumn("share", F.pmod(F.xxhash64("block"), shares))
    merged = "part int, pairs binary, documents binary"
    totals = (runs.select("part", "share", "pairs", "documents").groupBy("part", "share").applyInArrow(_merge_share, merged)
              .groupBy("part").applyInArrow(_merge_share, merged)
              .withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), shares.cast("long") - 1))))
    added = (runs.select("part", "share", "block", "pairs", "documents", "places", "times").groupBy("part", "share")
             .cogroup(totals.groupBy("part", "share")).applyInArrow(_contribute, "block long, n_best binary, count_sum binary"))
    return (documents.groupBy("block").cogroup(added.groupBy("block"))
            .applyInArrow(_finish, f"{DOCUMENT}, n_best long, count_sum long"))
