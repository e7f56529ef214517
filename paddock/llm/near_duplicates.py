"""Near-duplicate documents by one-permutation MinHash.

A document is the set of its distinct 5-word shingles. One hash per shingle
fills all bins of a signature: the top bits choose the bin, the smallest hash
in a bin is its value, and an empty bin takes the value of a bin chosen by a
hash of the empty bin's number, so that two sets agree in a bin as often as
they overlap. Bins are read in bands; documents that agree in a band share a
bucket.

Documents with equal sets are treated as one. In each bucket every document is
compared with a hub, the smallest. The hub then leaves the bucket, links join
documents to groups, and buckets that hold several groups go on with more hubs
from each side, until every two members of a bucket were compared or are in the
same group. Large groups of copies thus need few comparisons, and none of their
members is left out. Each pair is confirmed on full sets before it counts.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.components import smallest_linked
from paddock.llm.text import BASE, LOWER_CODES, Block, column_function, mix, per_block, windows
from paddock.operators.sizing import broadcast_if_small
from paddock.session import free_shuffles, scratch_root

WIDTH = 5
# A pair that is 80 % alike agrees in no band with a chance of 2 in 10,000, one at
# 85 % with 1 in a million; unlike texts rarely meet. Bands read most of the bins.
BANDS = 36
BAND_BINS = 7
BINS = 256
TRIES = 64
#: Ids of documents that are sent to every task, at most; 8 bytes each.
SMALL = 200_000
#: Two bits of every bin, so many bins in a 64-bit number.
CODES = 32
#: A pair that is just alike enough has so many standard deviations to spare; one in
#: 3 million has a signature that says otherwise.
DEVIATIONS = 5


def shingle_sets(texts: pa.Array, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every distinct shingle, by row and then hash.

    A text with fewer than width words has its whole word sequence as its one
    shingle; a text without words has none.
    """
    block = Block(texts)
    start, stop = block.words()
    row = block.row_of(start)
    hashes = block.hashes(start, stop, LOWER_CODES)
    shingles, whole = windows(hashes, row, width)
    count = np.bincount(row, minlength=block.rows)
    first = np.cumsum(count) - count
    short = np.flatnonzero((count > 0) & (count < width))
    single = count[short].astype(np.uint64)
    for k in range(width - 1):
        more = count[short] > k
        at = np.minimum(first[short] + k, max(len(hashes) - 1, 0))
        single = np.where(more, single * BASE + hashes[at], single) if len(short) else single
    row = np.concatenate([row[:len(shingles)][whole], short])
    shingles = np.concatenate([shingles[whole], mix(single)])
    order = np.lexsort((shingles, row))
    row, shingles = row[order], shingles[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (shingles[1:] != shingles[:-1])
    return row[new], shingles[new]


def signatures(row: np.ndarray, shingles: np.ndarray, rows: int) -> np.ndarray:
    """A rows x BINS table of MinHash values; rows without shingles stay 0."""
    out = np.zeros((rows, BINS), np.uint64)
    filled = np.zeros((rows, BINS), bool)
    bins = (shingles >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    first = np.ones(len(row), bool)
    first[1:] = (row[1:] != row[:-1]) | (bins[1:] != bins[:-1])
    out[row[first], bins[first]] = shingles[first]
    filled[row[first], bins[first]] = True
    r, b = np.nonzero(~filled & filled.any(1)[:, None])
    for attempt in range(1, TRIES + BINS + 1):
        if not len(r):
            break
        if attempt <= TRIES:
            source = (mix((b * 1024 + attempt).astype(np.uint64)) % np.uint64(BINS)).astype(np.int64)
        else:
            source = (b + attempt - TRIES) % BINS
        found = filled[r, source]
        out[r[found], b[found]] = out[r[found], source[found]]
        r, b = r[~found], b[~found]
    return out


def _sketch(texts: pa.Array) -> pa.Array:
    row, shingles = shingle_sets(texts)
    rows = len(texts)
    size = np.bincount(row, minlength=rows)
    bounds = np.concatenate([[0], np.cumsum(size)])

    def total(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
        return (sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)

    bins = signatures(row, shingles, rows)
    places = np.arange(0, 2 * CODES, 2, dtype=np.uint64)
    codes = np.bitwise_or.reduce((bins.reshape(rows, BINS // CODES, CODES) & np.uint64(3)) << places, axis=2)
    table = bins[:, :BANDS * BAND_BINS].reshape(rows, BANDS, BAND_BINS)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (rows, BANDS))
    for k in range(BAND_BINS):
        keys = mix(keys * BASE + table[:, :, k])

    def lists(values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * values.shape[1]),
                                        pa.array(values.reshape(-1).view(np.int64)))

    return pa.StructArray.from_arrays(
        [pa.array(size.astype(np.int64)), pa.array(total(mix(shingles))), pa.array(total(mix(shingles ^ BASE))),
         lists(keys), lists(codes)], names=["n", "set_a", "set_b", "bands", "codes"])


def sketch(text: Column) -> Column:
    """Struct of n (distinct shingles), set_a and set_b (a 128-bit hash of the
    set), the band keys and codes, two bits of each bin."""
    kind = "struct<n: long, set_a: long, set_b: long, bands: array<long>, codes: array<long>>"
    return column_function(per_block(_sketch), kind)(text)


def may_be_alike(a: str, b: str, n: str, percent: int) -> Column:
    """Whether codes a and b agree in about as many bins as those of sets that are
    percent alike, the smaller of n shingles. Small sets fill few bins, whose
    values then stand for others too, so more is left to chance."""
    def unlike(i: int) -> Column:
        x = F.col(a)[i].bitwiseXOR(F.col(b)[i])
        return F.bit_count(x.bitwiseOR(F.shiftright(x, 1)).bitwiseAND(F.lit(0x5555555555555555)))

    agree = percent / 100 + (1 - percent / 100) / 4
    filled = F.expr(f"{BINS}D * {n} / ({n} + {BINS})")
    least = F.lit(agree) - DEVIATIONS * F.sqrt(F.lit(agree * (1 - agree)) / filled)
    return F.lit(BINS) - reduce(Column.__add__, map(unlike, range(BINS // CODES))) >= BINS * least


def shingles_of(text: Column) -> Column:
    """The sorted distinct shingle hashes of a text as 8-byte numbers."""
    def packed(texts: pa.Array) -> pa.Array:
        row, shingles = shingle_sets(texts)
        bounds = np.searchsorted(row, np.arange(len(texts) + 1)) * 8
        return pa.Array.from_buffers(pa.binary(), len(texts), [
            None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(shingles)])
    return column_function(per_block(packed), "binary")(text)


def shared_shingles(a: Column, b: Column) -> Column:
    """Size of the intersection of two packed shingle sets."""
    def shared(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), True))
                         for x, y in zip(left.to_pylist(), right.to_pylist())], pa.int64())
    return column_function(shared, "long")(a, b)


def confirm(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets overlap by at least percent of their union."""
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct().checkpoint()
    sets = (docs.select("doc_id", "text").join(broadcast_if_small(wanted, SMALL), "doc_id", "left_semi")
            .select("doc_id", shingles_of(F.col("text")).alias("shingles")).checkpoint())
    both = (pairs.join(sets.toDF("b", "set_b"), "b").join(sets.toDF("a", "set_a"), "a")
            .select("a", "b", shared_shingles(F.col("set_a"), F.col("set_b")).alias("both"),
                    (F.expr("octet_length(set_a) + octet_length(set_b)") / 8).cast("long").alias("sum")))
    return both.where(100 * F.col("both") >= percent * (F.col("sum") - F.col("both"))).select("a", "b")


def similar_groups(docs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame | None:
    """item and root of the documents that confirmed links join, as in smallest_linked.

    sketches: doc_id, n, bands and codes, one row per set. None if nothing shares a bucket.
    """
    buckets = sketches.select("doc_id", "n", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("bucket")
    members = (buckets.join(shared, "bucket", "left_semi").join(sketches.select("doc_id", "codes"), "doc_id")
               .withColumn("group", F.col("doc_id")).checkpoint())
    links = tried = groups = None
    slots = 1
    while True:
        mixed = (members.groupBy("bucket").agg(F.min("group").alias("least"), F.max("group").alias("most"))
                 .where("least < most").select("bucket", "least"))
        side = F.when(F.col("group") == F.col("least"), 1).otherwise(-1)
        members = (members.join(mixed, "bucket")
                   .select("bucket", "doc_id", "n", "codes", "group",
                           (side * F.pmod(F.xxhash64("doc_id"), F.lit(slots))).alias("slot")).checkpoint())
        if members.isEmpty():
            return groups
        hubs = (members.groupBy("bucket", "slot").agg(F.min(F.struct("doc_id", "n", "group", "codes")).alias("hub"))
                .select("bucket", "hub").checkpoint())
        close = (F.expr(f"100 * least(n, hub.n) >= {percent} * greatest(n, hub.n)")
                 & may_be_alike("codes", "hub.codes", "least(n, hub.n)", percent))
        pairs = (members.join(hubs, "bucket").where(F.col("group") != F.col("hub.group")).where(close)
                 .select(F.least("doc_id", "hub.doc_id").alias("a"), F.greatest("doc_id", "hub.doc_id").alias("b"))
                 .distinct())
        pairs = (pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti")).checkpoint()
        tried = pairs if tried is None else tried.union(pairs)
        found = confirm(pairs, docs, percent).checkpoint()
        if groups is None or not found.isEmpty():
            links = found if links is None else links.union(found)
            groups = smallest_linked(links)
        members = (members.join(hubs.select("bucket", F.col("hub.doc_id").alias("doc_id")), ["bucket", "doc_id"], "left_anti")
                   .join(groups.withColumnRenamed("item", "doc_id"), "doc_id", "left")
                   .select("bucket", "doc_id", "n", "codes", F.coalesce("root", "doc_id").alias("group")).checkpoint())
        free_shuffles(docs.sparkSession)
        slots *= 16


def group_documents(docs: DataFrame, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Documents are linked when their sets share at least percent of their
    union; component_id is the smallest doc_id that links reach. A null or
    empty text has no shingles and is linked with nothing, not even with
    another empty one. doc_id must be unique; only doc_id and text are used.
    """
    scratch_root(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    sketches = docs.select("doc_id", sketch(F.col("text")).alias("s")).select("doc_id", "s.*").checkpoint()
    same = ["n", "set_a", "set_b"]
    sets = sketches.where("n > 0").groupBy(*same).agg(F.min("doc_id").alias("first"))
    firsts = sketches.join(sets.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    groups = similar_groups(docs, firsts.select("doc_id", "n", "bands", "codes"), percent)
    ids = sketches.select("doc_id", *same)
    grouped = ids.join(sets, same, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("first", "doc_id").alias("first"))
    if groups is None:
        return grouped.withColumnRenamed("first", "component_id")
    return (grouped.join(groups.withColumnRenamed("item", "first"), "first", "left")
            .select("doc_id", "n_shingles", F.coalesce("root", "first").alias("component_id")))
