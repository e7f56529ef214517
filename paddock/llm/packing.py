"""Training sequences by power-of-two decomposition.

A document of n tokens is cut into pieces whose lengths are the powers of two
that add up to n, with the longest allowed length repeated: 10,000 tokens at
most 4,096 long give 4096 + 4096 + 1024 + 512 + 256 + 16. Each piece is a
sequence of its own, so no sequence crosses documents and none needs padding;
a batch is drawn from one length. No step compares documents, so nothing is
shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.bpe import n_tokens


def pack(tokens: DataFrame, max_length: int = 4096) -> DataFrame:
    """Pieces of every document in tokens (doc_id, ids as a binary column).

    Returns doc_id, start (tokens of the document before the piece), length,
    ids of the piece, doc_tokens, sequence_id (unique) and offset (the place
    in the sequence, always 0). Null or empty ids give no piece. max_length
    must be a power of two. A repeated doc_id is packed once per row.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    lower = ", ".join(f"{1 << k}L" for k in reversed(range(max_length.bit_length() - 1)))
    whole = f"""if(doc_tokens >= {max_length},
        transform(sequence(0L, doc_tokens div {max_length} - 1),
                  i -> struct(i * {max_length} as start, {max_length}L as length)),
        array())"""
    rest = f"""transform(filter(array({lower}), p -> (doc_tokens & p) > 0),
        p -> struct(doc_tokens - doc_tokens % (2 * p) as start, p as length))""" if lower else "array()"
    return (tokens.select("doc_id", "ids")
            .withColumn("doc_tokens", n_tokens(F.col("ids")))
            .select("doc_id", "ids", "doc_tokens", F.explode(F.expr(f"concat({whole}, {rest})")).alias("p"))
            .select("doc_id", "p.start", "p.length",
                    F.expr("substring(ids, cast(4 * p.start + 1 as int), cast(4 * p.length as int))")
                    .alias("ids"),
                    "doc_tokens", F.monotonically_increasing_id().alias("sequence_id"),
                    F.lit(0).cast("long").alias("offset")))
