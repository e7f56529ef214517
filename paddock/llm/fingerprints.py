"""Order-independent document fingerprints that can be updated in place.

A text is a multiset of paragraphs (its lines, cut further at sentence ends).
Each paragraph hashes to a wide vector of 64 counters holding 0 or 1, and the
fingerprint is their sum, each counter modulo 2**31. Adding or removing a
paragraph adds or subtracts its vector, and the order of paragraphs does not
matter. Two counters share one 64-bit number; 2**31 paragraphs do not fit a
text, so no sum runs into its neighbour. The same vectors also estimate how
many paragraphs two texts share, as the cosine of the counters around their
means.

Everything here is a DataFrame operation on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import scratch_root

CELLS = 32
COUNTER = (1 << 31) - 1
PARAGRAPH_END = r"\n+|(?<=[.!?]) "


def paragraph_hashes(text: Column) -> Column:
    """One hash for each paragraph of a text; none if it is null or empty."""
    pieces = F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END)
    return F.transform(F.filter(pieces, lambda p: p != ""), lambda p: F.xxhash64(p))


def counters(paragraph: Column) -> Column:
    """Aggregate of paragraph hashes (null: none) to a fingerprint: the number
    of paragraphs, then CELLS numbers with two counters each."""
    pair = F.lit((1 << 32) | 1)
    sums = [F.sum(F.call_function("shiftrightunsigned", paragraph, F.lit(i)).bitwiseAND(pair)) for i in range(CELLS)]
    return F.array(F.count(paragraph), *[F.coalesce(s, F.lit(0).cast("long")) for s in sums])


def fingerprint(docs: DataFrame, *keys: str) -> DataFrame:
    """The fingerprint of every document, by doc_id and any further key columns.
    Rows with the same keys add up."""
    return (docs.select("doc_id", *keys, F.explode_outer(paragraph_hashes(F.col("text"))).alias("h"))
            .groupBy("doc_id", *keys).agg(counters(F.col("h")).alias("fingerprint")))


def insert(fingerprint_: Column, paragraphs: Column) -> Column:
    """The fingerprint after paragraphs, given by their own fingerprint, are added."""
    return F.zip_with(fingerprint_, paragraphs, lambda a, b: a + b)


def delete(fingerprint_: Column, paragraphs: Column) -> Column:
    """The fingerprint after paragraphs, given by their own fingerprint, are removed."""
    return F.zip_with(fingerprint_, paragraphs, lambda a, b: a - b)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common paragraphs, 0 to 1; equal fingerprints give 1."""
    def product(x: Column, y: Column) -> Column:
        def both(p: Column, q: Column) -> Column:
            low = (2 * p.bitwiseAND(F.lit(COUNTER)) - x[0]) * (2 * q.bitwiseAND(F.lit(COUNTER)) - y[0])
            high = (2 * F.shiftright(p, 32) - x[0]) * (2 * F.shiftright(q, 32) - y[0])
            return (low + high).cast("double")
        return F.aggregate(F.zip_with(F.slice(x, 2, CELLS), F.slice(y, 2, CELLS), both),
                           F.lit(0.0), lambda s, v: s + v)
    size = F.sqrt(product(a, a) * product(b, b))
    return (F.when(a == b, 1.0).when(size > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), product(a, b) / size)))
            .otherwise(0.0))


def as_text(fingerprint_: Column) -> Column:
    return F.array_join(F.transform(fingerprint_, lambda x: F.lower(F.hex(x))), "-")


def following(ids: DataFrame) -> DataFrame:
    """doc_id and next_id, the next smaller doc_id; the smallest is followed by the largest.

    Ids are spread over tasks by range. Each task orders its own slice, and the
    ends of slices are joined through one row per slice.
    """
    spark = ids.sparkSession
    scratch_root(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = (ids.select("doc_id").repartitionByRange(n, F.desc("doc_id"))
              .withColumn("slice", F.spark_partition_id()).checkpoint())
    inside = sliced.withColumn("next_id", F.lead("doc_id").over(
        Window.partitionBy("slice").orderBy(F.desc("doc_id"))))
    heads = sliced.groupBy("slice").agg(F.max("doc_id").alias("head"))
    order = Window.orderBy("slice")
    ends = heads.select("slice", F.coalesce(F.lead("head").over(order), F.max("head").over(
        Window.partitionBy())).alias("after"))
    return (inside.join(F.broadcast(ends), "slice")
            .select("doc_id", F.coalesce("next_id", "after").alias("next_id")))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document, of an edited copy and of its neighbour.

    The edited copy has its last third replaced by the beginning of the next
    document in descending order of doc_id. Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next.
    A null text is empty; doc_id must be unique and not null.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null")
    third = F.floor(F.char_length("text") / 3).cast("int").alias("third")
    order = following(docs).checkpoint()
    readers = docs.select("doc_id", third).join(order, "doc_id").select(
        F.col("doc_id").alias("reader"), F.col("next_id").alias("doc_id"), "third")
    beginnings = docs.join(readers, "doc_id").select(
        F.col("reader").alias("doc_id"), "third", F.expr("substring(text, 1, third)").alias("beginning"))
    edited = F.expr("concat(substring(text, 1, char_length(text) - third), beginning)")
    both = docs.join(beginnings, "doc_id").select("doc_id", F.explode(F.array(
        F.struct(F.lit(False).alias("edited"), "text"), F.struct(F.lit(True).alias("edited"), edited.alias("text")))).alias("t")).select("doc_id", "t.*")
    prints = fingerprint(both.select(
        "doc_id", "edited", "text", F.char_length("text").cast("long").alias("n_chars"),
        F.when(F.col("edited"), F.sha2(F.col("text").cast("binary"), 256)).alias("edited_sha256")),
        "edited", "n_chars", "edited_sha256").checkpoint()
    own = prints.where("not edited").select("doc_id", "n_chars", "fingerprint")
    changed = prints.where("edited").select("doc_id", "edited_sha256", F.col("fingerprint").alias("edited_fingerprint"))
    neighbours = order.join(own.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next")), "next_id")
    return (own.join(changed, "doc_id").join(neighbours, "doc_id")
            .select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                    likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                    likeness(F.col("fingerprint"), F.col("next")).alias("near_next")))
