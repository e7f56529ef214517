"""Drop lines that repeat, exactly or with small changes, across all documents.

Lines are normalised (lower case, digits and punctuation dropped), and each
different line gets a 64-bit SimHash that sums the hashes of its words bit by
bit. Two hashes that differ in at most six bits agree in at least one of seven
blocks, so lines meet in the buckets of their blocks. A block of nine bits alone
would throw unrelated lines together in a large corpus, so lines also share a
long word there: each block has a bucket for the longest word with an even hash
and one for the longest with an odd hash, as long words are rare ones.

Each line of a bucket is first compared with one hub. Lines that this leaves in
different groups are then compared with each other. The edits between two lines
decide, counted in words; linked lines form groups, and the earliest occurrence
of each group stays.

Everything here is a DataFrame operation on built-in functions. Only counts and
hashes of lines are shuffled, not their texts, until the edited documents are
put together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.components import smallest_linked
from paddock.session import free_shuffles, scratch_root

BLOCKS, BLOCK_BITS = 7, 9
LONG_WORDS = ("even", "odd")
#: Lines whose simhashes differ in more bits are unlike. Unrelated lines differ in about 32.
MOST_BITS = 20
#: One 64-bit sum counts four bits of the hashes, up to MOST_WORDS words each.
SUMS, MOST_WORDS = 16, (1 << 15) - 1


def normalised(line: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(line), r"[\s\p{P}\p{S}\p{N}]+", " "))


def sketch_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """Every line with at least min_words words: place (doc_id, at), a hash of
    the normalised line, its simhash and its longest words with an even and an
    odd hash (null if there is none), as numbers that order words by length.
    A line of more than MOST_WORDS words has one row for each so many words."""
    line = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "raw")).select(
        "doc_id", "at", normalised(F.col("raw")).alias("norm"))
    words = line.select("doc_id", "at", F.xxhash64("norm").alias("line"),
                        F.posexplode(F.split("norm", " ")).alias("number", "word"))
    every_16th = F.lit(sum(1 << i for i in range(0, 64, SUMS)))
    rank = F.shiftleft(F.least(F.char_length("word"), F.lit(127)).cast("long"), 56).bitwiseOR(
        F.call_function("shiftrightunsigned", F.col("h"), F.lit(8)))
    odd = F.col("h").bitwiseAND(F.lit(1)) == 1
    sums = (words.select("doc_id", "at", "line", F.expr(f"number div {MOST_WORDS}").alias("part"), "word",
                         F.xxhash64("word").alias("h"))
            .groupBy("doc_id", "at", "line", "part").agg(
                F.count(F.lit(1)).alias("n"), F.max(F.when(~odd, rank)).alias("even"), F.max(F.when(odd, rank)).alias("odd"),
                *[F.sum(F.call_function("shiftrightunsigned", F.col("h"), F.lit(i)).bitwiseAND(every_16th)).alias(f"s{i}")
                  for i in range(SUMS)])
            .where(F.col("n") >= min_words))

    def bit(i: int) -> Column:
        count = F.shiftright(f"s{i % SUMS}", i // SUMS * SUMS).bitwiseAND(F.lit((1 << SUMS) - 1))
        return F.when(2 * count > F.col("n"), F.lit(1 << i if i < 63 else -1 << 63)).otherwise(F.lit(0))

    simhash = reduce(Column.bitwiseOR, [bit(i) for i in range(64)])
    return sums.select(F.struct("doc_id", "at").alias("place"), "line", simhash.alias("simhash"), *LONG_WORDS)


def block(simhash: Column, k: int) -> Column:
    return F.call_function("shiftrightunsigned", simhash, F.lit(BLOCK_BITS * k)).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))


def look_alike(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= MOST_BITS


def as_letters(line: Column) -> Column:
    """A normalised line with each word turned into one of 20,000 letters, so
    that the edit distance counts words."""
    codes = F.transform(F.split(line, " "), lambda w: F.hex(0x4E00 + F.pmod(F.hash(w), F.lit(20_000)).cast("long")))
    return F.decode(F.unhex(F.array_join(codes, "")), "UTF-16BE")


def confirm(docs: DataFrame, lines: DataFrame, pairs: DataFrame, similarity: float, most_edits: int | None) -> DataFrame:
    """The pairs (a, b) of lines that few enough edits turn into each other."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct()
    places = (lines.join(ends, "line", "left_semi").groupBy("place.doc_id")
              .agg(F.collect_list("place.at").alias("wanted")).checkpoint())
    free_shuffles(docs.sparkSession)
    # Whole documents are shuffled, as their lines apart take more room.
    wanted = F.filter(F.split("text", "\n"), lambda _, at: F.array_contains("wanted", at))
    texts = (docs.join(places.hint("shuffle_hash"), "doc_id").select(F.explode(wanted).alias("raw"))
             .select(normalised(F.col("raw")).alias("norm"))
             .select(F.xxhash64("norm").alias("line"), as_letters(F.col("norm")).alias("words")).checkpoint())
    x, y = F.char_length("x"), F.char_length("y")
    allowed = F.floor(round(1 - similarity, 9) * F.greatest(x, y)).cast("int")
    if most_edits is not None:
        allowed = F.least(F.lit(most_edits), allowed)
    free_shuffles(docs.sparkSession)
    return (pairs.join(texts.toDF("b", "y"), "b").join(texts.toDF("a", "x"), "a")
            .where(F.abs(x - y) <= allowed)
            .where(F.call_function("levenshtein", F.col("x"), F.col("y"), allowed) >= 0)
            .select("a", "b").checkpoint())


def similar_lines(docs: DataFrame, lines: DataFrame, similarity: float, most_edits: int | None) -> DataFrame:
    """line and root for the lines that links join, as in smallest_linked."""
    together = Window.partitionBy("bucket")

    def buckets(word: str) -> DataFrame:
        """Lines in the buckets of one long word, with the hub of each bucket."""
        keys = F.array(*[F.xxhash64(F.lit(k), block(F.col("simhash"), k), word) for k in range(BLOCKS)])
        found = (lines.where(F.col(word).isNotNull()).select("line", "simhash", F.explode(keys).alias("bucket"))
                 .select("*", F.count(F.lit(1)).over(together).alias("members"),
                         F.min(F.struct("line", "simhash")).over(together).alias("hub"))
                 .select("bucket", "line", "simhash", "members", F.col("hub.line").alias("hub"),
                         (look_alike("simhash", "hub.simhash") & (F.col("line") != F.col("hub.line"))).alias("alike"))
                 .where("members > 2 or alike").checkpoint())
        free_shuffles(docs.sparkSession)
        return found

    # One word after the other, as both at once take twice the disk.
    star = reduce(DataFrame.union, map(buckets, LONG_WORDS))
    first = star.where("alike").select(F.col("hub").alias("a"), F.col("line").alias("b")).distinct().checkpoint()
    links = confirm(docs, lines, first, similarity, most_edits)
    free_shuffles(docs.sparkSession)
    groups = smallest_linked(links).toDF("line", "root")
    free_shuffles(docs.sparkSession)
    members = (star.where("members > 2").join(groups, "line", "left")
               .select("bucket", "line", "simhash", F.coalesce("root", "line").alias("group")))
    mixed = members.groupBy("bucket").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least < most")
    members = members.join(mixed.select("bucket"), "bucket", "left_semi").checkpoint()
    rest = (members.toDF("bucket", "a", "a_hash", "a_group").join(members.toDF("bucket", "b", "b_hash", "b_group"), "bucket")
            .where("a < b and a_group != b_group").where(look_alike("a_hash", "b_hash"))
            .select("a", "b").distinct().join(first, ["a", "b"], "left_anti").checkpoint())
    if rest.isEmpty():
        return groups
    links = links.union(confirm(docs, lines, rest, similarity, most_edits))
    free_shuffles(docs.sparkSession)
    return smallest_linked(links).toDF("line", "root")


def repeated_lines(docs: DataFrame, min_words: int, similarity: float, most_edits: int | None) -> DataFrame:
    """doc_id and at, the numbers of the lines that an earlier line makes redundant."""
    every = sketch_lines(docs, min_words).checkpoint()
    free_shuffles(docs.sparkSession)
    lines = every.groupBy("line").agg(
        F.min("place").alias("place"), F.max("place").alias("last"),
        *[F.min(c).alias(c) for c in ("simhash", *LONG_WORDS)]).checkpoint()
    free_shuffles(docs.sparkSession)
    groups = similar_lines(docs, lines, similarity, most_edits)
    groups = groups.union(groups.select("root", "root").distinct()).checkpoint()
    free_shuffles(docs.sparkSession)
    earliest = (groups.join(lines.select("line", "place"), "line").groupBy("root").agg(F.min("place").alias("earliest")))
    repeated = (lines.select("line", "place", "last")
                .join(groups.join(earliest, "root").select("line", "earliest"), "line", "left")
                .select("line", "last", F.coalesce("earliest", "place").alias("stays")).where("last != stays"))
    return (every.select("place", "line").join(repeated.select("line", "stays"), "line").where("place != stays")
            .groupBy("place.doc_id").agg(F.collect_set("place.at").alias("at")))


def drop_repeated_lines(docs: DataFrame, min_words: int = 5, similarity: float = 0.8,
                        most_edits: int | None = None) -> DataFrame:
    """docs with repeated lines taken out of text, plus n_lines and n_removed.

    Two lines are alike if, normalised, the words to insert, delete or replace
    between them are at most 1 - similarity of the longer one, and at most
    most_edits if that is given. Of a group of like lines the one in the smallest
    doc_id (and first there) stays. Lines with fewer
    than min_words words always stay. A null text stays null and has no lines.
    Other columns pass through, except ones already called n_lines or
    n_removed, which are replaced. doc_id must be unique and not null.
    """
    scratch_root(docs.sparkSession)
    removed = repeated_lines(docs.select("doc_id", "text"), min_words, similarity, most_edits)
    names = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    every = docs.alias("d").join(removed.alias("r"), F.col("d.doc_id") == F.col("r.doc_id"), "left")
    lines = F.split("d.text", "\n")
    kept = F.filter(lines, lambda _, at: ~F.array_contains("r.at", at))
    text = F.when(F.col("r.at").isNull(), F.col("d.text")).otherwise(F.array_join(kept, "\n")).alias("text")
    return every.select(
        *[text if c == "text" else F.col(f"d.`{c}`") for c in names],
        F.coalesce(F.regexp_count("d.text", F.lit("\n")) + 1, F.lit(0)).cast("long").alias("n_lines"),
        F.when(F.col("r.at").isNull(), 0).otherwise(F.size("r.at")).cast("long").alias("n_removed"))
