"""The corpus operators as jobs over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import (bpe, filter_audit, fingerprints, fuzzy_lines, licenses, near_duplicates, packing, pii, quality_rules,
                         repeated_passages, token_alignment, url_filter)

VOCABULARY = "word_bpe_49k.json"
ALIGNED_VOCABULARIES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
END_OF_DOCUMENT = 2
URL_RULES = (
    url_filter.UrlRule("allow", "org/"),
    url_filter.UrlRule("block", "example.org/es/"),
    url_filter.UrlRule("block", "example.org/en/1"),
    url_filter.UrlRule("allow", "com/fr/"),
    url_filter.UrlRule("block", "com/de/"),
)


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _tokenizer(spark: SparkSession, tokenizer_dir: str | None) -> bpe.Bpe:
    return bpe.Bpe(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))


def token_round_trip(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    tokenizer = _tokenizer(spark, tokenizer_dir)
    return (table(spark, sf_dir, "documents")
            .select("doc_id", tokenizer.round_trip(F.col("text")).alias("t"))
            .select("doc_id", bpe.n_tokens(F.col("t.ids")).alias("n_tokens"), F.sha2("t.ids", 256).alias("ids_sha256"),
                    F.sha2(F.col("t.text").cast("binary"), 256).alias("decoded_sha256")))


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None, max_length: int = 4096) -> DataFrame:
    """Documents tokenized, closed with an end token and packed."""
    tokenizer = _tokenizer(docs.sparkSession, tokenizer_dir)
    end = F.lit(bytearray(END_OF_DOCUMENT.to_bytes(4, "little")))
    tokens = docs.select("doc_id", F.concat(tokenizer.encode(F.col("text")), end).alias("ids"))
    return (packing.pack(tokens, max_length)
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                    "sequence_id", "offset"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return packed_pieces(table(spark, sf_dir, "documents"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of every document and whether the learned quality rules keep it."""
    docs = table(spark, sf_dir, "documents")
    rules = quality_rules.fit_rules(docs, table(spark, sf_dir, "labels"))
    return (quality_rules.judge(docs, rules)
            .select("doc_id", "quality.n_words", "quality.word_chars", "quality.n_symbols",
                    "quality.n_dup_lines", "quality.n_repeat_words", "quality.base_failed",
                    "quality.kept"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts of well-formed items, their
    positions as a digest, and all spans found."""
    docs = table(spark, sf_dir, "documents")
    found = (docs.select("doc_id", pii.find_personal_data(F.col("text"), pii.fit_field(docs)).alias("f"))
             .select("doc_id", "f.base", "f.added"))
    kinds = F.array(*[F.lit(k) for k in pii.KINDS])

    def listed(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    ordered = F.transform(F.array_sort(F.transform(
        F.concat("base", "added"), lambda s: F.struct(
            s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias("rank"),
            s["end"].alias("end"), s["kind"].alias("kind")))),
        lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return (found.withColumn("every", ordered)
            .select("doc_id", *[F.expr(f"cast(size(filter(base, s -> s.kind = '{k}')) as long)").alias(f"n_{k}")
                                for k in pii.KINDS],
                    F.sha2(F.expr(listed("base")), 256).alias("base_sha256"),
                    F.expr(listed("every")).alias("spans")))


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License phrases and detected licenses of every document."""
    found = (table(spark, sf_dir, "documents")
             .select("doc_id", licenses.scan_licenses(F.col("text")).alias("f")).select("doc_id", "f.*"))

    def listed(labels: str) -> Column:
        return F.expr(f"array_join(sort_array(array_distinct({labels})), ',')")

    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"), F.array_max("base.start").alias("last_word"),
        listed("base.label").alias("base_labels"),
        listed("concat(base.label, found.label)").alias("labels"),
        F.greatest(F.coalesce(F.array_max("found.score"), F.lit(0.0)),
                   F.when(F.size("base") > 0, 0.5).otherwise(0.0)).alias("score"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page by its URL: by rule, else by a model that
    learned from pages with a rule."""
    pages = table(spark, sf_dir, "pages")
    host, path = url_filter.host_and_path(F.col("url"))
    parts = pages.select(host.alias("host"), path.alias("path"))
    labelled = parts.withColumn("verdict", url_filter.first_rule(URL_RULES, F.col("host"), F.col("path"))[1])
    return url_filter.judge(pages, URL_RULES, url_filter.fit(labelled))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near-duplicates of every document; one document of each group is kept."""
    return (near_duplicates.group_documents(table(spark, sf_dir, "documents"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def unrepeated_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document already has."""
    return (repeated_passages.remove_repeats(table(spark, sf_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")))


def edit_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return (fingerprints.compare_with_edits(table(spark, sf_dir, "documents"))
            .withColumn("fingerprint", fingerprints.as_text(F.col("fingerprint")))
            .withColumn("edited_fingerprint", fingerprints.as_text(F.col("edited_fingerprint"))))


def fuzzy_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without lines that repeat, exactly or nearly, in the corpus."""
    return (fuzzy_lines.drop_repeated_lines(table(spark, sf_dir, "documents"))
            .select("doc_id", "n_lines", "n_removed", "text"))


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each of five text filters removes in every order they can run in, by language."""
    filters = filter_audit.basic_filters()
    outcomes = filter_audit.count_outcomes(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"), filters)
    return filter_audit.audit(outcomes, filters.letters)


def aligned_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common their pairs are."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_alignment.align_documents(table(spark, sf_dir, "documents"),
                                           *[os.path.join(folder, name) for name in ALIGNED_VOCABULARIES])
