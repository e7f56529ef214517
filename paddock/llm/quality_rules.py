"""Quality rules learned from labelled documents as a decision list.

Every document gets a few statistics. Sequential covering learns rules from
labelled documents: a rule grows one threshold at a time on two thirds of the
rows, is pruned on the rest, and the rows it covers leave the training set
before the next rule starts. A rule is a conjunction such as
`symbol_share > 0.03 and n_words > 12`; the list becomes one ordered Spark
CASE expression, so it can be read, edited and run without the learner.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.text import SPACE, Block, column_function, covered, per_block, windows

REPEAT_WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_upper", "n_digits")
FEATURES = {
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
}

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True


def _counts(texts: pa.Array) -> pa.Array:
    block = Block(texts)
    data, rows = block.data, block.rows
    start, stop = block.words()
    row = block.row_of(start)

    def per_text(marked: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(marked)])
        return total[block.bounds[1:]] - total[block.bounds[:-1]]

    hashed, whole = windows(block.hashes(start, stop), row, REPEAT_WINDOW)
    at = np.flatnonzero(whole)
    repeated = at[_seen_twice(row[at], hashed[at])]
    in_repeat = covered(repeated, REPEAT_WINDOW, len(start))

    from_, to = block.runs(data != 10)
    words_before = np.searchsorted(start, from_), np.searchsorted(start, to)
    filled = words_before[1] > words_before[0]
    from_, to = from_[filled], to[filled]
    line_row = block.row_of(from_)
    lines = np.bincount(line_row, minlength=rows)
    distinct = np.unique(np.stack([line_row.astype(np.uint64), block.hashes(from_, to)]), axis=1)
    distinct_lines = np.bincount(distinct[0].astype(np.int64), minlength=rows)
    columns = {
        "n_words": np.bincount(row, minlength=rows),
        "word_chars": per_text(~SPACE[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": per_text(_SYMBOL[data]),
        "n_dup_lines": lines - distinct_lines,
        "n_repeat_words": np.bincount(row[in_repeat], minlength=rows),
        "n_lines": lines,
        "n_upper": per_text(_UPPER[data]),
        "n_digits": per_text(_DIGIT[data]),
    }
    return pa.StructArray.from_arrays([pa.array(columns[c].astype(np.int64)) for c in COUNTS],
                                      names=list(COUNTS))


def _seen_twice(row: np.ndarray, hashed: np.ndarray) -> np.ndarray:
    order = np.lexsort((hashed, row))
    same = (row[order][1:] == row[order][:-1]) & (hashed[order][1:] == hashed[order][:-1])
    out = np.zeros(len(order), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def text_counts(text: Column) -> Column:
    """Struct of the counts in COUNTS for each text; null counts as empty.

    word_chars counts code points in words; n_dup_lines the lines with a word
    that equal an earlier line; n_repeat_words the words inside a run of eight
    words that occurs at least twice in the text.
    """
    kind = f"struct<{', '.join(f'{c}: long' for c in COUNTS)}>"
    return column_function(per_block(_counts), kind)(text)


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        x = table[self.feature]
        return x > self.threshold if self.above else x <= self.threshold

    def sql(self) -> str:
        return f"{FEATURES[self.feature]} {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def _match(rule: Rule, table: dict[str, np.ndarray]) -> np.ndarray:
    out = np.ones(len(next(iter(table.values()))), bool)
    for condition in rule:
        out &= condition.holds(table)
    return out


def _grow(table: dict[str, np.ndarray], bad: np.ndarray, cuts: int) -> Rule:
    """Add the threshold with the largest information gain until no good row is left."""
    rule: Rule = ()
    inside = np.ones(len(bad), bool)
    while (inside & ~bad).any() and len(rule) < 4:
        p, n = (inside & bad).sum(), (inside & ~bad).sum()
        best, best_gain = None, 1e-9
        for name, x in table.items():
            values = np.unique(np.quantile(x[inside], np.linspace(0, 1, cuts)))
            for at in (values[1:] + values[:-1]) / 2:
                for above in (True, False):
                    chosen = inside & ((x > at) if above else (x <= at))
                    p1, n1 = (chosen & bad).sum(), (chosen & ~bad).sum()
                    if p1:
                        gain = p1 * (np.log2(p1 / (p1 + n1)) - np.log2(p / (p + n)))
                        if gain > best_gain:
                            best, best_gain = Condition(name, above, float(at)), gain
        if best is None:
            break
        rule += (best,)
        inside &= best.holds(table)
    return rule


def _prune(rule: Rule, table: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """The beginning of the rule that separates the held-back rows best."""
    def worth(r: Rule) -> float:
        m = _match(r, table)
        p, n = (m & bad).sum(), (m & ~bad).sum()
        return (p - n) / (p + n) if p + n else -1.0
    return max((rule[:k] for k in range(1, len(rule) + 1)), key=worth, default=())


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.97,
                min_rows: int = 5, max_rules: int = 20, cuts: int = 48,
                seed: int = 7) -> list[Rule]:
    """Rules for bad rows, in order. A rule is kept only if, over all rows still
    uncovered, at least precision of what it covers is bad and it covers
    min_rows bad rows; learning stops at the first rule that fails this.
    No bad rows or no good rows give an empty list.
    """
    rules: list[Rule] = []
    left = np.ones(len(bad), bool)
    rng = np.random.default_rng(seed)
    while len(rules) < max_rules and (left & bad).sum() >= min_rows and (left & ~bad).any():
        grow = left & (rng.random(len(bad)) < 2 / 3)
        held = left & ~grow
        rule = _grow({k: v[grow] for k, v in table.items()}, bad[grow], cuts)
        rule = _prune(rule, {k: v[held] for k, v in table.items()}, bad[held])
        hit = left & _match(rule, table)
        if not rule or (hit & bad).sum() < max(min_rows, precision * hit.sum()):
            break
        rules.append(rule)
        left &= ~hit
    return rules


def verdict(rules: list[Rule]) -> Column:
    """True for documents to keep: an ordered CASE over the count columns."""
    out = F.lit(True)
    for rule in reversed(rules):
        out = F.when(F.expr(" and ".join(c.sql() for c in rule)), F.lit(False)).otherwise(out)
    return out


def fit_rules(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, **options) -> list[Rule]:
    """Learn from at most max_rows labelled documents, chosen by a hash of doc_id.

    labels: doc_id, quality (1 good, 0 bad; null is ignored). Labels without
    a document are ignored.
    """
    chosen = (labels.where("quality is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("quality", text_counts(F.col("text")).alias("c")).select("quality", "c.*")
            .select("quality", *[F.expr(sql).alias(name) for name, sql in FEATURES.items()])
            .toPandas())
    table = {name: rows[name].to_numpy(float) for name in FEATURES}
    return learn_rules(table, rows["quality"].to_numpy() == 0, **options)


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """docs plus a struct column `quality` with the counts, base_failed and kept.

    base_failed: fewer than 20 words, or over 30 % of the words in repeated
    runs. kept is false if base_failed, else the learned rules' verdict. A
    null or empty text has no words and so fails. A column of docs already
    called `quality` is replaced.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    names = [c for c in docs.columns if c != "quality"]
    judged = (docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("_doc"),
                          text_counts(F.col("text")).alias("_counts"))
              .select("_doc", "_counts.*")
              .select("_doc", *COUNTS, failed.alias("base_failed"), verdict(rules).alias("_fine"))
              .select("_doc", F.struct(*COUNTS, "base_failed",
                                       (~F.col("base_failed") & F.col("_fine")).alias("kept"))
                      .alias("quality")))
    return judged.select("_doc.*", "quality")
