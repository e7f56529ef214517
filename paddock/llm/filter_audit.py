"""How the filters of a corpus work together: what each removes, in any order.

Filters run one after another, so what a filter removes depends on those before
it. Documents are counted once by the set of filters they fail, which gives the
number removed by each coalition of filters. Every order's step counts are
differences between two coalitions. Each filter's fair share (its Shapley value)
is the additive model that fits all coalitions best: least squares under the
Shapley kernel, constrained to share out exactly what all filters remove
together, solved in rational numbers, so that shares are exact.

Defined results: NULL texts are empty, and a NULL part is the part "". Documents
without labels count as neither good nor toxic; of repeated labels the largest
counts. A repeated row counts as one more document, and as a copy. A table
without documents gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
WORD_GAP = r"[ \t-\r]+"


@dataclass(frozen=True)
class TextFilters:
    """A letter for each filter and when a text fails it. `copies` names the filter
    that all documents fail whose text one with a smaller doc_id has too."""
    conditions: dict[str, Column]
    copies: str

    @property
    def letters(self) -> list[str]:
        return [*self.conditions, self.copies]


def basic_filters() -> TextFilters:
    """A: under 100 words; B: under 80 % different words; C: over 10 % capitals A-Z;
    D: holds a symbol of markup or code; E: a copy. They read `text` and `words`."""
    capitals = F.char_length(F.regexp_replace("text", "[^A-Z]+", ""))
    return TextFilters({
        "A": F.size("words") < 100,
        "B": 100 * F.size(F.array_distinct("words")) < 80 * F.size("words"),
        "C": 100 * capitals > 10 * F.char_length("text"),
        "D": F.col("text").rlike("[#$%&*|]"),
    }, "E")


def count_outcomes(docs: DataFrame, labels: DataFrame, filters: TextFilters, part: str = "lang") -> DataFrame:
    """Documents by part, failed filters (one bit a letter) and label: at most
    2 ** (letters + 2) rows a part.

    Copies of a text fail the same conditions. So they are counted together, as
    copies, and the one with the smallest doc_id is then moved to those that are
    none; no text's copies ever meet in one task.
    """
    text = F.coalesce("text", F.lit(""))
    failed = sum((F.when(condition, 1 << bit).otherwise(0) for bit, condition in enumerate(filters.conditions.values())),
                 F.lit(0))
    judged = (docs.select("doc_id", F.coalesce(part, F.lit("")).alias("part"), text.alias("text"))
              .withColumn("words", F.filter(F.split("text", WORD_GAP), lambda w: w != ""))
              .select("doc_id", "part", failed.alias("failed"), F.unhex(F.sha2("text", 256)).alias("text_key")))
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    kind = ["part", "failed", "good", "toxic"]
    copies = (judged.join(marks, "doc_id", "left")
              .select("doc_id", "text_key", "part", "failed", *[F.coalesce(F.col(c) == 1, F.lit(False)).alias(name)
                                                                for c, name in (("quality", "good"), ("toxic", "toxic"))])
              .groupBy("text_key", *kind).agg(F.count(F.lit(1)).alias("documents"), F.min("doc_id").alias("first")))
    copy_bit = 1 << len(filters.conditions)
    best = F.min(F.struct("first", *kind)).alias("f")
    moves = F.explode(F.array(F.struct(F.lit(0).alias("bit"), F.lit(1).alias("n")),
                              F.struct(F.lit(copy_bit).alias("bit"), F.lit(-1).alias("n"))))
    firsts = (copies.groupBy("text_key").agg(best).groupBy("f.part", "f.failed", "f.good", "f.toxic")
              .agg(F.count(F.lit(1)).alias("texts")).withColumn("m", moves)
              .select("part", (F.col("failed") + F.col("m.bit")).alias("failed"), "good", "toxic",
                      (F.col("texts") * F.col("m.n")).alias("documents")))
    as_copies = copies.select("part", (F.col("failed") + copy_bit).alias("failed"), "good", "toxic", "documents")
    return as_copies.unionByName(firsts).groupBy(*kind).agg(F.sum("documents").alias("documents"))


def coalition_removals(outcomes: Sequence[tuple[int, int]], n: int) -> list[int]:
    """For each set of filters, as bits, how many documents fail at least one of them."""
    return [sum(count for failed, count in outcomes if failed & coalition) for coalition in range(1 << n)]


def solve(matrix: list[list[Fraction]], right: list[Fraction]) -> list[Fraction]:
    """The solution of a regular system of linear equations."""
    rows = [[*row, value] for row, value in zip(matrix, right)]
    for i in range(len(rows)):
        pivot = next(r for r in range(i, len(rows)) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        rows = [row if r == i else [x - row[i] * y for x, y in zip(row, rows[i])] for r, row in enumerate(rows)]
    return [row[-1] for row in rows]


def fair_shares(removals: Sequence[int], n: int) -> list[Fraction]:
    """Each filter's share in what all n remove: the shares whose sums come closest
    to every coalition's removals, squared errors weighted by the Shapley kernel,
    and add up to those of all filters."""
    if n == 1:
        return [Fraction(removals[1])]
    inner = [(c, Fraction(n - 1, comb(n, c.bit_count()) * c.bit_count() * (n - c.bit_count())))
             for c in range(1, (1 << n) - 1)]
    matrix = [[sum(w for c, w in inner if c >> i & 1 and c >> j & 1) for j in range(n)] + [Fraction(1)] for i in range(n)]
    right = [sum(w * removals[c] for c, w in inner if c >> i & 1) for i in range(n)]
    return solve([*matrix, [Fraction(1)] * n + [Fraction(0)]], [*right, Fraction(removals[-1])])[:n]


def order_counts(outcomes: pd.DataFrame, letters: Sequence[str]) -> Iterator[tuple]:
    """Counts of every step of every order of the filters, over one part's outcomes."""
    n = len(letters)

    def removals(rows: pd.DataFrame) -> list[int]:
        return coalition_removals([(int(f), int(d)) for f, d in zip(rows["failed"], rows["documents"])], n)
    every, good, toxic = removals(outcomes), removals(outcomes[outcomes["good"]]), removals(outcomes[outcomes["toxic"]])
    total = int(outcomes["documents"].sum())
    shares = [int(share * factorial(n)) for share in fair_shares(every, n)]
    for order in permutations(range(n)):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            removed = every[after] - every[before]
            yield ("".join(letters[j] for j in order), step, total - every[after], removed, every[1 << i] - removed,
                   every[-1] - every[-1 - (1 << i)], good[after] - good[before], toxic[after] - toxic[before], shares[i])
            before = after


def audit(outcomes: DataFrame, letters: Sequence[str]) -> DataFrame:
    """One row for each part, order of the filters (filter_order) and step: documents
    kept after it, removed in it, failing its filter but removed earlier (redundant) or
    failing no other (unique_fails), good and toxic ones removed in it, and the
    filter's removals summed over all orders (shapley)."""
    def per_part(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        out = pd.DataFrame(order_counts(rows, letters), columns=["filter_order", "step", *COUNTS])
        out.insert(0, "part", key[0])
        return out
    return outcomes.groupBy("part").applyInPandas(per_part, "part string, filter_order string, step int, "
                                                  + ", ".join(f"{c} long" for c in COUNTS))
