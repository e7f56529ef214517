"""Allow or block URLs: explicit rules first, a learned model for the rest.

The model is a logistic regression on hashed character n-grams of host and
path, fitted to a small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.text import BASE, BYTE_CODES, Block, column_function, mix, per_block

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    verdict: str
    place: str

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, rest = self.place.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or no `://`."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def first_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, or nulls. Of equally long
    rules the first in the list wins."""
    place, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(reversed(rules), key=lambda r: len(r.place)):
        fits = rule.fits(host, path)
        place = F.when(fits, F.lit(rule.place)).otherwise(place)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return place, verdict


def ngrams(texts: pa.Array, sizes: Sequence[int], slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and slot of every character n-gram of the texts."""
    block = Block(texts)
    codes, rows, cells = BYTE_CODES[block.data], [], []
    row = block.row_of(np.arange(len(codes)))
    for size in sizes:
        n = max(0, len(codes) - size + 1)
        value = np.full(n, np.uint64(size))
        for k in range(size):
            value = value * BASE + codes[k:k + n]
        whole = row[:n] == row[size - 1:size - 1 + n]
        rows.append(row[:n][whole])
        cells.append((mix(value[whole]) % np.uint64(slots)).astype(np.int64))
    return np.concatenate(rows), np.concatenate(cells)


@dataclass(frozen=True)
class UrlModel:
    """weights of each n-gram slot; the last one is the constant."""
    weights: np.ndarray
    sizes: tuple[int, ...] = (3, 4, 5)

    def scores(self, texts: pa.Array) -> np.ndarray:
        return _margin(self.weights, *ngrams(texts, self.sizes, len(self.weights) - 1), len(texts))

    def block_chance(self, host: Column, path: Column) -> Column:
        """Probability from 0 to 1 that a URL is to be blocked."""
        def chance(texts: pa.Array) -> pa.Array:
            return pa.array(1 / (1 + np.exp(-self.scores(texts))))
        return column_function(per_block(chance, 1 << 20), "double")(as_text(host, path))


def as_text(host: Column, path: Column) -> Column:
    return F.concat(F.lit("^"), host, F.lit(" "), path, F.lit("$"))


def _margin(weights: np.ndarray, row: np.ndarray, slot: np.ndarray, rows: int) -> np.ndarray:
    """Mean n-gram weight, scaled, so that long URLs do not dominate."""
    size = np.maximum(np.bincount(row, minlength=rows), 1)
    return weights[-1] + np.bincount(row, weights[slot], rows) / np.sqrt(size)


def fit(labelled: DataFrame, max_rows: int = 20_000, slots: int = 1 << 16, steps: int = 150,
        rate: float = 4.0, decay: float = 1e-4) -> UrlModel:
    """Fit to at most max_rows rows of labelled (host, path, verdict), chosen by a
    hash. Rows without a verdict are ignored; without any row the model allows
    everything. Both verdicts weigh the same in total."""
    rows = (labelled.where(F.col("verdict").isin(ALLOW, BLOCK))
            .select(as_text(F.col("host"), F.col("path")).alias("url"), "verdict").distinct()
            .orderBy(F.xxhash64("url"), "url", "verdict").limit(max_rows).toPandas())
    weights = np.zeros(slots + 1)
    y = (rows["verdict"] == BLOCK).to_numpy(float)
    if y.all() or not y.any():
        weights[-1] = 5.0 if len(y) and y.all() else -5.0
        return UrlModel(weights)
    row, slot = ngrams(pa.array(rows["url"], pa.large_string()), UrlModel.sizes, slots)
    share = 1 / np.sqrt(np.maximum(np.bincount(row, minlength=len(y)), 1))
    balance = np.where(y > 0, 0.5 / y.mean(), 0.5 / (1 - y.mean())) / len(y)
    speed = np.zeros_like(weights)
    for _ in range(steps):
        error = (1 / (1 + np.exp(-_margin(weights, row, slot, len(y)))) - y) * balance
        slope = np.append(np.bincount(slot, (error * share)[row], slots), error.sum()) + decay * weights
        speed = 0.9 * speed - rate * slope
        weights = weights + speed
    return UrlModel(weights)


def judge(pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel) -> DataFrame:
    """page_id, host, path, rule (or null), verdict and block_chance of every page.

    The verdict is the rule's if one fits, else the model's. A URL that is null
    or has no `://` has empty host and path and is judged by the model.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    place, verdict = first_rule(rules, F.col("host"), F.col("path"))
    return (parts.select("page_id", "host", "path", place.alias("rule"), verdict.alias("ruled"),
                         model.block_chance(F.col("host"), F.col("path")).alias("block_chance"))
            .select("page_id", "host", "path", "rule",
                    F.coalesce("ruled", F.when(F.col("block_chance") > 0.5, BLOCK).otherwise(ALLOW))
                    .alias("verdict"), "block_chance"))
