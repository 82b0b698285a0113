"""URL filters by host and path rules, held in a Bloom filter cascade.

A rule names a host, with all its subdomains, and the start of a path.  Which rules a URL can
meet is known from the URL alone: the ends of its host and the starts of its path, each a key.
The first filter of the cascade holds the listed keys.  The second holds the other keys of the
corpus that the first one takes for listed, the third the listed keys that the second one takes
for those, and so on until no mistake is left.  Every key of the corpus is thus told exactly,
without joining the pages to the list.

The first filter is sized so that it mistakes fewer keys than are listed.  A cascade therefore
takes a few bits for each listed key, more only by the logarithm of the corpus's size.  Lists
whose cascade would be too large to send to every task are split, and tried one part at a time.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from runlake.sinks.scratch import stored

ALLOW, BLOCK = "allow", "block"
_AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), _AFTER_SCHEME, 1), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _AFTER_SCHEME, 2)


def _labels(host: Column) -> Column:
    return F.size(F.split(host, r"\.", -1))


def _hashed(key: Column) -> list[Column]:
    """128 bits of a key, as two longs."""
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")]


def rule_keys(host: Column, path: Column, labels: list[int], lengths: list[int]) -> Column:
    """The rules that a URL could meet, longest first, as structs of ``key``, ``h1`` and ``h2``.

    Only hosts of as many ``labels``, and paths of such ``lengths``, as some rule has are tried.
    """
    ends = [F.when(_labels(host) >= n, F.substring_index(host, ".", -n)) for n in labels]
    starts = [F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths]
    keys = F.array_compact(F.array(*[F.concat(e, s) for e in ends for s in starts]).cast("array<string>"))
    longest = F.sort_array(F.transform(keys, lambda k: F.struct(F.length(k).alias("length"), k.alias("key"))), asc=False)
    return F.transform(longest, lambda k: F.struct(k["key"].alias("key"), *_hashed(k["key"])))


@dataclass(frozen=True)
class BloomFilter:
    """``bits`` (whole words) in which every key held has set ``marks`` bits; ``level`` varies the places."""

    level: int
    marks: int
    bits: np.ndarray

    @staticmethod
    def places(h1: np.ndarray, h2: np.ndarray, level: int, marks: int, size: int) -> np.ndarray:
        """The bits of each key (rows) in a filter of ``size`` bits."""
        a, b = (h.astype(np.int64).view(np.uint64) for h in (h1, h2))
        step = (b + np.uint64(2 * level + 1)) * np.uint64(0x9E3779B97F4A7C15)
        step ^= step >> np.uint64(29)
        return (a[:, None] + step[:, None] * np.arange(1, marks + 1, dtype=np.uint64)) % np.uint64(size)

    def holds(self, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
        at = self.places(h1, h2, self.level, self.marks, 64 * len(self.bits))
        return (self.bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).all(axis=1)


def fill_filter(keys: DataFrame, count: int, level: int, mistakes: float) -> BloomFilter:
    """A filter over ``count`` keys (``h1``, ``h2``) that takes the share ``mistakes`` of other keys for its own."""
    marks = max(1, round(-math.log2(mistakes)))
    words = math.ceil(count * marks / math.log(2) / 64) + 1

    def mark(batches):
        for batch in batches:
            at = BloomFilter.places(batch["h1"].to_numpy(), batch["h2"].to_numpy(), level, marks, 64 * words).ravel()
            yield pd.DataFrame({"word": (at >> np.uint64(6)).astype(np.int64),
                                "bits": (np.uint64(1) << (at & np.uint64(63))).view(np.int64)})

    bits = np.zeros(words, np.int64)
    marked = keys.select("h1", "h2").mapInPandas(mark, "word bigint, bits bigint").groupBy("word").agg(F.bit_or("bits").alias("bits"))
    found = marked.toPandas()  # at most the filter itself
    bits[found["word"].to_numpy(np.int64)] = found["bits"]
    return BloomFilter(level, marks, bits.view(np.uint64))


def build_cascade(keys: DataFrame) -> list[BloomFilter]:
    """Filters that together tell which of all ``keys`` (``h1``, ``h2``, ``listed``) are listed."""
    held, others = keys.filter("listed"), keys.filter("NOT listed")
    n_held, n_others, levels = held.count(), others.count(), []
    while n_held:
        mistakes = 0.5 if levels else min(0.5, 0.7 * n_held / max(n_others, 1))
        level = fill_filter(held, n_held, len(levels), mistakes)
        levels.append(level)
        taken = F.pandas_udf(lambda h1, h2, level=level: pd.Series(level.holds(h1.to_numpy(), h2.to_numpy())), "boolean")
        mistaken = stored(others.filter(taken("h1", "h2")), "mistaken-keys")
        held, others, n_held, n_others = mistaken, held, mistaken.count(), n_held
    return levels


def listed(levels: list[BloomFilter], h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
    """Which keys are listed: those that an odd number of filters hold before one does not."""
    answer, left = np.zeros(len(h1), bool), np.arange(len(h1))
    for level in levels:
        left = left[level.holds(h1[left], h2[left])]
        answer[left] ^= True
    return answer


def _first_rule(known: list[BloomFilter], blocked: list[BloomFilter], part: int, parts: int):
    """A column function: the place (from 1) of a URL's first listed key, negative if that blocks; 0 without one."""

    def find(h1: pd.Series, h2: pd.Series) -> pd.Series:
        sizes = h1.map(len).to_numpy(np.int64)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + 1
        a, b = (np.concatenate([np.zeros(0, np.int64), *h]).astype(np.int64) for h in (h1, h2))
        hit = np.flatnonzero(a % parts == part)
        hit = hit[listed(known, a[hit], b[hit])]
        owners, first = np.unique(owner[hit], return_index=True)
        hit = hit[first]
        out = np.zeros(len(sizes), np.int32)
        out[owners] = np.where(listed(blocked, a[hit], b[hit]), -place[hit], place[hit])
        return pd.Series(out)

    return F.pandas_udf(find, "int")


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = ALLOW,
               keys_at_once: int = 20_000_000) -> DataFrame:
    """One row per page: ``id_col``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).  A rule fits a URL whose
    host is the rule's or a subdomain of it and whose path starts with the rule's.  The longest one
    decides (host and path together) and is named by both; of two verdicts for one rule, ``block``
    counts.  Where no rule fits, ``rule`` is null and ``verdict`` is ``default``.

    A null URL, or one without ``://``, has an empty host and path.  Rules with a null take no part.
    Other columns are ignored; repeated rows are judged each.  An empty table gives an empty result.
    ``keys_at_once`` rules at most are sent to the tasks together, about 50 bits for each.
    """
    rules = rules.dropna(subset=["host", "path", "verdict"]).select("host", "path", "verdict")
    # Different numbers of labels and lengths of paths: a few, however long the list is.
    labels, lengths = (sorted(r[0] for r in rules.select(n).distinct().collect()) for n in (_labels(F.col("host")), F.length("path")))
    judged = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    judged = judged.withColumn("keys", rule_keys(F.col("host"), F.col("path"), labels, lengths)).withColumn("first", F.lit(0))

    code = F.when(F.col("verdict") == BLOCK, 2).otherwise(1)
    own = rules.select(*_hashed(F.concat("host", "path")), code.alias("code"))
    corpus = judged.select(F.inline("keys")).select("h1", "h2", F.lit(0).alias("code"))
    universe = stored(corpus.unionByName(own).groupBy("h1", "h2").agg(F.max("code").alias("code")), "url-keys")
    parts = universe.filter("code > 0").count() // keys_at_once + 1
    for part in range(parts):
        keys = universe.filter(F.pmod("h1", F.lit(parts)) == part)
        known = build_cascade(keys.withColumn("listed", F.col("code") > 0))
        blocked = build_cascade(keys.filter("code > 0").withColumn("listed", F.col("code") == 2))
        found = _first_rule(known, blocked, part, parts)(F.col("keys.h1"), F.col("keys.h2"))
        earlier = (F.col("found") != 0) & ((F.col("first") == 0) | (F.abs("found") < F.abs("first")))
        judged = judged.withColumn("found", found).withColumn("first", F.when(earlier, F.col("found")).otherwise(F.col("first"))).drop("found")
        if part + 1 < parts:  # so that no task needs the filters of two parts
            judged = stored(judged, "judged-urls")
    verdict = F.when(F.col("first") == 0, default).when(F.col("first") < 0, BLOCK).otherwise(ALLOW)
    rule = F.when(F.col("first") != 0, F.get("keys", F.abs("first") - 1)["key"])
    return judged.select(F.col("id").alias(id_col), "host", "path", rule.alias("rule"), verdict.alias("verdict"))
