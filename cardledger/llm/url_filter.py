"""URL verdicts from a cascade of Bloom filters that is exact over the corpus's own keys."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.sources.locations import write_and_reread

MOST_FILTER_BYTES = 64 * 1024 * 1024
HASHES = 5
BITS_PER_KEY = 10


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, below a path prefix that starts with ``/``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """The lower-cased part between ``://`` and the next ``/``, ``?`` or ``#``; empty without one."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def candidate_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Every rule text that could fit a URL.

    These are the host and its parent domains, each with the path's beginnings of the
    lengths that listed rules have.
    """
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = F.filter(F.array(*map(F.lit, path_lengths)), lambda n: n <= F.length(path))
    return F.flatten(F.transform(domains, lambda d: F.transform(
        lengths, lambda n: F.concat(d, F.substring(path, F.lit(1), n)))))


def _position(key: Column, number: Column, bits: int) -> Column:
    """Where the filter has its ``number``-th bit for a key."""
    return F.pmod(F.xxhash64(key, number), F.lit(bits))


@dataclass(frozen=True)
class BloomLevel:
    """One filter: its bits as hexadecimal digits, inlined into the query as one constant."""

    level: int
    digits: bytes

    def might_hold(self, key: Column) -> Column:
        digits, bits = F.lit(self.digits), 4 * len(self.digits)

        def is_set(number: Column) -> Column:
            at = _position(key, number, bits)
            code = F.ascii(F.substring(digits, F.shiftright(at, 2).cast("int") + 1, F.lit(1)).cast("string"))
            return F.getbit(code - F.when(code > 57, 55).otherwise(48), (3 - at % 4).cast("int")) == 1

        return F.forall(F.array(*[F.lit(self.level * HASHES + i) for i in range(HASHES)]), is_set)


def filter_bytes(keys: int) -> int:
    """The size of a filter of so many keys."""
    return 16 * math.ceil(keys * BITS_PER_KEY / 64)


def build_level(keys: DataFrame, level: int) -> BloomLevel | None:
    """A filter of the ``key`` column's values; None without any."""
    size = filter_bytes(keys.count())
    if not size:
        return None
    numbers = F.array(*[F.lit(level * HASHES + i) for i in range(HASHES)])
    at = keys.select(F.explode(F.transform(numbers, lambda i: _position(F.col("key"), i, 4 * size))).alias("bit"))
    words = (at.groupBy(F.floor(F.col("bit") / 64).alias("id"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), (63 - F.col("bit") % 64).cast("int")))
                  .alias("value")))
    filled = keys.sparkSession.range(size // 16).join(words, "id", "left").select(
        F.struct("id", F.lpad(F.hex(F.coalesce("value", F.lit(0))), 16, "0").alias("digits")).alias("word"))
    digits = F.array_join(F.transform(F.array_sort(F.collect_list("word")), lambda w: w["digits"]), "")
    return BloomLevel(level, bytes(filled.agg(digits.cast("binary")).first()[0]))


class FilterCascade:
    """Exact membership of listed keys among the keys of a known universe, without a join.

    Level 0 holds the listed keys. Each later level holds the keys of the other side
    that the levels before let through by mistake, until there are none. A key is
    listed if the first level that lacks it has an odd number. ``universe`` may repeat
    keys: only those that pass the first level are brought together.
    """

    def __init__(self, listed: DataFrame, universe: DataFrame):
        inside = write_and_reread(listed.select("key").distinct(), "listed-keys")
        self.levels: list[BloomLevel] = []
        outside = None
        while (level := build_level(inside, len(self.levels))) is not None:
            self.levels.append(level)
            if outside is None:
                passed = universe.select("key").where(level.might_hold(F.col("key"))).distinct()
                wrong = passed.join(inside, "key", "left_anti")
            else:
                wrong = outside.where(level.might_hold(F.col("key")))
            inside, outside = write_and_reread(wrong, "false-positives"), inside

    def holds(self, key: Column) -> Column:
        verdict = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(self.levels):
            verdict = F.when(~level.might_hold(key), F.lit(level.level % 2 == 1)).otherwise(verdict)
        return verdict


def judge_urls(pages: DataFrame, rules: DataFrame | list[Rule], otherwise: str = "allow",
               url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has ``verdict``, ``host`` and ``path``. The longest fitting rule decides; ``rule`` is its
    host and path, or NULL if none fits, and then the verdict is ``otherwise``, since a URL whose
    keys are on no list has nothing against it. Of rules for the same host and path, that
    with the greatest verdict counts. A NULL URL, or one without ``://``, has an empty host
    and path and fits no rule. Columns of these four names in ``pages`` are replaced.

    The filters cover the keys of all URLs, so their answers are exact for this table. Each
    task holds them whole; a list that is too long for that is joined to the URLs' keys.
    """
    spark = pages.sparkSession
    judged = pages.withColumns({"host": host_of(F.col(url_col)), "path": path_of(F.col(url_col))})
    if not isinstance(rules, DataFrame):
        rules = spark.createDataFrame([(r.verdict, r.host, r.path) for r in rules],
                                      "verdict string, host string, path string")
    listed = write_and_reread(
        rules.groupBy(F.concat("host", "path").alias("key"))
        .agg(F.max("verdict").alias("verdict"), F.max(F.length("path")).alias("path_length")), "url-rules")
    found = listed.agg(F.count("key"), F.array_sort(F.collect_set("path_length")), F.collect_set("verdict")).first()
    n_rules, lengths, verdicts = found
    if not n_rules:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)})
    keys = candidate_keys(F.col("host"), F.col("path"), lengths)
    if filter_bytes(n_rules) > MOST_FILTER_BYTES:
        return _judge_by_join(judged, listed, keys, otherwise)
    universe = judged.select("host", "path").distinct().select(F.explode(keys).alias("key"))
    cascades = {name: FilterCascade(listed.where(F.col("verdict") == name), universe) for name in sorted(verdicts)}
    on_a_list = lambda key: reduce(lambda a, b: a | b, [c.holds(key) for c in cascades.values()])
    fitting = F.transform(F.filter(keys, on_a_list), lambda key: F.struct((-F.length(key)).alias("order"), key.alias("key")))
    judged = judged.withColumn("rule", F.array_min(fitting)["key"])
    verdict = F.lit(otherwise)
    for name, cascade in cascades.items():
        verdict = F.when(F.col("rule").isNotNull() & cascade.holds(F.col("rule")), F.lit(name)).otherwise(verdict)
    return judged.withColumn("verdict", verdict)


def _judge_by_join(judged: DataFrame, listed: DataFrame, keys: Column, otherwise: str) -> DataFrame:
    urls = judged.select("host", "path").distinct()
    best = (urls.select("host", "path", F.explode(keys).alias("key")).join(listed, "key").groupBy("host", "path")
            .agg(F.min(F.struct((-F.length("key")).alias("order"), "key", "verdict")).alias("best"))
            .select("host", "path", F.col("best.key").alias("rule"), F.col("best.verdict").alias("found")))
    return (judged.drop("rule", "verdict").join(best, ["host", "path"], "left")
            .withColumn("verdict", F.coalesce("found", F.lit(otherwise)))
            .select(*[c for c in judged.columns if c not in ("rule", "verdict")], "rule", "verdict"))
