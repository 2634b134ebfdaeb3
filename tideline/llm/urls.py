"""URL filter: rules for hosts and paths, then a list of blocked pages.

The list is checked in two steps. A blocked Bloom filter, in which each URL sets
its bits within one block of 512, lets most unlisted URLs pass without any
shuffle. Only possible hits go on to an exact join with the list, which clears
those that the filter took for listed by mistake.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.tables import kept, read

WORDS = 8
BITS_PER_URL = 12
#: The filter ends at this many blocks (8 MB); a longer list has more possible hits for the exact join.
MOST_BLOCKS = 1 << 17

RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"))
#: Host names under which no page is wanted.
BLOCKED_NAMES = ("adult-x", "ads-track", "casino-win", "cheap-pills", "free-bets", "spam-farm")


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, with A to Z lower-cased; empty if there is none."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(host: Column, path: Column) -> Column:
    """One form for the addresses of a page: no ``www`` or ``m`` host, page ending or last slash."""
    return F.concat(F.regexp_replace(host, r"^(www|m)\.", ""), F.regexp_replace(path, r"(\.html?|/)$", ""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """Struct of rule and verdict of the longest rule that fits, else null."""
    ordered = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    fits = [(F.concat(F.lit("."), host).endswith("." + name) & path.startswith(start),
             F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))) for name, start, verdict in ordered]
    return F.coalesce(*(F.when(fit, found) for fit, found in fits)) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def _bits(key: Column, word: int) -> Column:
    """The bit that a URL sets in one word of its block."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(key, F.lit(word)), F.lit(64)).cast("int"))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(-1)), F.lit(blocks)).cast("int")


def bloom_blocks(listed: DataFrame, key: str, blocks: int) -> DataFrame:
    """The filter as a table of at most ``blocks`` rows: block and its words."""
    return listed.select(_block(F.col(key), blocks).alias("_block"), *(_bits(F.col(key), i).alias(f"w{i}") for i in range(WORDS))) \
        .groupBy("_block").agg(*(F.bit_or(f"w{i}").alias(f"_w{i}") for i in range(WORDS)))


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """``pages`` with host, path, rule and verdict, ``allow`` or ``block``.

    The longest fitting rule decides; a rule fits its host, all subdomains, and
    paths that start like its own. Without a rule, a page is blocked if its
    canonical URL is in ``listed.url``, which may hold any form of it, nulls and
    repeats. A null URL, or one without ``://``, has an empty host and path and
    is allowed. Columns of ``pages`` with the added names are replaced.
    """
    exact = kept(listed.select(canonical(host_of(F.col("url")), path_of(F.col("url"))).alias("_key"))
                 .where("_key != ''").distinct(), "listed-urls")
    blocks = max(1, min(MOST_BLOCKS, -(-exact.count() * BITS_PER_URL // (64 * WORDS))))
    bloom = kept(bloom_blocks(exact, "_key", blocks), "bloom")
    added = ["host", "path", "rule", "verdict"]
    rest = [c for c in pages.columns if c not in added]
    judged = pages.select(*rest, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")) \
        .withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules)) \
        .withColumn("_key", canonical(F.col("host"), F.col("path"))).withColumn("_block", _block(F.col("_key"), blocks))
    set_bits = reduce(lambda a, b: a & b, (
        F.coalesce(F.col(f"_w{i}").bitwiseAND(_bits(F.col("_key"), i)) != 0, F.lit(False)) for i in range(WORDS)))
    # The filter has a bounded number of rows, see MOST_BLOCKS.
    tested = judged.join(F.broadcast(bloom), "_block", "left").withColumn("_maybe", F.col("_rule").isNull() & set_bits)
    hits = tested.where("_maybe").join(exact.withColumn("_listed", F.lit(True)), "_key", "left")
    clear = tested.where("not _maybe").withColumn("_listed", F.lit(None).cast("boolean"))
    columns = [*rest, "host", "path", F.col("_rule.rule").alias("rule"),
               F.coalesce("_rule.verdict", F.when(F.col("_listed"), "block").otherwise("allow")).alias("verdict")]
    return clear.select(columns).unionByName(hits.select(columns))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict for the URL of every page in ``pages``; listed are the pages of hosts with an unwanted name."""
    pages = read(spark, base_dir, "pages").select("page_id", "url")
    unwanted = F.arrays_overlap(F.split(host_of(F.col("url")), r"\."), F.array(*map(F.lit, BLOCKED_NAMES)))
    return judge_urls(pages, pages.where(unwanted).select("url")).select("page_id", "host", "path", "rule", "verdict")
