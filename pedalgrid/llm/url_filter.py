"""Match URLs to host and path rules with Bloom filter cascades (Larisch et al., 2017), using only SQL functions.

The first level of a cascade encodes the listed keys. The second encodes the first level's false positives among the
corpus keys, the third encodes the second's false positives among the listed keys, and so on until none remain.
Membership tests are then exact for every key in that corpus, use a few bytes per listed key and require no join.
"""

import math
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.llm import corpus
from pedalgrid.sources.folders import materialize, scratch_scope

# Site rules for the corpus, as (verdict, host, path prefix).
SITE_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
RULES_PER_CASCADE = 1_000_000
_MIN_HASHES, _MAX_HASHES = 3, 32
_URL_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Level:
    """A single Bloom filter in a cascade. The level ``number`` seeds its hash functions."""

    number: int
    hashes: int
    words: list[int]

    @classmethod
    def build(cls, keys: DataFrame, num_keys: int, number: int, hashes: int) -> "Level":
        level = cls(
            number, hashes, [0] * math.ceil(num_keys * hashes / math.log(2) / 64)
        )
        word_index, bit_index = level._place(F.col("key"), F.col("hash_no"))
        bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        probes = keys.withColumn("hash_no", F.explode(level._hash_numbers()))
        for index, bits in probes.groupBy(word_index).agg(F.bit_or(bit_mask)).collect():
            level.words[index] = bits
        return level

    def accepts(self, key: Column) -> Column:
        # Spark constant-folds this into a single array literal.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast(
            "array<bigint>"
        )

        def is_bit_set(hash_no: Column) -> Column:
            word_index, bit_index = self._place(key, hash_no)
            return F.getbit(words[word_index], bit_index) == 1

        return F.forall(self._hash_numbers(), is_bit_set)

    def _hash_numbers(self) -> Column:
        return F.sequence(F.lit(1), F.lit(self.hashes))

    def _place(self, key: Column, hash_no: Column) -> tuple[Column, Column]:
        hash_inputs = F.lit(self.number), hash_no, key
        return F.pmod(F.xxhash64(*hash_inputs), F.lit(len(self.words))).cast(
            "int"
        ), F.hash(*hash_inputs).bitwiseAND(63)


@dataclass(frozen=True)
class Cascade:
    """A Bloom filter cascade. Membership tests are exact for keys in the universe it was built from."""

    levels: list[Level]

    @classmethod
    def build(cls, listed_keys: DataFrame, universe: DataFrame) -> "Cascade":
        """Build a cascade. Both inputs need a non-null ``key`` column; only ``universe`` may contain duplicates.

        The first level is sized for about as many false positives as there are listed keys, so the cascade grows
        linearly with the list and only logarithmically with the universe.
        """
        with scratch_scope(listed_keys.sparkSession):
            included, excluded, levels = materialize(listed_keys), universe, []
            num_excluded = universe.agg(F.approx_count_distinct("key")).first()[0]
            while num_included := included.count():
                num_hashes = min(
                    _MAX_HASHES,
                    max(_MIN_HASHES, (num_excluded // num_included).bit_length()),
                )
                levels.append(
                    Level.build(included, num_included, len(levels), num_hashes)
                )
                false_positives = excluded.filter(levels[-1].accepts(F.col("key")))
                if len(levels) == 1:
                    false_positives = false_positives.distinct().exceptAll(included)
                included, excluded, num_excluded = (
                    materialize(false_positives),
                    included,
                    num_included,
                )
        return cls(levels)

    def contains(self, key: Column) -> Column:
        """Test membership: a key is listed if it passes an odd number of levels before the first rejection."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.accepts(key) & ~is_member
        return is_member


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    unlisted: str = "allow",
    rules_per_cascade: int = RULES_PER_CASCADE,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each page, keeping duplicates and null IDs.

    The host is the part of ``url`` between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lowercased.
    The path runs from there to the next ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has the columns ``verdict`` (``allow`` or ``block``), ``host`` and ``path``. A rule matches URLs on its
    host or any subdomain by path prefix; a null path matches all paths. The longest rule takes precedence, with ties
    broken by the longer host. A rule listed with both verdicts blocks, and invalid rules are ignored. URLs with no
    matching rule get the default verdict, ``unlisted``.

    Large rule sets are split into partitions of about ``rules_per_cascade`` rules, each requiring a pass over the URLs,
    to limit task size to a few megabytes.
    """
    rules = materialize(_validate_rules(rules))
    num_rules, max_depth, path_lengths = rules.agg(
        F.count("*"), F.max("depth"), F.collect_set("path_length")
    ).first()
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PATTERN, group)
        for group in (1, 2)
    )
    null_rule = F.lit(None).cast(
        "struct<length: int, host_length: int, rule: string, blocks: boolean>"
    )
    urls = pages.select(
        "page_id",
        _ascii_lower(host).alias("host"),
        path.alias("path"),
        null_rule.alias("best"),
    )

    keys = _candidate_keys(max_depth or 1, path_lengths)
    num_partitions = math.ceil(num_rules / rules_per_cascade)
    for partition_id in range(num_partitions):
        urls = materialize(urls) if partition_id else urls
        partition_rules = rules.filter(
            F.pmod(F.xxhash64("key"), F.lit(num_partitions)) == partition_id
        )
        urls = urls.withColumn(
            "best", F.greatest("best", _match_best_rule(urls, keys, partition_rules))
        )
    verdict = (
        F.when(F.col("best").isNull(), unlisted)
        .when(F.col("best.blocks"), "block")
        .otherwise("allow")
    )
    return urls.select("page_id", "host", "path", "best.rule", verdict.alias("verdict"))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _validate_rules(rules: DataFrame) -> DataFrame:
    """Drop invalid rules and deduplicate by ``key`` (host + path, which is unambiguous since hosts have no slash)."""
    return (
        rules.select(
            "verdict",
            _ascii_lower(F.col("host")).alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
        )
        .filter(
            "verdict IN ('allow', 'block') AND NOT contains(host, '/') AND left(path, 1) IN ('', '/')"
        )
        .groupBy(
            F.concat("host", "path").alias("key"),
            F.size(F.split("host", r"\.")).alias("depth"),
            F.length("path").alias("path_length"),
        )
        .agg(F.max(F.col("verdict") == "block").alias("blocks"))
    )


def _candidate_keys(max_depth: int, path_lengths: list[int]) -> Column:
    """Build a URL's candidate rule keys: host suffixes up to ``max_depth`` crossed with prefixes of ``path_lengths``."""
    host_suffixes = F.array_distinct(
        F.expr(
            f"transform(sequence(1, {max_depth}), n -> substring_index(host, '.', -n))"
        )
    )
    prefix_lengths = F.filter(
        F.lit(sorted(path_lengths)).cast("array<int>"),
        lambda length: length <= F.length("path"),
    )
    return F.flatten(
        F.transform(
            host_suffixes,
            lambda suffix: F.transform(
                prefix_lengths, lambda n: F.concat(suffix, F.left("path", n))
            ),
        )
    )


def _match_best_rule(urls: DataFrame, keys: Column, rules: DataFrame) -> Column:
    """Return the best matching rule, using one cascade to find rule keys and another to identify blocking rules."""
    rule_cascade = Cascade.build(
        rules.select("key"), urls.select(F.explode(keys).alias("key"))
    )
    block_cascade = Cascade.build(
        rules.filter("blocks").select("key"), rules.select("key")
    )

    def to_match_struct(key: Column) -> Column:
        return F.struct(
            F.length(key).alias("length"),
            F.length(F.substring_index(key, "/", 1)).alias("host_length"),
            key.alias("rule"),
            block_cascade.contains(key).alias("blocks"),
        )

    return F.array_max(
        F.transform(
            F.filter(keys, lambda key: rule_cascade.contains(key)), to_match_struct
        )
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to the site rules. Pages with no matching rule are allowed."""
    rule_structs = [F.struct(*map(F.lit, rule)) for rule in SITE_RULES]
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.array(*rule_structs)))
        .toDF("verdict", "host", "path")
    )
    return apply_url_rules(corpus.read(spark, data_dir, "pages"), rules)


PAGE_VERDICTS_SQL = f"""
WITH urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '{_URL_PATTERN}', 1), '{ascii_uppercase}', '{ascii_lowercase}') AS host,
           regexp_extract(coalesce(url, ''), '{_URL_PATTERN}', 2) AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(site || start, length(site || start)) AS rule,
       coalesce(arg_max(verdict, length(site || start)), 'allow') AS verdict
FROM urls LEFT JOIN (VALUES {", ".join(map(repr, SITE_RULES))}) rules(verdict, site, start)
     ON ends_with('.' || host, '.' || site) AND starts_with(path, start)
GROUP BY ALL
"""
