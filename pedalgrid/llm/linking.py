"""Find connected components and pairs of similar sets from candidate buckets.

Any two sets that share a bucket may be similar, but enumerating all pairs of a million near-duplicates is infeasible.
Sets are therefore first compared with one pivot per bucket, which links most near-duplicates in a linear number of
comparisons. Every pair that still spans two components is then compared. Pairs within a component cannot change the
result and are never generated, so the components match those of an all-pairs comparison.

All joins are plain joins of materialized tables, so Spark can split their skewed keys.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalgrid.operators.components import connected_components
from pedalgrid.sources.folders import materialize

OUTLIER_THRESHOLD = 64


def similar_components(
    sets: DataFrame,
    postings: DataFrame,
    percent: int,
    few_strays: int = OUTLIER_THRESHOLD,
) -> DataFrame:
    """Return each linked ``node`` and its ``component``, identified by the component's minimum node.

    ``sets`` has ``node``, ``size``, ``shingles`` (at least those shared with other sets) and a ``group`` of sets with
    the same size and postings. ``postings`` has ``bucket``, ``group``, ``size`` and ``reach``, the group's maximum
    overlap with a candidate first matched in that bucket. Both must be materialized. Two sets are linked if they share
    a bucket and their Jaccard similarity is at least ``percent`` percent.

    More pivots are tried while a bucket has more than ``few_strays`` outliers (sets outside its largest component) and
    each attempt halves the remaining pairs. This affects only performance, not the result.
    """
    links = [
        _verified(_initial_candidate_pairs(sets, postings, percent), sets, percent)
    ]
    prev_pair_count = float("inf")
    for attempt in count():
        labels = _label_by_min_node(links)
        labelled = sets.join(labels, "node", "left")
        members = materialize(
            labelled.selectExpr(
                "node", "group", "coalesce(component, node) AS component"
            )
        )
        entries, max_outliers, pair_count = _find_unresolved_buckets(
            members, postings, percent
        )
        if not max_outliers:
            return labels
        if max_outliers <= few_strays or 2 * pair_count > prev_pair_count:
            break
        priority = F.struct(
            "stray", "strong", F.xxhash64(F.lit(attempt), "bucket", "leader")
        )
        links.append(_verified(_pivot_pairs(entries, priority, percent), sets, percent))
        prev_pair_count = pair_count
    final_links = _verified(
        _remaining_candidate_pairs(entries, members, percent), sets, percent
    )
    return (
        labels if final_links.isEmpty() else _label_by_min_node([*links, final_links])
    )


def similar_pairs(sets: DataFrame, postings: DataFrame, percent: int) -> DataFrame:
    """Return the distinct links behind :func:`similar_components`: node ``a``, a smaller node ``b`` and ``jaccard``.

    The smaller of two linked groups always matches within its index prefix. Restricting that side of the join avoids
    pairing the many entries that only share a passage.
    """
    is_ordered = F.expr("x.size < y.size OR (x.size = y.size AND x.group <= y.group)")
    group_pairs = materialize(
        postings.filter(_in_index_prefix(percent))
        .alias("x")
        .join(postings.alias("y"), _passes_length_position_filter(percent) & is_ordered)
        .selectExpr("x.group AS one", "y.group AS other")
        .distinct()
    )
    members = sets.select("group", "node")
    left_expanded = materialize(group_pairs.join(members.toDF("one", "a"), "one"))
    pairs = left_expanded.join(members.toDF("other", "b"), "other").filter(
        "one <> other OR a > b"
    )
    return _verify_pairs(
        pairs.selectExpr("greatest(a, b) AS a", "least(a, b) AS b"), sets, percent
    )


def _meets_threshold(
    overlap: Column, size: Column, other_size: Column, percent: int
) -> Column:
    return (100 + percent) * overlap.cast("bigint") >= percent * (
        size.cast("bigint") + other_size
    )


def _in_index_prefix(percent: int) -> Column:
    """Check whether an entry's maximum overlap meets the threshold against a set of the same size."""
    return _meets_threshold(F.col("reach"), F.col("size"), F.col("size"), percent)


def _passes_length_position_filter(percent: int) -> Column:
    """Check whether entries ``x`` and ``y`` share a bucket and pass the length and position filter."""
    max_overlap = F.least("x.reach", "y.reach")
    return (F.col("x.bucket") == F.col("y.bucket")) & _meets_threshold(
        max_overlap, F.col("x.size"), F.col("y.size"), percent
    )


def _is_candidate_pair(percent: int) -> Column:
    return (
        F.col("x.component") != F.col("y.component")
    ) & _passes_length_position_filter(percent)


def _initial_candidate_pairs(
    sets: DataFrame, postings: DataFrame, percent: int
) -> DataFrame:
    """Pair each set with its group's leader (minimum node), and each leader with the pivot of each of its buckets."""
    leaders = materialize(sets.groupBy("group").agg(F.min("node").alias("leader")))
    entries = materialize(
        postings.join(leaders, "group").withColumn("component", F.col("leader"))
    )
    intra_group_pairs = (
        sets.join(leaders, "group")
        .selectExpr("node AS a", "leader AS b")
        .filter("a <> b")
    )
    return intra_group_pairs.union(
        _pivot_pairs(
            entries, F.struct(F.col("reach") / F.col("size"), "leader"), percent
        )
    )


def _pivot_pairs(entries: DataFrame, priority: Column, percent: int) -> DataFrame:
    pivot = F.max_by(F.struct("leader", "component", "size", "reach"), priority)
    pivots = materialize(
        entries.groupBy("bucket").agg(pivot.alias("pivot")).select("bucket", "pivot.*")
    )
    return (
        entries.alias("x")
        .join(pivots.alias("y"), _is_candidate_pair(percent))
        .selectExpr("x.leader AS a", "y.leader AS b")
    )


def _find_unresolved_buckets(
    members: DataFrame, postings: DataFrame, percent: int
) -> tuple[DataFrame, int, float]:
    """Return the entries of multi-component buckets, the maximum outliers per bucket and the estimated pairs left.

    An entry represents the members of one group in one component. ``stray`` marks outliers, the entries outside the
    bucket's largest component. ``strong`` marks entries in the index prefix, as the smaller of two linked entries is.
    """
    subgroups = members.groupBy("group", "component").agg(
        F.min("node").alias("leader"), F.count("*").alias("n")
    )
    entries = materialize(
        postings.join(subgroups, "group").withColumn(
            "strong", _in_index_prefix(percent)
        )
    )
    buckets = materialize(
        entries.groupBy("bucket", "component")
        .agg(F.sum("n").alias("n"), F.max("strong").alias("strong"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("n", "component")).alias("main"),
            F.sum("n").alias("n"),
            F.max("strong").alias("strong"),
        )
        .filter("strong AND n > main.n")
        .selectExpr(
            "bucket",
            "main.component AS main",
            "n - main.n AS strays",
            "double(n) * (n - main.n) AS pairs",
        )
    )
    max_outliers, pair_count = buckets.agg(F.max("strays"), F.sum("pairs")).first()
    entries = entries.join(buckets.select("bucket", "main"), "bucket").withColumn(
        "stray", F.expr("component <> main")
    )
    return materialize(entries) if max_outliers else entries, max_outliers, pair_count


def _remaining_candidate_pairs(
    entries: DataFrame, members: DataFrame, percent: int
) -> DataFrame:
    """Filter the pairs of groups in different components, then expand them into pairs of members."""
    allowed_prefix_flags = F.expr(
        "explode(if(strong, array(true, false), array(true)))"
    )
    subgroup_keys = [F.struct(f"{side}.group", f"{side}.component") for side in "xy"]
    is_eligible = F.expr(
        "x.partner_strong = y.strong AND (NOT y.stray OR x.leader < y.leader)"
    )
    group_pairs = (
        entries.filter("stray")
        .withColumn("partner_strong", allowed_prefix_flags)
        .alias("x")
        .join(entries.alias("y"), _is_candidate_pair(percent) & is_eligible)
        .select(
            F.greatest(*subgroup_keys).alias("one"),
            F.least(*subgroup_keys).alias("other"),
        )
        .distinct()
    )
    subgroup_nodes = members.select(F.struct("group", "component"), "node")
    return (
        group_pairs.join(subgroup_nodes.toDF("one", "a"), "one")
        .join(subgroup_nodes.toDF("other", "b"), "other")
        .select("a", "b")
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    for side in "ab":
        pairs = pairs.join(
            sets.select("node", "size", "shingles").toDF(
                side, f"size_{side}", f"shingles_{side}"
            ),
            side,
        )
    overlap = F.size(F.array_intersect("shingles_a", "shingles_b"))
    size_a = F.col("size_a")
    size_b = F.col("size_b")
    jaccard = overlap / (size_a + size_b - overlap)
    return pairs.filter(_meets_threshold(overlap, size_a, size_b, percent)).select(
        "a", "b", jaccard.alias("jaccard")
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    return materialize(_verify_pairs(pairs.distinct(), sets, percent).select("a", "b"))


def _label_by_min_node(links: list[DataFrame]) -> DataFrame:
    labels = connected_components(reduce(DataFrame.union, links))
    min_nodes = materialize(
        labels.groupBy("component").agg(F.min("node").alias("least"))
    )
    return labels.join(min_nodes, "component").selectExpr("node", "least AS component")
