"""Entity resolution for people enrolled under multiple member ids.

Two members match if their names are within edit distance 1 and they agree on two of age, city and
join date. The algorithm finds every match without pairwise comparisons:

1. Each member gets one blocking key per pair of attributes. Identical names in a block are linked
   and deduplicated to one entry, so common placeholder names add no fuzzy matching cost.
2. Two names are within one edit if and only if they share a wildcard pattern: the same prefix and
   suffix around a gap of zero or one characters. Entries that share a pattern are linked.
3. Patterns are not enumerated. Each entry starts with a few candidate ranges for the gap, keyed by
   the characters outside the range. Only ranges shared with another entry are split further.
"""

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.graph import connected_components, build_star_edges
from riskloom.operators.joins import lookup_join
from riskloom.storage.scratch import materialize

MATCH_ATTRIBUTES = ("age", "city", "join_date")

# Number of subranges per split. The first pass uses fewer because it processes every entry.
FIRST_PARTS, LATER_PARTS = 3, 16


def cluster_duplicate_members(members: DataFrame) -> DataFrame:
    """Return each member with its cluster's lowest member id (``person_id``) and record count."""
    clusters = connected_components(build_match_edges(members)).withColumnRenamed(
        "node", "member_id"
    )
    return members.join(clusters, "member_id", "left").select(
        "member_id",
        F.coalesce("component", "member_id").alias("person_id"),
        F.coalesce("size", F.lit(1)).alias("records"),
    )


def build_match_edges(members: DataFrame) -> DataFrame:
    """Build edges (``node``, ``other``) with the same connectivity as the full match graph."""
    entries = _build_blocking_entries(
        materialize(members.select("member_id", "name", *MATCH_ATTRIBUTES))
    )
    names = materialize(
        entries.groupBy("block", "name").agg(
            F.min("node").alias("node"), F.count("*").alias("ids")
        )
    )
    duplicate_names = names.filter(F.col("ids") > 1).select(
        "block", "name", F.col("node").alias("other")
    )
    exact_edges = lookup_join(entries, materialize(duplicate_names), ["block", "name"])

    prefix, suffix = _prefix_and_suffix()
    patterns = _find_shared_gaps(names.drop("ids")).select(
        "node", "block", prefix, suffix
    )
    fuzzy_edges = build_star_edges(patterns, ["block", "before", "after"])
    return exact_edges.select("node", "other").unionByName(
        fuzzy_edges.select("node", "other")
    )


def _build_blocking_entries(members: DataFrame) -> DataFrame:
    attribute_cols = [F.col(name).cast("string") for name in MATCH_ATTRIBUTES]
    blocking_keys = [
        F.concat(F.lit(f"{pair_index}:"), left, F.lit(":"), right)
        for pair_index, (left, right) in enumerate(combinations(attribute_cols, 2))
    ]
    return members.select(
        F.col("member_id").alias("node"),
        F.replace(F.lower("name"), F.lit(" ")).alias("name"),
        F.explode(F.array(*blocking_keys)).alias("block"),
    ).filter((F.col("name") != "") & F.col("block").isNotNull())


def _find_shared_gaps(names: DataFrame) -> DataFrame:
    """Return each entry's gap positions (``first`` = ``last``) that may match another entry.

    ``kept`` is the number of characters outside the gap: the name's length, or one less.
    """
    length = F.length("name")
    ranges = names.withColumn(
        "kept", F.explode(F.array(length, length - 1))
    ).withColumns({"first": F.lit(0), "last": F.col("kept")})
    gaps: list[DataFrame] = []
    while not gaps or not ranges.isEmpty():
        shared_ranges = materialize(
            _filter_shared_ranges(
                _split_ranges(ranges, LATER_PARTS if gaps else FIRST_PARTS)
            )
        )
        gaps.append(shared_ranges.filter(F.col("first") == F.col("last")))
        ranges = shared_ranges.filter(F.col("first") < F.col("last"))
    return reduce(DataFrame.unionByName, gaps)


def _split_ranges(ranges: DataFrame, num_parts: int) -> DataFrame:
    return (
        ranges.withColumn("width", F.expr(f"int((last - first) div {num_parts:d}) + 1"))
        .withColumn("first", F.explode(F.sequence("first", "last", "width")))
        .withColumn("last", F.least("last", F.col("first") + F.col("width") - 1))
        .drop("width")
    )


def _filter_shared_ranges(ranges: DataFrame) -> DataFrame:
    """Keep ranges shared by multiple entries. Hash collisions only add extra candidates."""
    hashed_ranges = ranges.withColumn(
        "offer", F.xxhash64("block", "kept", "first", *_prefix_and_suffix())
    )
    shared_hashes = (
        hashed_ranges.groupBy("offer")
        .count()
        .filter(F.col("count") > 1)
        .select("offer")
    )
    return lookup_join(
        hashed_ranges, materialize(shared_hashes), ["offer"], "left_semi"
    ).drop("offer")


def _prefix_and_suffix() -> tuple[Column, Column]:
    prefix = F.left("name", "first")
    suffix = F.right("name", F.col("kept") - F.col("last"))
    return prefix.alias("before"), suffix.alias("after")
