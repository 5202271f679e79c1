"""Near-duplicate grouping by an exact Jaccard self-join on word shingles, without listing pairs.

1. Deduplicate identical shingle sets, reduce each set to weighted tokens (see ``shingles``), and
   prune sets that overlap too little with the rest of the corpus.
2. Apply prefix filtering: with tokens ordered rarest first, two similar sets share a token in both
   prefixes. The remaining weight at that token gives a set's *reach*, the maximum size of a match.
3. Assign each set to a *hub*, the set with the highest reach at one of its prefix tokens. Split a
   hub's sets into size-bounded blocks and search each block together with its hub (see
   ``divide_skip``). This connects a large cluster of near duplicates in linear time, across many
   tasks.
4. For each prefix token that still spans several groups, the sets outside the largest group search
   every block that may contain a match from another group, so no edge is missed.

In a block search, *guests* are the query sets and *hosts* are the sets they are matched against.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.divide_skip import InvertedIndex, find_spanning_edges
from riskloom.llm.documents import ROW_KEY, make_temp_column_names, row_key
from riskloom.llm.shingles import describe_sets, build_token_profiles
from riskloom.llm.spans import counts_to_bounds, from_lists, bounds_to_group_ids
from riskloom.operators.graph import connected_components
from riskloom.operators.joins import lookup_join
from riskloom.session import session_settings
from riskloom.storage.scratch import materialize

SHINGLE_WORDS = 5
THRESHOLD = Fraction(3, 4)
BLOCK_SETS = 256
POSTING_SETTINGS = {
    # The postings' shuffle files exceed the corpus size, so delete them once the result is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A retried task renumbers its rows if their order changes, so downstream tasks must rerun.
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: Fraction = THRESHOLD,
    shingle_size: int = SHINGLE_WORDS,
    block_size: int = BLOCK_SETS,
) -> DataFrame:
    """Return each row's ``doc_id``, row key, ``n_shingles``, ``component_id`` and ``is_first``.

    Two documents are connected if the Jaccard similarity of their shingles is at least
    ``threshold``. ``component_id`` is the smallest id in the connected component, and ``is_first``
    marks that document. A null text, or one without words, has no shingles and no edges. Rows are
    compared by text only, so duplicate rows share a group. Null ids sort last, so ``component_id``
    is null if the group has no other id. Other columns are ignored, and ``block_size`` does not
    affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    threshold = Fraction(threshold).limit_denominator(10_000)
    doc_sets = describe_sets(docs, shingle_size)
    doc_key = F.struct(*ROW_KEY, "doc_id")
    distinct_sets = (
        doc_sets.filter(F.col("n_shingles") > 0)
        .groupBy("set_id")
        .agg(F.min(doc_key).alias("first"))
    )
    with session_settings(docs.sparkSession, POSTING_SETTINGS):
        profiles = materialize(
            build_token_profiles(docs, doc_sets, shingle_size)
            .filter(
                F.col("shared") * threshold.denominator
                >= F.col("size") * threshold.numerator
            )
            .dropDuplicates(["set_id"])
        )
    groups = _cluster_similar_sets(profiles, threshold, block_size)

    labeled_sets = materialize(distinct_sets.join(groups, "set_id", "left"))
    first_by_group = (
        labeled_sets.dropna(subset="group")
        .groupBy("group")
        .agg(F.min("first").alias("leader"))
    )
    representatives = lookup_join(
        labeled_sets, first_by_group, ["group"], "left"
    ).select("set_id", F.coalesce("leader", "first").alias("first"))
    representative_key = F.coalesce("first", doc_key)
    return lookup_join(
        doc_sets.drop("sample"), representatives, ["set_id"], "left"
    ).select(
        "doc_id",
        *ROW_KEY,
        "n_shingles",
        representative_key["doc_id"].alias("component_id"),
        (representative_key == doc_key).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: Fraction = THRESHOLD, shingle_size: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each ``find_near_duplicate_groups`` group.

    Rows with the same id and text are deduplicated too, even if the text has no words.
    """
    *join_keys, row_number_col = make_temp_column_names(*ROW_KEY, "copy")
    representatives = find_near_duplicate_groups(docs, threshold, shingle_size).filter(
        "is_first"
    )
    representatives = representatives.select(*ROW_KEY).distinct().toDF(*join_keys)
    tiebreak_cols = [
        "`" + name.replace("`", "``") + "`" for name in docs.columns if name != "text"
    ]
    dedup_window = Window.partitionBy(*join_keys).orderBy(
        F.struct(*tiebreak_cols).cast("string")
    )
    return (
        docs.withColumns(dict(zip(join_keys, row_key())))
        .withColumn(row_number_col, F.row_number().over(dedup_window))
        .filter(F.col(row_number_col) == 1)
        .join(representatives.hint("shuffle_hash"), join_keys)
        .drop(*join_keys, row_number_col)
    )


def _cluster_similar_sets(
    profiles: DataFrame, threshold: Fraction, block_size: int
) -> DataFrame:
    """Return the connected component label (``group``) of each ``set_id`` that has a match."""
    prefixes = _build_prefix_index(profiles, threshold)
    is_eligible_hub = (F.col("hub.size") <= F.col("reach")) & (
        F.col("size") <= F.col("hub.reach")
    )
    last_eligible_hub = F.min_by("hub.set_id", F.when(is_eligible_hub, F.col("reach")))
    hubs = prefixes.groupBy("set_id").agg(
        F.coalesce(last_eligible_hub, "set_id").alias("hub")
    )
    assignments, blocks = _split_into_blocks(materialize(hubs), "hub", block_size)
    assignments = materialize(assignments.drop("hub"))

    hosts = blocks.select(F.col("hub").alias("set_id"), "part")
    hosts, guests = (
        df.withColumn("group", F.col("set_id")) for df in (hosts, assignments)
    )
    groups = _label_components(
        _search(profiles, hosts, guests, threshold, among_guests=True)
    )

    labeled_sets = assignments.withColumnRenamed("part", "block").join(
        groups, "set_id", "left"
    )
    labeled_sets = materialize(
        labeled_sets.withColumn("group", F.coalesce("group", "set_id"))
    )
    candidate_blocks = _visits(prefixes.drop("hub").join(labeled_sets, "set_id"))
    guests, parts = _split_into_blocks(candidate_blocks, "block", block_size)
    new_edges = _search(
        profiles,
        labeled_sets.join(parts, "block"),
        guests,
        threshold,
        among_guests=False,
    )
    return groups if new_edges.isEmpty() else _label_components(new_edges.union(groups))


def _build_prefix_index(profiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's ``size``, ``reach`` and ``hub`` for every prefix ``token`` that may match.

    The overlap of two sets is at most the suffix weight starting at their first shared token.
    """
    overlap_ratio = threshold / (1 + threshold)

    def iter_prefix_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (tokens, bounds), (weights, _) = map(
                from_lists, (batch["tokens"], batch["weights"])
            )
            row_ids = bounds_to_group_ids(bounds)
            cum_weights = counts_to_bounds(weights)
            suffix_weights = cum_weights[bounds[row_ids + 1]] - cum_weights[:-1]
            sizes = batch["size"].to_numpy()[row_ids]
            all_entries = {
                "token": tokens,
                "set_id": batch["set_id"].take(row_ids),
                "size": sizes,
                "reach": suffix_weights
                * overlap_ratio.denominator
                // overlap_ratio.numerator
                - sizes,
            }
            in_prefix = (
                suffix_weights * threshold.denominator >= sizes * threshold.numerator
            )
            yield pa.record_batch(all_entries).filter(in_prefix)

    schema = "token bigint, set_id bigint, size bigint, reach bigint"
    prefixes = materialize(profiles.mapInArrow(iter_prefix_entries, schema))
    token_stats = prefixes.groupBy("token").agg(
        F.max(F.struct("reach", "set_id", "size")).alias("hub"),
        F.min("size").alias("smallest"),
        F.count("*").alias("holders"),
    )
    return materialize(
        lookup_join(prefixes, token_stats.filter(F.col("holders") > 1), ["token"])
        .filter(
            (F.col("smallest") <= F.col("reach"))
            & (F.col("size") <= F.col("hub.reach"))
        )
        .drop("smallest", "holders")
    )


def _visits(prefixes: DataFrame) -> DataFrame:
    """Return each set and its ``group``, paired with every ``block`` it still needs to search.

    For two similar sets in different groups, at least one is outside the largest group of their
    first shared token, and the smaller one has ``size <= reach``. Sets outside that group with
    ``size > reach`` can therefore be skipped as targets: their own searches find their matches.
    """
    prefixes = materialize(prefixes)
    multi_group_tokens = (
        prefixes.groupBy("token", "group")
        .count()
        .groupBy("token")
        .agg(
            F.max(F.struct("count", "group"))["group"].alias("largest"),
            F.count("*").alias("n"),
        )
        .filter(F.col("n") > 1)
    )
    entries = materialize(lookup_join(prefixes, multi_group_tokens, ["token"]))
    in_largest_group = F.col("group") == F.col("largest")
    targets = (
        entries.filter(in_largest_group | (F.col("size") <= F.col("reach")))
        .groupBy("token", "block", F.col("group").alias("host_group"))
        .agg(F.min("size").alias("host_size"), F.max("reach").alias("host_reach"))
    )
    return materialize(
        lookup_join(entries.filter(~in_largest_group).drop("block"), targets, ["token"])
        .filter(F.col("group") != F.col("host_group"))
        .filter(
            (F.col("host_size") <= F.col("reach"))
            & (F.col("size") <= F.col("host_reach"))
        )
        .select("set_id", "group", "block")
        .distinct()
    )


def _split_into_blocks(
    df: DataFrame, key: str, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Salt each key into parts of about ``block_size`` sets.

    Return the rows with a ``part`` column added, and all parts of each key.
    """
    part_counts = df.groupBy(key).agg(F.ceil(F.count("*") / block_size).alias("parts"))
    salted_key = F.xxhash64(key, F.pmod("set_id", "parts"))
    salts = part_counts.select(
        key, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("number")
    )
    return (
        lookup_join(df, part_counts, [key])
        .withColumn("part", salted_key)
        .drop("parts"),
        salts.select(key, F.xxhash64(key, "number").alias("part")),
    )


def _search(
    profiles: DataFrame,
    hosts: DataFrame,
    guests: DataFrame,
    threshold: Fraction,
    among_guests: bool,
) -> DataFrame:
    """Find edges between groups by matching guests against hosts within each ``part``.

    If ``among_guests`` is set, guests are also matched against each other.
    """

    def search_part(part: pa.Table) -> pa.Table:
        part = part.sort_by(
            [(name, "ascending") for name in ("guest", "size", "set_id")]
        )
        (tokens, bounds), (weights, _) = map(
            from_lists, (part["tokens"], part["weights"])
        )
        sizes, groups, is_guest = (
            part[name].to_numpy() for name in ("size", "group", "guest")
        )
        search_limits = is_guest * (
            np.arange(len(part)) if among_guests else np.sum(~is_guest)
        )
        index = InvertedIndex(tokens, weights, bounds)
        edges = list(
            find_spanning_edges(index, sizes, groups, search_limits, threshold)
        )
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "other"]
        )

    columns = ("part", "set_id", "group")
    all_sets = hosts.select(*columns, F.lit(False).alias("guest"))
    all_sets = all_sets.union(guests.select(*columns, F.lit(True)))
    parts = all_sets.join(profiles, "set_id").groupBy("part")
    return materialize(parts.applyInArrow(search_part, "node bigint, other bigint"))


def _label_components(edges: DataFrame) -> DataFrame:
    components = connected_components(edges).select("node", "component")
    return materialize(components.toDF("set_id", "group"))
