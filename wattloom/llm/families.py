"""Connected components of the Jaccard join, avoiding all-pairs comparison within large near-duplicate clusters.

A token is hot if many groups probe it. Those groups are first compared only within small buckets, assigned in two
rounds so that the buckets overlap. This connects a cluster in time linear in its size. Two sets that both have a
token's most common label are then already connected, whether or not they match directly. Only the remaining,
unresolved sets must be compared with all of the token's groups. The result is identical to an all-pairs comparison.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    log2,
    mode,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from wattloom.llm.components import connected_components
from wattloom.llm.token_groups import (
    link_across_groups,
    link_groups,
    find_candidate_pairs,
    select_probe_tokens,
)
from wattloom.operators.joins import salted_join
from wattloom.workspace import stage

# On average, a hot token's bucket holds at most this many groups, and more than half as many.
GROUPS_PER_BUCKET = 16


def connect_groups(
    groups: DataFrame, threshold: Fraction, regroup: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``node`` and its component ``label`` for each set that matches at least one other set.

    ``regroup`` builds new groups from a DataFrame of ``node`` ids, so that unresolved nodes scattered across groups
    can be compared in batches.
    """
    probes = with_token_frequency(select_probe_tokens(groups, threshold))
    edges = link_groups(groups, bucketed_candidate_pairs(probes), threshold)
    labels = stage(connected_components(edges.select("node", "root")))
    hot_probes = probes.where(col("crowd") > GROUPS_PER_BUCKET)
    if (
        hot_probes.isEmpty()
        or (
            unresolved := stage(find_unresolved_nodes(groups, hot_probes, labels))
        ).isEmpty()
    ):
        return labels
    unresolved_groups = regroup(unresolved.select("node"))
    unresolved_probes = stage(
        _explode_members(unresolved_groups)
        .join(unresolved, "node")
        .select("group", "token")
        .distinct()
    )
    pairs = salted_join(
        hot_probes.select(col("group").alias("other"), "token"),
        unresolved_probes,
        ["token"],
    )
    extra_edges = link_across_groups(
        unresolved_groups, groups, pairs.select("group", "other").distinct(), threshold
    )
    return stage(connected_components(labels.union(extra_edges.select("node", "root"))))


def with_token_frequency(probes: DataFrame) -> DataFrame:
    """Add ``crowd``, the number of groups that probe each token, and drop tokens probed by only one group."""
    token_counts = stage(
        probes.groupBy("token").agg(count("*").alias("crowd")).where(col("crowd") > 1)
    )
    return stage(salted_join(probes, token_counts, ["token"], counted_in="crowd"))


def bucketed_candidate_pairs(probes: DataFrame) -> DataFrame:
    """Return the pairs of groups that share a bucket. A token that isn't hot uses one bucket for all its groups.

    The bucket assignment hash is independent of the token and bucket counts are powers of two, so the tokens of a
    cluster produce the same pairs.
    """
    num_buckets = F.pow(
        2, greatest(ceil(log2(col("crowd") / GROUPS_PER_BUCKET)), lit(0))
    ).cast("long")
    rounds = sequence(lit(0), (col("crowd") > GROUPS_PER_BUCKET).cast("int"))
    replicated = probes.withColumn("deal", explode(rounds))
    bucket_key = xxhash64("token", "deal", pmod(xxhash64("group", "deal"), num_buckets))
    return find_candidate_pairs(replicated.select("group", bucket_key.alias("token")))


def find_unresolved_nodes(
    groups: DataFrame, hot_probes: DataFrame, labels: DataFrame
) -> DataFrame:
    """Pair each ``node`` with every hot ``token`` of its group whose most common label differs from the node's."""
    members = _explode_members(
        groups.join(hot_probes.select("group").distinct(), "group", "semi")
    ).join(labels, "node", "left")
    members = stage(members.withColumn("label", coalesce("label", "node")))
    group_labels = members.groupBy("group").agg(
        mode("label", deterministic=True).alias("label")
    )
    label_counts = (
        hot_probes.join(group_labels, "group").groupBy("token", "label").count()
    )
    token_labels = stage(
        label_counts.groupBy("token").agg(
            F.max(struct("count", "label"))["label"].alias("family")
        )
    )
    expected_labels = salted_join(hot_probes, token_labels, ["token"])
    return (
        members.join(expected_labels, "group")
        .where(col("label") != col("family"))
        .select("node", "token")
    )


def _explode_members(groups: DataFrame) -> DataFrame:
    return groups.select("group", explode("nodes").alias("node"))
