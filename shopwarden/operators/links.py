"""Find sellers that are connected through shared contact addresses.

An agency's address may be shared by a large fraction of all sellers, so sellers are never self-joined
on address. Every step is an aggregation or a join with at most two matches per row.
Every iteration is written to shared storage, which truncates lineage and survives executor loss.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwarden.functions import alias_columns
from shopwarden.functions.addresses import lowercase_ascii
from shopwarden.functions.text import concat_text
from shopwarden.operators.components import symmetrize_edges, connected_components
from shopwarden.operators.directory import clean_contacts
from shopwarden.operators.joins import skew_join
from shopwarden.operators.routing import get_valid_recipients
from shopwarden.session import run_in_parallel, resolve_output_folder, stored
from shopwarden.sources.tables import read_folders

# Node ID prefixes that distinguish sellers from address clusters in the bipartite graph.
_SELLER_PREFIX = "s"
_CLUSTER_PREFIX = "c"

# Cap shortcut length, since doubling never terminates on a cycle. Longer distances use several shortcuts.
_MAX_SHORTCUT_LENGTH = 2**30


def find_shared_addresses(contacts: DataFrame) -> DataFrame:
    """Return each `seller_id` and valid shared `address`, with the address's minimum seller ID as `hub`."""
    recipients = get_valid_recipients(clean_contacts(contacts))
    seller_addresses = recipients.select(
        "seller_id", lowercase_ascii("recipient").alias("address")
    ).distinct()
    address_stats = seller_addresses.groupBy("address").agg(
        F.min("seller_id").alias("hub"), F.count("*").alias("sellers")
    )
    return skew_join(
        seller_addresses,
        address_stats.filter(F.col("sellers") > 1).drop("sellers"),
        ["address"],
        "inner",
    )


def find_seller_groups(contacts: DataFrame) -> DataFrame:
    """Return every seller with its `group_id` (the minimum ID in its connected component) and `group_size`."""
    edges = find_shared_addresses(contacts).select(
        alias_columns(node="seller_id", other="hub")
    )
    members = stored(connected_components(edges).withColumnRenamed("node", "seller_id"))
    groups = members.groupBy("component").agg(
        F.min("seller_id").alias("group_id"), F.count("*").alias("group_size")
    )
    sellers = clean_contacts(contacts).select("seller_id").distinct()
    return sellers.join(
        skew_join(members, groups, ["component"], "inner"), "seller_id", "left"
    ).select(
        "seller_id",
        F.coalesce("group_id", "seller_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def _edges_to_walks(edges: DataFrame) -> DataFrame:
    """Convert each edge to a walk of length 1 in both directions.

    A walk goes from `node` to `other` and records its `second` and `last_but_one` nodes.
    `in_chain` is true when `node` has degree 2, so a walk that reaches it can be extended in only one way.
    """
    directed_edges = symmetrize_edges(edges)
    degrees = directed_edges.groupBy("node").agg((F.count("*") == 2).alias("in_chain"))
    walk_columns = {
        "length": F.lit(1).cast("bigint"),
        "second": F.col("other"),
        "last_but_one": F.col("node"),
    }
    return skew_join(directed_edges, degrees, ["node"], "inner").withColumns(
        walk_columns
    )


def _double_walks(walks: DataFrame) -> DataFrame:
    """Return walks of twice the length by concatenating walks along a chain without backtracking."""
    extensions = walks.filter(
        F.col("in_chain") & (F.col("length") < _MAX_SHORTCUT_LENGTH)
    )
    return (
        skew_join(
            walks,
            extensions.select(alias_columns(other="node", rest=F.struct("*"))),
            ["other"],
            "inner",
        )
        .filter(F.col("rest.second") != F.col("last_but_one"))
        .select(
            "node",
            "second",
            "in_chain",
            "rest.other",
            "rest.last_but_one",
            (2 * F.col("length")).alias("length"),
        )
    )


def _propagate_distances(walks: DataFrame, distances: DataFrame) -> DataFrame:
    """Propagate distances along one walk, marking the results as `pending` further propagation."""
    joined = skew_join(walks, distances, ["node"], "inner")
    new_distance = F.col("distance") + F.col("length")
    return joined.select(
        *alias_columns(
            node="other", distance=new_distance, source="source", pending=F.lit(True)
        )
    )


def _min_distance_per_node(distances: DataFrame) -> DataFrame:
    best = F.min(F.struct("distance", "source", "pending")).alias("best")
    return distances.groupBy("node").agg(best).select("node", "best.*")


def _find_improved_distances(
    walks: DataFrame, frontier: DataFrame, known: DataFrame
) -> DataFrame:
    """Return the (distance, source) pairs within two walks of the frontier that improve on all `known` ones."""
    neighbors = _min_distance_per_node(_propagate_distances(walks, frontier))
    candidates = _min_distance_per_node(
        neighbors.withColumn("pending", F.lit(False)).union(
            _propagate_distances(walks, neighbors)
        )
    )
    distance_key = F.struct("distance", "source")
    is_not_improved = (F.col("node") == F.col("settled")) & (
        F.col("known") <= distance_key
    )
    return candidates.join(
        known.select(*alias_columns(settled="node", known=distance_key)),
        is_not_improved,
        "left_anti",
    )


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable `node` with its shortest `distance` and the minimum `source` at that distance.

    Each iteration propagates newly improved distances across two edges, i.e. from seller to seller, and appends
    any improvements to a table. In parallel, shortcuts along chains double in length, so the number of iterations
    is logarithmic rather than linear in the length of a chain.
    """
    spark, iteration_paths = edges.sparkSession, []
    initial = sources.select(
        "node",
        *alias_columns(
            distance=F.lit(0).cast("bigint"), source="node", pending=F.lit(True)
        ),
    )
    folder = resolve_output_folder(spark)
    read_distances = partial(read_folders, spark, schema=initial.schema)

    def append_distances(distances: DataFrame) -> None:
        iteration_paths.append(f"{folder}/{len(iteration_paths)}")
        distances.write.parquet(iteration_paths[-1])

    _, longest_walks = run_in_parallel(
        spark,
        partial(append_distances, initial),
        partial(stored, _edges_to_walks(edges)),
    )
    walks = longest_walks
    while not (
        frontier := read_distances(iteration_paths[-1:]).filter("pending")
    ).isEmpty():
        relax = partial(
            append_distances,
            _find_improved_distances(walks, frontier, read_distances(iteration_paths)),
        )
        if longest_walks.isEmpty():
            relax()
        else:
            _, longest_walks = run_in_parallel(
                spark, relax, partial(stored, _double_walks(longest_walks))
            )
            walks = walks.unionByName(longest_walks)
    return _min_distance_per_node(read_distances(iteration_paths)).drop("pending")


def _build_address_clusters(contacts: DataFrame) -> DataFrame:
    """Map each `seller_id` to its clusters (`circle`), which are sets of sellers sharing one or more addresses.

    The cluster ID is a 128-bit hash of its seller IDs, which deduplicates addresses that have the same sellers.
    """
    shared_addresses = stored(find_shared_addresses(contacts).drop("hub"))
    hash_parts = [
        F.hex(F.bit_xor(F.xxhash64(F.lit(seed), "seller_id"))) for seed in (0, 1)
    ]
    cluster_ids = shared_addresses.groupBy("address").agg(
        F.concat_ws("-", *hash_parts).alias("circle")
    )
    return (
        skew_join(shared_addresses, cluster_ids, ["address"], "inner")
        .select("seller_id", "circle")
        .distinct()
    )


def compute_hop_distances(sellers: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return every seller connected to `sellers`, with the `hops` to the `nearest` one. Ties go to the lowest ID."""
    seller_node = concat_text(_SELLER_PREFIX, F.col("seller_id"))
    edges = _build_address_clusters(contacts).select(
        alias_columns(
            node=seller_node, other=concat_text(_CLUSTER_PREFIX, F.col("circle"))
        )
    )
    distances = find_nearest_sources(
        edges, sellers.select(seller_node.alias("node")).distinct()
    )
    return distances.filter(F.col("node").startswith(_SELLER_PREFIX)).select(
        F.substr("node", F.lit(len(_SELLER_PREFIX) + 1)).alias("seller_id"),
        (F.col("distance") / 2).cast("int").alias("hops"),
        F.substr("source", F.lit(len(_SELLER_PREFIX) + 1)).alias("nearest"),
    )
