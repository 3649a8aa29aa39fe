"""Group documents by the connected components of their fingerprint graph."""

from collections.abc import Hashable, Iterator
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, pmod, xxhash64

from sojourn.functions.columns import ColumnOrName
from sojourn.llm.corpus import map_rows, store
from sojourn.operators.graphs import (
    select_min_hash_labels,
    compute_component_labels,
    hash_node,
)
from sojourn.operators.skew import salted_lookup
from sojourn.sources.scratch import Stored

# Target number of edges per bucket. A task runs union-find on one bucket at a time.
LINKS_PER_SHARE = 100_000


class UnionFind:
    """Disjoint-set forest that uses the smallest item of each set as its root."""

    def __init__(self):
        self._parents: dict[Hashable, Hashable] = {}

    def root(self, item: Hashable) -> Hashable:
        """Return the smallest item in the set containing ``item``."""
        while (parent := self._parents.get(item, item)) != item:
            self._parents[item] = self._parents.get(parent, parent)
            item = parent
        return item

    def unite(self, left: Hashable, right: Hashable) -> bool:
        """Merge the sets of two items and return whether they were previously disjoint."""
        left, right = self.root(left), self.root(right)
        if left != right:
            self._parents[max(left, right)] = min(left, right)
        return left != right


def label_components(links: DataFrame) -> DataFrame:
    """Return the connected component ``label`` of each ``node`` in the edge list (``a``, ``b``)."""
    return compute_component_labels(links, _contract_edges)


def assign_document_groups(
    doc_nodes_df: DataFrame, links: DataFrame, id_col: ColumnOrName = "doc_id"
) -> DataFrame:
    """Add each document's component as ``group_id`` (its minimum ``id_col``) and ``group_size``."""
    joined_df = salted_lookup(
        doc_nodes_df, label_components(links), ["node"], spread_by="doc_id"
    )
    labelled_df = store(joined_df.withColumn("label", coalesce("label", "node"))).rows
    groups_df = labelled_df.groupBy("label").agg(
        F.min(id_col).alias("group_id"), count("*").alias("group_size")
    )
    return salted_lookup(labelled_df, groups_df, ["label"], spread_by="doc_id").drop(
        "label"
    )


def _contract_edges(links: Stored, seed: int) -> DataFrame:
    """Run one contraction pass, merging all nodes connected within each bucket of edges.

    This reaches well beyond direct neighbours, so few passes are needed. Edges are partitioned
    by a hash of both endpoints, which keeps buckets balanced even on skewed graphs.
    """

    def label_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, bucket_rows in groupby(rows, itemgetter(0)):
            union_find, edges = UnionFind(), [
                (row[1:3], row[3:]) for row in bucket_rows
            ]
            for edge in edges:
                union_find.unite(*edge)
            yield from (
                (node[1], union_find.root(node)[1]) for node in set(chain(*edges))
            )

    bucket = pmod(xxhash64("a", "b"), lit(links.size // LINKS_PER_SHARE + 1)).alias(
        "share"
    )
    edge_df = (
        links.rows.select(bucket, "a", "b")
        .repartition("share")
        .sortWithinPartitions("share")
    )
    hashed_df = edge_df.select(
        "share", hash_node("a", seed), "a", hash_node("b", seed), "b"
    )
    dtype = edge_df.schema["a"].dataType.simpleString()
    return store(
        select_min_hash_labels(
            map_rows(hashed_df, label_partition, f"node {dtype}, label {dtype}"), seed
        )
    ).rows
