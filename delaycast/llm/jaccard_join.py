"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Candidate generation uses prefix filtering: two similar sets share a prefix token under every
global token ordering (Rong et al., 2013). Candidates come from an inverted index of rarest-first
prefixes, and must also share a prefix token in the most-frequent-first and pseudorandom orderings
before their full sets are compared.

Connected components do not require every edge. Each set is first compared with one hub per prefix
token, which merges a cluster of near duplicates in time linear in its size. After that, only the
candidate pairs that still span different components are generated, and all of those are verified.
"""

import itertools
import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
)

from delaycast.functions.columns import all_of
from delaycast.llm.classes import UnionFind
from delaycast.llm.corpus import select_id_and_text, filter_preserving_columns
from delaycast.llm.shingle_profiles import SHINGLE_ORDERINGS, build_shingle_profiles
from delaycast.llm.shingles import SHINGLE_WORDS
from delaycast.operators.joins import lookup_join, salted_join
from delaycast.plans.lineage import materialize, materialize_with_metrics
from delaycast.plans.memory import release_memory

_TILE_POSTINGS = 256
# Repeat the hub pass while the estimated number of unresolved pairs per posting exceeds this.
_PAIRS_PER_POSTING = 8


class JaccardJoin:
    """Similarity self-join of documents whose Jaccard similarity is at least ``threshold``.

    Shingle sets follow :func:`~delaycast.llm.shingles.shingle_sets` and cover the full text. A null
    or blank text has an empty set and matches nothing. Identical sets, including duplicate rows,
    are collapsed into one node before pairs are generated. The threshold check uses integer
    arithmetic, so a pair exactly at the threshold matches.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.75,
        width: int = SHINGLE_WORDS,
        id_col: str = "doc_id",
        text_col: str = "text",
    ):
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "the threshold must lie in (0, 1] and a shingle needs a word"
            )
        self._docs = docs
        self._columns = (id_col, text_col)
        ratio = Fraction(threshold).limit_denominator(1_000_000)
        self._part = ratio.numerator
        self._whole = ratio.denominator
        self._profiles = build_shingle_profiles(
            select_id_and_text(docs, id_col, text_col), ratio, width
        )
        self._contenders = self._profiles.filter("digest IS NOT NULL")
        profile_aggs = (
            first(name).alias(name)
            for name in ("size", "shared_size", *SHINGLE_ORDERINGS)
        )
        nodes = self._contenders.groupBy("digest").agg(
            F.min("row").alias("node"),
            F.min(_dedup_sort_key()).alias("first"),
            count("*").alias("copies"),
            *profile_aggs,
        )
        self._nodes, metrics = materialize_with_metrics(
            nodes, postings=F.sum(size(SHINGLE_ORDERINGS[0]))
        )
        self._posting_count = metrics["postings"] or 0

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each row.

        Each connected component is identified by its smallest id. Rows with null ids are matched
        like any other, but ``component_id`` is null only if the component has no non-null id.
        """
        return self._members().select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("first.doc_id", "doc_id").alias("component_id"),
            coalesce("members", lit(1)).alias("component_size"),
        )

    def pairs(self) -> DataFrame:
        """Return all matching pairs of distinct sets: ``first_id``, ``second_id``, ``similarity``.

        Identical sets are represented by their smallest id. Cost grows with the number of pairs,
        which is large for a cluster of near duplicates; :meth:`groups` avoids that cost.
        """
        return self._links("first").select(
            least("a_first", "b_first")["doc_id"].alias("first_id"),
            greatest("a_first", "b_first")["doc_id"].alias("second_id"),
            "similarity",
        )

    def link_counts(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``n_links``, the number of other rows it matches directly.

        Identical sets are counted without generating pairs, and a row without words has no matches.
        Every match between distinct sets is verified, so this costs as much as :meth:`pairs`.
        """
        both_directions = expr("stack(2, a, b_copies, b, a_copies) AS (node, others)")
        neighbour_counts = (
            self._links("copies")
            .select(both_directions)
            .groupBy("node")
            .agg(F.sum("others").alias("others"))
        )
        counts_by_digest = self._nodes.join(
            neighbour_counts, "node", "left"
        ).selectExpr("digest", "copies - 1 + coalesce(others, 0) AS n_links")
        counts_by_doc = lookup_join(
            self._profiles.select("doc_id", "digest"), counts_by_digest, "digest"
        )
        return counts_by_doc.select("doc_id", "n_links").fillna({"n_links": 0})

    def keep_first(self) -> DataFrame:
        """Deduplicate the documents, keeping each component's row with the smallest id unchanged."""
        duplicates = self._members().filter("members > 1")
        dedup_keys, metrics = materialize_with_metrics(
            duplicates.groupBy(_dedup_sort_key().alias("key"), "first")
            .count()
            .filter("key <> first OR count > 1")
            .select("key", expr("key = first").alias("stays_once")),
            repeated=count_if("stays_once"),
        )

        def deduplicate(df: DataFrame) -> DataFrame:
            hashed = df.withColumn("text_hash", xxhash64("text"))
            flagged = lookup_join(
                hashed.select(_dedup_sort_key().alias("key"), "row"), dedup_keys, "key"
            )
            deduplicated = flagged.filter("stays_once IS NULL")
            if metrics["repeated"]:
                deduplicated = deduplicated.unionByName(
                    flagged.filter("stays_once").dropDuplicates(["key"])
                )
            return deduplicated

        return filter_preserving_columns(self._docs, *self._columns, deduplicate)

    def _links(self, node_col: str) -> DataFrame:
        """Return each matching pair of nodes once, with ``node_col`` joined for both sides."""
        postings, _ = _find_unresolved_postings(self._postings(UnionFind()))
        # Normalise pair order: different tokens can generate both (a, b) and (b, a).
        pairs = _all_candidate_pairs(postings).selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        return _join_pair_nodes(
            self._verified(pairs), self._nodes.select("node", node_col)
        )

    def _members(self) -> DataFrame:
        nodes = self._classes().label(self._nodes, "node", "label")
        nodes = materialize(nodes.select("digest", "label", "first", "copies"))
        components = nodes.groupBy("label").agg(
            F.min("first").alias("first"), F.sum("copies").alias("members")
        )
        components_by_digest = lookup_join(
            nodes.select("digest", "label"),
            components.filter("members > 1"),
            "label",
            how="inner",
        )
        profiles = self._profiles.select("doc_id", "text_hash", "size", "digest")
        return lookup_join(profiles, components_by_digest, "digest")

    def _classes(self) -> UnionFind:
        union_find = UnionFind()
        postings = self._postings(union_find)
        cost = math.inf
        for iteration in itertools.count():
            # The first hub is the set with the fewest rarer tokens, which is likely the original.
            hub_score = (
                xxhash64("node", lit(iteration)) if iteration else expr("reach / size")
            )
            union_find.merge(
                self._class_links(_hub_pairs(postings, hub_score), union_find)
            )
            previous_cost = cost
            postings, cost = _find_unresolved_postings(
                union_find.label(postings, "node", "label")
            )
            release_memory(postings.sparkSession)
            if (
                cost <= _PAIRS_PER_POSTING * self._posting_count
                or cost > previous_cost / 2
            ):
                break
        if cost:
            union_find.merge(
                self._class_links(_all_candidate_pairs(postings), union_find)
            )
        return union_find

    def _postings(self, union_find: UnionFind) -> DataFrame:
        """Build the inverted index, with one row per set and token of its rarest-first prefix.

        If a token is the first that two sets share, their overlap cannot exceed the number of
        tokens from that position on. This positional filter caps the other set's size at ``reach``.
        """
        prefix_tokens = self._nodes.select(
            "*", posexplode(SHINGLE_ORDERINGS[0]).alias("place", "token")
        )
        max_size_sql = f"(shared_size - place) * {self._part + self._whole} div {self._part} - size"
        postings = prefix_tokens.select(
            "token", "node", "size", expr(max_size_sql).alias("reach")
        )
        return union_find.label(postings, "node", "label")

    def _class_links(self, pairs: DataFrame, union_find: UnionFind) -> DataFrame:
        return union_find.label(
            union_find.label(self._verified(pairs), "a", "a"), "b", "b"
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the candidate pairs (``a``, ``b``) that meet the threshold, with ``similarity``."""
        prefixes = self._nodes.select(
            "node", "size", "shared_size", *SHINGLE_ORDERINGS[1:]
        )
        divisor = self._part + self._whole
        min_overlap = expr(
            f"((a_size + b_size) * {self._part} + {divisor - 1}) div {divisor}"
        )

        def get_prefix(side: str, order: str) -> Column:
            length = greatest(col(f"{side}_shared_size") - min_overlap + 1, lit(0))
            return F.slice(f"{side}_{order}", 1, length.cast("int"))

        filters = (
            arrays_overlap(get_prefix("a", order), get_prefix("b", order))
            for order in SHINGLE_ORDERINGS[1:]
        )
        candidates = _join_pair_nodes(pairs.distinct(), prefixes).filter(
            all_of(filters)
        )
        shingle_sets = self._contenders.select(col("row").alias("node"), "shared")
        joined = _join_pair_nodes(
            candidates.select("a", "b", "a_size", "b_size"), shingle_sets
        )
        overlap = size(array_intersect("a_shared", "b_shared"))
        similarity = overlap / (col("a_size") + col("b_size") - overlap)
        return joined.filter(overlap >= min_overlap).select(
            "a", "b", similarity.alias("similarity")
        )


def _dedup_sort_key() -> Column:
    """Return the key that identifies and ranks rows for deduplication, with null ids last."""
    return struct(isnull("doc_id").alias("nameless"), "doc_id", "text_hash")


def _join_pair_nodes(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join the node columns onto both sides of each pair.

    Side ``b`` is skewed by the hubs. It is joined last, when partition sizes in bytes reflect the
    work and Spark can split the skewed partitions.
    """
    for side in "ab":
        column_names = (
            side if name == "node" else f"{side}_{name}" for name in nodes.columns
        )
        pairs = pairs.join(nodes.toDF(*column_names), side)
    return pairs


def _filter_candidate_pairs(posting_pairs: DataFrame) -> DataFrame:
    is_candidate = "a.label <> b.label AND a.size <= b.reach AND b.size <= a.reach"
    return posting_pairs.filter(is_candidate).selectExpr("a.node AS a", "b.node AS b")


def _hub_pairs(postings: DataFrame, hub_score: Column) -> DataFrame:
    posting = struct(hub_score.alias("merit"), "node", "size", "reach", "label")
    hubs = postings.groupBy("token").agg(
        F.max(posting).alias("b"), count("*").alias("holders")
    )
    members = postings.select(
        "token", struct("node", "size", "reach", "label").alias("a")
    )
    return _filter_candidate_pairs(
        salted_join(members, hubs.filter("holders > 1"), ["token"], "inner")
    )


def _find_unresolved_postings(postings: DataFrame) -> tuple[DataFrame, float]:
    """Return the postings of tokens that span components, and the estimated pairs left to check.

    Only postings ``outside`` a token's largest component need to be paired with the others.
    """
    unresolved_tokens = (
        postings.groupBy("token", "label")
        .count()
        .groupBy("token")
        .agg(
            F.sum("count").alias("holders"),
            F.max(struct("count", "label")).alias("largest"),
        )
        .filter("holders > largest.count")
    )
    projected = postings.select("token", "node", "size", "reach", "label")
    unresolved = salted_join(projected, unresolved_tokens, ["token"], "inner")
    flagged = unresolved.withColumn("outside", expr("label <> largest.label")).drop(
        "largest"
    )
    materialized, metrics = materialize_with_metrics(
        flagged, work=expr("sum(if(outside, double(holders), 0))")
    )
    return materialized, metrics["work"] or 0


def _all_candidate_pairs(postings: DataFrame) -> DataFrame:
    """Generate all candidate pairs across components with a salted self-join.

    Each token's postings are hashed into tiles, and its ``outside`` postings are replicated to
    every tile.
    """
    num_tiles = ceil(col("holders") / _TILE_POSTINGS)
    posting = struct("node", "size", "reach", "label", "outside")
    tile_id = pmod(xxhash64("node"), num_tiles)
    all_tile_ids = explode(sequence(lit(0).cast("bigint"), num_tiles - 1))
    salted = postings.select("token", tile_id.alias("tile"), posting.alias("a"))
    replicated = postings.filter("outside").select(
        "token", all_tile_ids.alias("tile"), posting.alias("b")
    )
    posting_pairs = salted.join(replicated, ["token", "tile"])
    return _filter_candidate_pairs(
        posting_pairs.filter("NOT a.outside OR a.node < b.node")
    )
