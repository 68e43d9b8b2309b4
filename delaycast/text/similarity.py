"""Near-duplicate text detection using the Jaccard distance between sets of bigram shingles.

Candidate pairs come from prefix and positional filtering (Xiao et al., 2008). With shingles sorted
by ascending frequency, two sufficiently similar texts share a shingle in their prefixes, and the
position of the first shared shingle bounds their overlap. Boilerplate sorts last, so it generates
no candidates, and there are no false negatives. Identical sets are deduplicated before the search.

Incidental shingle matches grow quadratically with the number of texts, so they are pruned inside
the join, before any shuffle. Each set has a bitmap sketch in which every shingle flips one bit: the
Hamming distance of two sketches is a lower bound on the size of the sets' symmetric difference
(Sandes et al., 2020). Sets too large for the sketch to be selective get longer prefixes and must
match on several shingles.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sha2,
    sort_array,
    struct,
)

from delaycast.functions.columns import evaluate_once
from delaycast.functions.text import terms
from delaycast.operators.arrays import get_column_type
from delaycast.operators.joins import LookupTable, lookup_join
from delaycast.operators.ordering import top_k_per_group
from delaycast.plans.lineage import materialize
from delaycast.plans.sizing import get_shuffle_partitions
from delaycast.sources.published import get_current_version_path, new_version

_COLLECTION_TABLES = ("members", "common", "index")
_ROUNDING_TOLERANCE = 1e-9
# Maximum number of frequent shingles ordered by count. All others sort before them, by hash.
_RANKED_SHINGLES = 2**21
_SKETCH_COLUMNS = tuple(f"sketch{word}" for word in range(4))
_SMALL_SET_SIZE = 48
_PART_POSTINGS = 4_096
_POSTINGS_PER_TASK = 1_000_000


def similar_texts(texts: DataFrame, max_distance: float = 0.6) -> DataFrame:
    """Return all pairs ``a < b`` with a ``distance`` below ``max_distance``. Results are exact."""
    shingled = materialize(_shingle(texts))
    shingle_sets = _deduplicate_shingle_sets(shingled)
    common = _common_shingles(shingle_sets)
    index = materialize(_build_index(shingle_sets, common))
    candidates = _candidate_pairs(
        index, index, max_distance, on_ties="x.id < y.id", common=common
    )
    similar_pairs = _measured(candidates, index, index, max_distance)
    return _expand_to_text_pairs(similar_pairs, shingled.select("digest", "id"))


class TextCollection:
    """A persisted text index for exact similarity search."""

    def __init__(self, spark: SparkSession, folder: str):
        """Load the latest version of the collection from ``folder``."""
        version_path = get_current_version_path(spark, folder)
        tables = (
            spark.read.parquet(f"{version_path}/{name}") for name in _COLLECTION_TABLES
        )
        self._members, self._common, self._index = tables

    @classmethod
    def build(cls, texts: DataFrame, folder: str) -> "TextCollection":
        """Index rows of ``id`` and ``text`` and save the result as a new version in ``folder``."""
        shingled = materialize(_shingle(texts))
        shingle_sets = _deduplicate_shingle_sets(shingled)
        common = materialize(_common_shingles(shingle_sets))
        tables = (
            shingled.select("digest", "id"),
            common,
            _build_index(shingle_sets, common),
        )
        with new_version(texts.sparkSession, folder) as version_path:
            for name, table in zip(_COLLECTION_TABLES, tables):
                table.write.parquet(f"{version_path}/{name}")
        return cls(texts.sparkSession, folder)

    def within(self, texts: DataFrame, max_distance: float) -> DataFrame:
        """Return every stored ``match`` per query ``id`` with ``distance < max_distance``."""
        shingled = materialize(_shingle(texts))
        return _expand_matches(
            self._alike(shingled, max_distance), shingled, self._members
        )

    def nearest(
        self, texts: DataFrame, k: int = 2, max_distance: float = 0.6
    ) -> DataFrame:
        """Return ``set_size`` and up to ``k`` ``match_ids`` and ``distances`` per query ``id``."""
        shingled = materialize(_shingle(texts))
        top_members = top_k_per_group(self._members, ["digest"], ["id"], k).drop(
            "place"
        )
        similar_pairs = self._alike(shingled, max_distance)
        matches = lookup_join(
            similar_pairs,
            top_members.toDF("y_digest", "match"),
            "y_digest",
            how="inner",
        )
        top_matches = top_k_per_group(matches, ["x_digest"], ["distance", "match"], k)
        ranked = sort_array(collect_list(struct("distance", "match"))).alias("ranked")
        match_lists = top_matches.groupBy(col("x_digest").alias("digest")).agg(ranked)
        set_sizes = shingled.select(
            "id", "digest", F.size("shingles").alias("set_size")
        )
        return lookup_join(set_sizes, match_lists, "digest").select(
            "id",
            "set_size",
            coalesce("ranked.match", array()).alias("match_ids"),
            coalesce("ranked.distance", array()).alias("distances"),
        )

    def _alike(self, shingled: DataFrame, max_distance: float) -> DataFrame:
        queries = materialize(
            _build_index(_deduplicate_shingle_sets(shingled), self._common)
        )
        forward_pairs = _candidate_pairs(
            queries, self._index, max_distance, on_ties="true", common=self._common
        )
        reverse_pairs = _candidate_pairs(
            self._index, queries, max_distance, on_ties="false"
        )
        return _measured(
            forward_pairs.union(reverse_pairs.select("y", "x")),
            queries,
            self._index,
            max_distance,
        )


def _shingle(texts: DataFrame) -> DataFrame:
    bigrams = expr(
        "transform(slice(terms, 2, size(terms)), (term, i) -> xxhash64(terms[i], term))"
    )
    return (
        texts.select("id", evaluate_once(terms("text")).alias("terms"))
        .filter(F.size("terms") > 1)
        .select(
            "id", evaluate_once(sort_array(array_distinct(bigrams))).alias("shingles")
        )
        .withColumn("digest", sha2(concat_ws(",", "shingles"), 256))
        .withColumn("row", monotonically_increasing_id())
    )


def _deduplicate_shingle_sets(shingled: DataFrame) -> DataFrame:
    """Deduplicate materialized shingle sets by digest alone, keeping the smallest id."""
    digest_stats = shingled.groupBy("digest").agg(
        F.min("id").alias("first_id"),
        F.min("row").alias("first_row"),
        F.count("*").alias("count"),
    )
    joined = lookup_join(shingled, digest_stats.filter("count > 1"), "digest")
    deduplicated = joined.filter("first_row IS NULL OR row = first_row")
    return deduplicated.selectExpr("digest", "coalesce(first_id, id) AS id", "shingles")


def _common_shingles(shingle_sets: DataFrame) -> DataFrame:
    """Return the most frequent repeated shingles with the ``count`` of sets containing each."""
    occurrences = shingle_sets.select(explode("shingles").alias("shingle"))
    counts = materialize(occurrences.groupBy("shingle").count().filter("count > 1"))
    num_ranked = 0
    for count, num_shingles in sorted(
        counts.groupBy("count").count().collect(), reverse=True
    ):
        num_ranked += num_shingles
        if num_ranked > _RANKED_SHINGLES:
            return counts.filter(col("count") > count)
    return counts


def _build_index(shingle_sets: DataFrame, common: DataFrame) -> DataFrame:
    """Sort each set's ``shingles`` by ascending frequency and add its bitmap sketch."""
    table = common.toArrow().sort_by("shingle")
    broadcast_counts = shingle_sets.sparkSession.sparkContext.broadcast(
        [np.append(table[name].to_numpy(), 0) for name in ("shingle", "count")]
    )

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, counts = broadcast_counts.value
        for batch in batches:
            shingles = batch["shingles"].flatten().to_numpy()
            sizes = batch["shingles"].value_lengths().to_numpy()
            row_indices = np.repeat(np.arange(len(sizes)), sizes)
            positions = np.searchsorted(frequent[:-1], shingles)
            # The sort is stable, so shingles with equal frequency stay in hash order.
            order = np.lexsort(
                (counts[positions] * (frequent[positions] == shingles), row_indices)
            )
            sorted_shingles = pa.ListArray.from_arrays(
                np.append(0, np.cumsum(sizes)), shingles[order]
            )
            word, bit = np.divmod(shingles % (64 * len(_SKETCH_COLUMNS)), 64)
            sketches = np.zeros((len(_SKETCH_COLUMNS), len(sizes)), np.int64)
            np.bitwise_xor.at(sketches, (word, row_indices), 1 << bit)
            columns = {
                "digest": batch["digest"],
                "id": batch["id"],
                "shingles": sorted_shingles,
            }
            yield pa.record_batch(columns | dict(zip(_SKETCH_COLUMNS, sketches)))

    sketch_ddl = ", ".join(f"{name} bigint" for name in _SKETCH_COLUMNS)
    schema = f"digest string, id {get_column_type(shingle_sets, 'id')}, shingles array<bigint>, {sketch_ddl}"
    return shingle_sets.mapInArrow(index_batches, schema)


def _prefix_postings(
    index: DataFrame, min_similarity: float, min_overlap: float
) -> DataFrame:
    """Return one posting per shingle in each set's prefix.

    The prefix covers the first ``spare + 1`` shingles shared with any set that contains at least
    the fraction ``min_overlap`` of this one. ``rest`` counts the shingles from the posting onward.
    """
    size = F.size("shingles")
    extra_matches = floor(
        greatest(size - _SMALL_SET_SIZE, lit(0)) * min_similarity / 5
    ).cast("int")
    prefix_length = (size + extra_matches + 1 - ceil(size * min_overlap)).cast("int")
    postings = index.select(
        "id",
        *_SKETCH_COLUMNS,
        size.alias("size"),
        extra_matches.alias("spare"),
        F.slice("shingles", 1, greatest(prefix_length, lit(0))).alias("prefix"),
    ).selectExpr("*", "posexplode(prefix) AS (rarer, bucket)")
    return postings.selectExpr(
        "bucket", "id", "size", "spare", "size - rarer AS rest", *_SKETCH_COLUMNS
    )


def _candidate_pairs(
    smaller: DataFrame,
    larger: DataFrame,
    max_distance: float,
    on_ties: str,
    common: DataFrame | None = None,
) -> DataFrame:
    """Return distinct candidate id pairs of a set ``x`` and a larger set ``y``.

    Sets of equal size are paired when the ``on_ties`` condition holds. If the ``common`` shingles
    of the larger sets are given, only those frequent enough to skew a bucket are recounted.
    """
    min_similarity = max(1 - max_distance - _ROUNDING_TOLERANCE, 0.0)
    overlap_ratio = min_similarity / (1 + min_similarity)
    x = _prefix_postings(smaller, min_similarity, 2 * overlap_ratio)
    y = _prefix_postings(larger, min_similarity, min_similarity)
    # Set the partition count explicitly: a bucket costs far more than its size in bytes suggests.
    num_postings = x.union(y).count()
    num_partitions = max(
        get_shuffle_partitions(x.sparkSession),
        math.ceil(num_postings / _POSTINGS_PER_TASK),
    )
    num_salts = least(ceil(F.count("*") / _PART_POSTINGS), lit(num_partitions)).alias(
        "parts"
    )
    buckets = y.select("bucket", "id")
    if common is not None:
        frequent = common.filter(col("count") > _PART_POSTINGS).selectExpr(
            "shingle AS bucket"
        )
        buckets = lookup_join(buckets, frequent, "bucket", how="left_semi")
    skewed_buckets = LookupTable(
        buckets.groupBy("bucket").agg(num_salts).filter("parts > 1"), "bucket"
    )

    def salt_and_repartition(postings: DataFrame, salt_expr: str) -> DataFrame:
        salted = (
            skewed_buckets.attach(postings)
            .fillna({"parts": 1})
            .withColumn("part", expr(salt_expr))
        )
        return salted.drop("parts").repartition(num_partitions, "bucket", "part")

    x = salt_and_repartition(x, "explode(sequence(0L, parts - 1))").alias("x")
    y = salt_and_repartition(y, "pmod(xxhash64(id), parts)").alias("y")
    total_size = expr("x.size + y.size")
    hamming_distance = expr(
        " + ".join(f"bit_count(x.{name} ^ y.{name})" for name in _SKETCH_COLUMNS)
    )
    return (
        x.join(y.hint("merge"), ["bucket", "part"])
        .filter(hamming_distance <= total_size * (1 - 2 * overlap_ratio))
        .filter(expr("least(x.rest, y.rest) + x.spare") >= total_size * overlap_ratio)
        .filter(f"x.size < y.size OR x.size = y.size AND {on_ties}")
        .selectExpr("x.id AS x", "y.id AS y", "x.spare")
        .groupBy("x", "y", "spare")
        .count()
        .filter("count > spare")
        .select("x", "y")
    )


def _measured(
    pairs: DataFrame, left: DataFrame, right: DataFrame, max_distance: float
) -> DataFrame:
    pairs = candidates = materialize(pairs)
    for side, shingle_sets in (
        ("x", left.drop(*_SKETCH_COLUMNS)),
        ("y", right.drop(*_SKETCH_COLUMNS)),
    ):
        aliases = {"id": side, "digest": f"{side}_digest", "shingles": f"{side}_set"}
        ids = candidates.selectExpr(f"{side} AS id").distinct()
        pairs = LookupTable(
            lookup_join(shingle_sets, ids, "id", how="left_semi"), "id"
        ).attach(pairs, **aliases)
    return (
        pairs.withColumn(
            "shared", evaluate_once(F.size(array_intersect("x_set", "y_set")))
        )
        .withColumn("either", expr("size(x_set) + size(y_set) - shared"))
        .selectExpr("x_digest", "y_digest", "(either - shared) / either AS distance")
        .filter(col("distance") < max_distance)
    )


def _expand_matches(alike: DataFrame, new: DataFrame, members: DataFrame) -> DataFrame:
    left_expanded = lookup_join(
        new.selectExpr("digest AS x_digest", "id"), alike, "x_digest", how="inner"
    )
    pairs = lookup_join(
        members.toDF("y_digest", "match"), left_expanded, "y_digest", how="inner"
    )
    return pairs.select("id", "match", "distance")


def _expand_to_text_pairs(alike: DataFrame, texts: DataFrame) -> DataFrame:
    """Expand digest pairs to text id pairs, including pairs of texts with the same digest."""
    duplicates = texts.groupBy("digest").count().filter("count > 1")
    matches = materialize(alike.union(duplicates.selectExpr("digest", "digest", "0D")))
    matched_digests = matches.select(
        explode(array("x_digest", "y_digest")).alias("digest")
    ).distinct()
    members = LookupTable(
        LookupTable(matched_digests, "digest").attach(texts, "left_semi"), "digest"
    )
    left_expanded = members.attach(matches, "inner", digest="x_digest", id="x")
    left_expanded = left_expanded.repartition(
        get_shuffle_partitions(texts.sparkSession), "x", "y_digest"
    )
    return (
        members.attach(left_expanded, "inner", digest="y_digest", id="y")
        .filter("x_digest != y_digest OR x < y")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b", "distance")
    )
