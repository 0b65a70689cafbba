"""Near-duplicate document clustering using ProbMinHash, LSH banding and exact verification.

Documents whose signatures match on a band share a bucket. The result is equivalent to verifying all pairs in every
bucket, but the pairs are never materialized, since a single bucket may hold a third of the corpus:

1. Exact duplicates are collapsed, and each bucket member is verified against one representative, the *hub*. This
   resolves most buckets.
2. Documents in unresolved buckets are rebucketed by prefix filtering. A document's shingles are sorted rarest first,
   and its *drift* at a shingle is the ratio of the preceding weight to the remaining weight. Given the drifts at their
   first common shingle, two documents have a similarity of at most `1 / (1 + drift_a + drift_b)`. Each document is
   therefore assigned only to the buckets of its rarest shared shingles, or to none if it shares only boilerplate.
   The member with the lowest drift becomes the hub.
3. Members still outside their hub's cluster are compared with all other members, in tiles. Buckets whose hubs are in
   the same cluster overlap heavily, so they are processed together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    isnotnull,
    lit,
    min_by,
    sha2,
    size,
    unhex,
    when,
    xxhash64,
)

from claimtrail.llm.batches import Batches, map_batches, map_groups, slice_text_batches
from claimtrail.llm.frames import in_tiles, pack_row
from claimtrail.llm.prob_minhash import (
    band_keys,
    build_shingle_bags,
    minhash_signatures,
    probability_jaccard,
)
from claimtrail.llm.ragged import parent_indices
from claimtrail.operators.components import connected_components, relabel_nodes
from claimtrail.operators.joins import unsalted_lookup_join, lookup_join
from claimtrail.session import checkpointed

# Ensures a similarity exactly at the threshold passes despite floating-point rounding in its sum.
_ROUNDING_TOLERANCE = 1e-9
_LINK_SCHEMA = "a long, b long"


def _prepare_texts(docs: DataFrame) -> DataFrame:
    digest = unhex(sha2(coalesce("text", lit("")), 256)).alias("digest")
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return docs.filter("doc_id IS NOT NULL").select(
        doc_id, digest, col("text").alias("text"), pack_row(docs)
    )


def _compose_merges(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Compose two successive merge mappings so the full document table is relabelled only once."""
    return checkpointed(
        relabel_nodes(earlier, "component", later).unionByName(later).distinct(),
        "merges",
    )


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Clusters documents whose `shingle_words`-word shingles have a probability Jaccard of at least `threshold`.

    Every match is verified against the texts. A pair with similarity s is missed with probability
    `(1 - s ** band_registers) ** bands`: by default 7 in 100,000 at the threshold, and under 1 in a million at 0.85.

    - A text shorter than `shingle_words` is a single shingle. Null or blank texts have no shingles and never match.
    - Texts are hashed and verified without truncation. Exact duplicates are always in the same cluster.
    - Rows with a null `doc_id` are dropped. For duplicate ids, the text with the smallest SHA-256 is used.
    - Other columns never affect clustering, regardless of name. Empty input produces no clusters.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    band_registers: int = 5
    tile_side: int = 64

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_registers, self.tile_side)
            < 1
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and every count at least 1"
            )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each `doc_id`, the smallest id in its cluster (`class_id`), and whether the two are equal (`kept`)."""
        return self._classified(docs).select(
            "doc_id", "class_id", expr("doc_id = class_id").alias("kept")
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Deduplicate `docs`, keeping the row with the smallest id in each cluster."""
        # Most documents have a unique id and no duplicates, so the lookup table holds only the rest.
        kept_digest = when(col("doc_id") == col("class_id"), col("digest")).alias(
            "kept_digest"
        )
        duplicates = (
            self._classified(docs)
            .filter("doc_id != class_id OR rows > 1")
            .select("doc_id", "rows", kept_digest)
        )
        duplicates = checkpointed(duplicates, "duplicates")
        deduped = unsalted_lookup_join(
            _prepare_texts(docs), duplicates, ["doc_id"], "left"
        ).filter("rows IS NULL OR digest = kept_digest")
        if not duplicates.dropna().isEmpty():
            deduped = deduped.groupBy("doc_id").agg(first("row").alias("row"))
        return deduped.select("row.*")

    @property
    def _max_drift(self) -> float:
        """The maximum combined drift of two matching documents."""
        return 1 / (self.threshold - _ROUNDING_TOLERANCE) - 1

    def _classified(self, docs: DataFrame) -> DataFrame:
        texts = _prepare_texts(docs).drop("row")
        sketches = map_batches(
            texts, self._sketch, "doc_id long, digest binary, buckets array<long>"
        )
        sketches = sketches.groupBy("doc_id").agg(
            F.min("digest").alias("digest"),
            min_by("buckets", "digest").alias("buckets"),
            count("*").alias("rows"),
        )
        sketches = checkpointed(
            sketches.withColumn("has_words", size("buckets") > 0), "sketches"
        )
        canonical_id = when(count("*") > 1, F.min("doc_id")).alias("original")
        exact_duplicates = checkpointed(
            sketches.filter("has_words").groupBy("digest").agg(canonical_id).dropna(),
            "copies",
        )
        sketches = lookup_join(sketches, exact_duplicates, ["digest"], "left")
        sketches = sketches.withColumn("class_id", coalesce("original", "doc_id"))

        members = sketches.filter("doc_id = class_id").select(
            explode("buckets").alias("bucket"), "doc_id", "class_id"
        )
        clusters = sketches.select("doc_id", "digest", "rows", "class_id")
        merges = list(self._merges(members.withColumn("drift", lit(0.0)), texts))
        return (
            relabel_nodes(clusters, "class_id", reduce(_compose_merges, merges))
            if merges
            else clusters
        )

    def _sketch(self, batches: Batches) -> Iterator[list]:
        for batch in slice_text_batches(batches):
            bags = build_shingle_bags(batch["text"], self.shingle_words)
            has_words = np.diff(bags.bounds) > 0
            keys = band_keys(
                minhash_signatures(bags, self.bands * self.band_registers), self.bands
            )[has_words]
            offsets = np.append(0, np.cumsum(has_words) * self.bands).astype(np.int32)
            yield [
                batch["doc_id"],
                batch["digest"],
                pa.ListArray.from_arrays(offsets, keys.ravel()),
            ]

    def _merges(self, members: DataFrame, texts: DataFrame) -> Iterator[DataFrame]:
        """Yield a cluster merge mapping for each of the three stages, stopping once no candidates remain."""
        members = self._with_hubs(members)
        if members.isEmpty():
            return
        # Only the texts that share a bucket are needed from here on.
        texts = unsalted_lookup_join(
            texts, members.select("doc_id").distinct(), ["doc_id"], "left_semi"
        )
        texts = checkpointed(
            texts.groupBy("doc_id").agg(min_by("text", "digest").alias("text")),
            "candidates",
        )

        for should_rebucket in (True, False):
            merges = connected_components(self._links_to_hubs(members, texts))
            yield merges
            # Each hub has now been compared with its whole bucket, so remove it.
            members = relabel_nodes(
                members.filter("doc_id != hub").drop("hub", "hub_class"),
                "class_id",
                merges,
            )
            members = self._with_hubs(members)
            if should_rebucket and not members.isEmpty():
                members = self._with_hubs(self._by_rare_shingles(members, texts))
            if members.isEmpty():
                return

        role_exprs = ["class_id != hub_class AS asks", "true AS answers"]
        members = members.selectExpr(
            "hub_class AS bucket", "doc_id", "class_id", *role_exprs
        ).distinct()
        tiles = in_tiles(members, "doc_id", self.tile_side).join(
            texts.hint("merge"), "doc_id"
        )
        yield connected_components(
            checkpointed(
                map_groups(tiles, ["bucket", "tile"], self._link_tile, _LINK_SCHEMA),
                "links",
            )
        )

    def _with_hubs(self, members: DataFrame) -> DataFrame:
        """Add `hub` and `hub_class`, keeping only members of multi-cluster buckets that could still match."""
        # Encode the (drift, doc_id) ordering as one number, because a struct would rule out hash aggregation.
        sort_key = col("drift") * 2.0**80 + col("doc_id")
        hubs = members.groupBy("bucket").agg(
            min_by("doc_id", sort_key).alias("hub"),
            min_by("class_id", sort_key).alias("hub_class"),
            F.min("drift").alias("least_drift"),
            (F.min("class_id") < F.max("class_id")).alias("divided"),
        )
        # Adaptive query execution (AQE) splits skewed buckets in this join.
        members = members.join(checkpointed(hubs.filter("divided"), "hubs"), "bucket")
        candidates = members.filter(
            col("drift") + col("least_drift") <= self._max_drift
        )
        return checkpointed(candidates.drop("least_drift", "divided"), "members")

    def _by_rare_shingles(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Rebucket `members` by rare shingles and compute `drift`. Shingles with equal document sets share a bucket."""

        def explode_shingles(batches: Batches) -> Iterator[list]:
            for batch in slice_text_batches(batches):
                bags = build_shingle_bags(batch["text"], self.shingle_words)
                row_idx = parent_indices(np.diff(bags.bounds))
                normalized_weights = (
                    bags.weights / np.bincount(row_idx, bags.weights)[row_idx]
                )
                yield [
                    batch["doc_id"].take(row_idx),
                    batch["class_id"].take(row_idx),
                    bags.shingles.view(np.int64),
                    normalized_weights,
                ]

        texts = unsalted_lookup_join(
            texts, members.select("doc_id", "class_id").distinct(), ["doc_id"]
        )
        shingles = map_batches(
            texts,
            explode_shingles,
            "doc_id long, class_id long, shingle long, share double",
        )
        # A shingle found in only one cluster cannot cause a merge, so it gets a null bucket and sorts first.
        is_shared = F.min("class_id") < F.max("class_id")
        doc_frequencies = shingles.groupBy("shingle").agg(
            when(is_shared, count("*")).alias("holders"),
            when(is_shared, bit_xor(xxhash64("doc_id"))).alias("bucket"),
        )
        bucket_weights = shingles.join(
            checkpointed(doc_frequencies.dropna(), "shared-shingles"), "shingle", "left"
        )
        bucket_weights = bucket_weights.groupBy(
            "doc_id", "class_id", "holders", "bucket"
        ).agg(F.sum("share").alias("share"))
        prefix_weight = F.sum("share").over(
            Window.partitionBy("doc_id").orderBy("holders", "bucket")
        ) - col("share")
        members = bucket_weights.select(
            "bucket",
            "doc_id",
            "class_id",
            F.abs(prefix_weight / (1 - prefix_weight)).alias("drift"),
        )
        return checkpointed(
            members.filter(isnotnull("bucket") & (col("drift") <= self._max_drift)),
            "regrouped",
        )

    def _links_to_hubs(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        def verify_pairs(batches: Batches) -> Iterator[list]:
            for batch in slice_text_batches(slice_text_batches(batches), "hub_text"):
                encoded = pa.concat_arrays(
                    [batch["text"], batch["hub_text"]]
                ).dictionary_encode()
                bags = build_shingle_bags(encoded.dictionary, self.shingle_words)
                scores = [
                    probability_jaccard(bags, *pair)
                    for pair in encoded.indices.to_numpy().reshape(2, -1).T
                ]
                is_match = np.array(scores) >= self.threshold - _ROUNDING_TOLERANCE
                yield [
                    batch["class_id"].filter(is_match),
                    batch["hub_class"].filter(is_match),
                ]

        pairs = (
            members.filter("class_id != hub_class")
            .select("doc_id", "class_id", "hub", "hub_class")
            .distinct()
        )
        # Join the hub text first: AQE splits skewed hubs, and verification ends up partitioned by member.
        pairs = pairs.join(texts.toDF("hub", "hub_text").hint("merge"), "hub").join(
            texts.hint("merge"), "doc_id"
        )
        return checkpointed(map_batches(pairs, verify_pairs, _LINK_SCHEMA), "links")

    def _link_tile(self, tile: pa.RecordBatch) -> list:
        """Return a minimal set of verified edges connecting the tile's matching clusters (a spanning forest)."""
        bags = build_shingle_bags(tile["text"], self.shingle_words)
        cluster_ids = tile["class_id"].to_numpy().copy()
        vocabulary, shingle_ids = np.unique(bags.shingles, return_inverse=True)
        starts = bags.bounds[:-1]
        is_candidate = tile["answers"].to_numpy(zero_copy_only=False)
        totals = np.add.reduceat(bags.weights, starts)
        edges = []
        for query in np.flatnonzero(tile["asks"]):
            query_weights = np.zeros(len(vocabulary))
            query_weights[shingle_ids[bags.of(query)]] = bags.weights[bags.of(query)]
            shared_weights = query_weights[shingle_ids]
            # Prune with the drift bound again, this time using each pair's actual overlap.
            query_overlap = np.add.reduceat(shared_weights, starts)
            candidate_overlap = np.add.reduceat(
                bags.weights * (shared_weights > 0), starts
            )
            drifts = (
                totals[query] / np.maximum(query_overlap, _ROUNDING_TOLERANCE)
                + totals / np.maximum(candidate_overlap, _ROUNDING_TOLERANCE)
                - 2
            )
            for candidate in np.flatnonzero(
                is_candidate
                & (drifts <= self._max_drift)
                & (cluster_ids != cluster_ids[query])
            ):
                if (
                    cluster_ids[candidate] != cluster_ids[query]
                    and probability_jaccard(bags, query, candidate)
                    >= self.threshold - _ROUNDING_TOLERANCE
                ):
                    edges.append((cluster_ids[query], cluster_ids[candidate]))
                    cluster_ids[cluster_ids == cluster_ids[candidate]] = cluster_ids[
                        query
                    ]
        return list(np.array(edges, np.int64).reshape(-1, 2).T)
