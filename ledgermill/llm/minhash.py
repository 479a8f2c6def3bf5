"""Near-duplicate detection using one-permutation MinHash, LSH banding and star graphs of candidate edges.

1. Each text is sketched once (Li et al., 2012; densified as in Shrivastava, 2017). Identical shingle sets are linked
   by fingerprint and deduplicated before the remaining steps.
2. Every bucket forms a star with its smallest set as the hub, so ``n`` members give ``n - 1`` candidate pairs. This
   resolves groups of nearly identical documents of any size.
3. A star misses edges between members that are both dissimilar to its hub. So in a bucket that still spans several
   components, each member outside the largest one also becomes a hub, with spokes selected by signature similarity.
   The cost is the bucket size times the number of such hubs; the step runs in bounded tiles and emits only likely edges.
4. Pages that share a template can fill a bucket without being near duplicates, leaving almost all of them outside
   the largest component. Such buckets are re-bucketed by their members' rarest shingles (prefix filtering), which
   loses no edges, and step 3 runs on the resulting small buckets.

Every edge is verified against the full shingle sets. Only the texts of candidates are shuffled for this.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.llm.buckets import (
    TILE_KEYS,
    assign_blocks,
    filter_shared_buckets,
    tiled,
)
from ledgermill.llm.prefixes import MIN_PREFIX_OVERLAP, may_link, build_prefix_buckets
from ledgermill.llm.ragged import (
    GOLDEN_GAMMA,
    RaggedArray,
    hash_spans,
    lower_ascii,
    mix64,
    mark_run_starts,
    find_word_bounds,
)
from ledgermill.llm.tasks import (
    SLICE_BYTES,
    map_groups,
    make_struct_array,
    make_text_udf,
    with_struct_fields,
)
from ledgermill.operators.components import connected_components
from ledgermill.operators.joins import lookup_join, prefilter_by_bitmap, salted_join
from ledgermill.workspace import checkpointed, stored

BLOCK_ROWS = 1024
LARGE_BUCKET_ROWS = 256

_SPOKES_PER_BATCH = 32


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH scheme that matches sets of ``words``-word shingles with Jaccard similarity of at least ``percent``.

    With 40 bands of 6 rows, about five in a million pairs at exactly 80% similarity share no bucket.
    """

    words: int = 5
    percent: int = 80
    bands: int = 40
    rows: int = 6

    @property
    def bins(self) -> int:
        """The signature length, at one byte per bin."""
        return self.bands * self.rows

    @property
    def least_agreement(self) -> float:
        """The minimum number of matching bins: five standard deviations below the mean for a pair at the threshold."""
        threshold = self.percent / 100
        return (
            self.bins * threshold - 5 * (self.bins * threshold * (1 - threshold)) ** 0.5
        )

    @cached_property
    def _probe_turns(self) -> np.ndarray:
        """Random probe order per bin for densification. Entry (j, i) is the attempt at which bin i probes bin j."""
        return np.argsort(
            mix64(np.arange(self.bins**2, dtype="u8")).reshape(self.bins, -1), axis=0
        ).astype("u2")

    def shingle_sets(self, texts: RaggedArray) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct 64-bit shingle hashes of each text."""
        starts, ends = find_word_bounds(texts)
        hashes = hash_spans(lower_ascii(texts).values, starts, ends)
        for words in RaggedArray(hashes, np.searchsorted(starts, texts.offsets)):
            width = min(self.words, len(words))
            shingles = words[: len(words) - width + 1]
            for offset in range(1, width):
                shingles = (
                    shingles * GOLDEN_GAMMA + words[offset : offset + len(shingles)]
                )
            shingles = np.sort(mix64(shingles))
            yield shingles[mark_run_starts(shingles)]

    def signature(self, shingles: np.ndarray) -> bytes:
        """Return each bin's minimum hash, rehashed to a byte. An empty bin copies the first non-empty bin it probes."""
        if not len(shingles):
            return b""
        bins = ((shingles >> 32) * np.uint64(self.bins) >> 32).astype(np.intp)
        is_bin_start = mark_run_starts(bins)
        filled = bins[is_bin_start]
        min_hashes = np.zeros(self.bins, np.uint64)
        min_hashes[filled] = shingles[is_bin_start]
        empty = np.flatnonzero(min_hashes == 0)
        min_hashes[empty] = min_hashes[
            filled[self._probe_turns[filled].take(empty, axis=1).argmin(axis=0)]
        ]
        return (
            mix64(min_hashes + np.arange(self.bins, dtype="u8") * GOLDEN_GAMMA)
            .astype("u1")
            .tobytes()
        )

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        combined = np.sort(np.concatenate([left, right]))
        overlap = np.count_nonzero(combined[1:] == combined[:-1])
        return overlap > 0 and 100 * overlap >= self.percent * (len(combined) - overlap)


def _compute_sketches(scheme: MinHash, texts: RaggedArray) -> pa.Array:
    shingle_sets = list(scheme.shingle_sets(texts))
    return make_struct_array(
        n_shingles=pa.array(map(len, shingle_sets), pa.int64()),
        fingerprint=pa.array(
            (
                hashlib.blake2b(shingles, digest_size=16).digest()
                for shingles in shingle_sets
            ),
            pa.binary(),
        ),
        signature=pa.array(map(scheme.signature, shingle_sets), pa.binary()),
    )


def _assign_lsh_buckets(sketches: DataFrame, scheme: MinHash) -> DataFrame:
    band_keys = [
        F.xxhash64(
            F.lit(band), F.substring("signature", band * scheme.rows + 1, scheme.rows)
        )
        for band in range(scheme.bands)
    ]
    members = sketches.select(
        "doc_id",
        "n_shingles",
        F.posexplode(F.array(*band_keys)).alias("band", "bucket"),
    )
    return filter_shared_buckets(
        members, "doc_id", centre=(F.min, F.struct("n_shingles", "doc_id"))
    )


def _build_initial_stars(members: DataFrame, scheme: MinHash) -> DataFrame:
    """Build candidate stars as rows of ``batch``, ``doc_id``, ``component`` and ``centres`` (null for hub rows).

    A large star is salted into many batches, with its hub replicated to each. A single task does this replication,
    so for a very large star both the number of batches and the batch size grow only with the square root of its size.
    """
    bucket_size = F.max("members")
    edges = (
        members.where(
            f"doc_id <> centre.doc_id AND 100 * centre.n_shingles >= {scheme.percent} * n_shingles"
        )
        .groupBy(F.col("doc_id").alias("spoke"), F.col("centre.doc_id").alias("hub"))
        .agg(
            F.ceil(
                F.least(bucket_size / _SPOKES_PER_BATCH, 4 * F.sqrt(bucket_size))
            ).alias("batches")
        )
    )
    endpoints = edges.selectExpr(
        "xxhash64(hub, pmod(hash(spoke), batches)) AS batch",
        "stack(2, hub, NULL, spoke, array(hub)) AS (doc_id, centres)",
    )
    return endpoints.distinct().withColumn("component", F.col("doc_id"))


def _make_candidate_selector(
    scheme: MinHash, batch: pa.RecordBatch
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Return a function that selects a hub's likely matches. A pair in several buckets is kept only in the first."""
    signatures = RaggedArray.from_binary(batch["signature"]).values.reshape(
        -1, scheme.bins
    )

    def filter_by_signature(hub: int, spokes: np.ndarray) -> np.ndarray:
        return spokes[
            (signatures[spokes] == signatures[hub]).sum(axis=1, dtype="u2")
            >= scheme.least_agreement
        ]

    if "place" in batch.schema.names:
        rarer = batch["rarer"].flatten().to_numpy().reshape(-1, MIN_PREFIX_OVERLAP)
        is_candidate = partial(
            may_link,
            scheme.percent,
            batch["n_shingles"].to_numpy(),
            batch["place"].to_numpy(),
            rarer,
        )
        return lambda hub, spokes: filter_by_signature(
            hub, spokes[is_candidate(hub, spokes)]
        )
    bands = batch["band"].to_numpy()

    def filter_by_first_shared_band(hub: int, spokes: np.ndarray) -> np.ndarray:
        spokes = filter_by_signature(hub, spokes)
        bin_matches = (signatures[spokes] == signatures[hub]).reshape(
            -1, scheme.bands, scheme.rows
        )
        return spokes[bin_matches.all(axis=2).argmax(axis=1) == bands[hub]]

    return filter_by_first_shared_band


def _build_tile_stars(
    scheme: MinHash, party: str, batch: pa.RecordBatch, tiles: list[slice]
) -> pa.RecordBatch:
    doc_ids, groups, sizes, blocks = (
        batch[name].to_numpy() for name in ("doc_id", party, "n_shingles", "block")
    )
    is_diagonal = batch["low_block"].to_numpy() == batch["high_block"].to_numpy()
    select_candidates = _make_candidate_selector(scheme, batch)
    rows, hub_ids = [], []
    for tile in tiles:
        members = np.arange(tile.start, tile.stop)
        group_ids, counts = np.unique(groups[tile], return_counts=True)
        in_largest_group = groups[tile] == group_ids[counts.argmax()]
        hubs = members[~in_largest_group]
        edges = np.zeros((len(hubs), len(members)), bool)
        for hub, hub_edges in zip(hubs, edges):
            size_mask = 100 * np.minimum(
                sizes[tile], sizes[hub]
            ) >= scheme.percent * np.maximum(sizes[tile], sizes[hub])
            pair_mask = (in_largest_group | (members > hub)) & (
                is_diagonal[hub] | (blocks[tile] != blocks[hub])
            )
            hub_edges[
                select_candidates(
                    hub, members[size_mask & pair_mask & (groups[tile] != groups[hub])]
                )
                - tile.start
            ] = True
        active_hubs, spokes = hubs[edges.any(axis=1)], np.flatnonzero(edges.any(axis=0))
        rows += [*active_hubs, *members[spokes]]
        hub_ids += [None] * len(active_hubs) + [
            doc_ids[hubs[edges[:, spoke]]] for spoke in spokes
        ]
    stars = batch.select([*TILE_KEYS, "doc_id", "component"]).take(
        pa.array(rows, pa.int64())
    )
    return stars.append_column("centres", pa.array(hub_ids, pa.list_(pa.int64())))


def _build_cross_group_stars(
    members: DataFrame,
    party: str,
    sketches: DataFrame,
    scheme: MinHash,
    block_rows: int,
) -> DataFrame:
    """Build candidate stars between bucket members that differ in the grouping column named by ``party``."""
    blocks = assign_blocks(members, "doc_id", party, block_rows)
    tiles = tiled(
        blocks.join(
            sketches.select("doc_id", "n_shingles", "signature").hint("merge"), "doc_id"
        )
    )
    schema = "bucket long, low_block long, high_block long, doc_id long, component long, centres array<long>"
    stars = map_groups(
        tiles, TILE_KEYS, partial(_build_tile_stars, scheme, party), schema
    )
    return stars.select(
        F.xxhash64(*TILE_KEYS).alias("batch"), "doc_id", "centres", "component"
    )


def _compute_shingle_lists(scheme: MinHash, texts: RaggedArray) -> pa.Array:
    return RaggedArray.from_rows(
        [shingles.view("i8") for shingles in scheme.shingle_sets(texts)], "i8"
    ).to_lists()


def _split_large_buckets(
    members: DataFrame, texts: DataFrame, scheme: MinHash, crowd_rows: int
) -> dict[str, DataFrame]:
    """Return the buckets to search, keyed by grouping column. Members of the same group need not be compared.

    Buckets with more than ``crowd_rows`` members outside their largest component are re-bucketed by rare shingles.
    """
    sizes = members.groupBy("bucket", "component").count()
    unmerged_counts = sizes.groupBy("bucket").agg(
        (F.sum("count") - F.max("count")).alias("outsiders")
    )
    large_buckets = checkpointed(unmerged_counts.where(F.col("outsiders") > crowd_rows))
    if large_buckets.isEmpty():
        return {"component": members}
    flagged = checkpointed(lookup_join(members, large_buckets, ["bucket"], "doc_id"))
    large_bucket_docs = checkpointed(
        flagged.where("outsiders IS NOT NULL").select("doc_id", "component").distinct()
    )
    shingles = make_text_udf(partial(_compute_shingle_lists, scheme), "array<long>")(
        "text"
    ).alias("elements")
    large_bucket_texts = (
        prefilter_by_bitmap(texts, large_bucket_docs, ["doc_id"])
        .join(large_bucket_docs.hint("merge"), "doc_id")
        .distinct()
    )
    shingle_sets = large_bucket_texts.select(
        F.xxhash64("doc_id", "text").alias("set_id"), "doc_id", "component", shingles
    )
    remaining_members = flagged.where("outsiders IS NULL").drop("outsiders")
    return {
        "component": remaining_members,
        "party": build_prefix_buckets(shingle_sets, scheme.percent),
    }


def _root(parents: dict[int, int], node: int) -> int:
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node


def _verify_sorted_candidates(
    scheme: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Cache each batch's hub shingle sets and stream its spokes against them, skipping edges that would form cycles."""
    batch_id, hub_cache, parents = None, {}, {}
    for batch in batches:
        chunks = RaggedArray.from_binary(batch["text"]).slices(SLICE_BYTES)
        shingle_sets = (
            shingles for chunk in chunks for shingles in scheme.shingle_sets(chunk)
        )
        edges = []
        for row, shingles in zip(batch.drop_columns("text").to_pylist(), shingle_sets):
            if row["batch"] != batch_id:
                batch_id, hub_cache, parents = row["batch"], {}, {}
            if row["centres"] is None:
                hub_cache.setdefault(row["doc_id"], []).append(
                    (row["component"], shingles)
                )
            for component, hub_shingles in (
                entry for hub_id in row["centres"] or () for entry in hub_cache[hub_id]
            ):
                spoke_root = _root(parents, row["component"])
                hub_root = _root(parents, component)
                if spoke_root != hub_root and scheme.links(shingles, hub_shingles):
                    parents[max(spoke_root, hub_root)] = min(spoke_root, hub_root)
                    edges.append((spoke_root, hub_root))
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["one", "other"]
        )


def _verify_edges(stars: DataFrame, texts: DataFrame, scheme: MinHash) -> DataFrame:
    """Verify candidates against the full shingle sets and return edges between components as (``one``, ``other``)."""
    stars = checkpointed(stars)
    candidate_texts = prefilter_by_bitmap(texts, stars, ["doc_id"]).distinct()
    return (
        stars.join(candidate_texts.hint("merge"), "doc_id")
        .repartition("batch")
        .sortWithinPartitions("batch", F.col("centres").isNotNull(), "doc_id")
        .mapInArrow(partial(_verify_sorted_candidates, scheme), "one long, other long")
    )


def _relabel_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each row's ``component`` with the component it was merged into."""
    mapping = components.toDF("component", "merged_into").hint("merge")
    joined = df.join(mapping, "component", "left")
    return joined.withColumn("component", F.coalesce("merged_into", "component")).drop(
        "merged_into"
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    scheme: MinHash = MinHash(),
    block_rows: int = BLOCK_ROWS,
    crowd_rows: int = LARGE_BUCKET_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum id) and ``kept`` for each row.

    The full ``text`` is split into words on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle
    size forms a single shingle. Rows with a null or blank text or a null id match nothing and are kept. Rows that
    share an id are treated as one document with the union of their edges. Other columns are ignored. ``block_rows``
    and ``crowd_rows`` only control how the work is partitioned.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    sketch_udf = make_text_udf(
        partial(_compute_sketches, scheme),
        "struct<n_shingles: long, fingerprint: binary, signature: binary>",
    )
    sketched = with_struct_fields(
        texts, sketch_udf("text"), "n_shingles", "fingerprint", "signature"
    )
    sketches = stored(sketched.drop("text"), "sketches")
    valid_sketches = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    min_aggs = (
        F.min(name).alias(name) for name in ("doc_id", "n_shingles", "signature")
    )
    unique_sketches = stored(
        valid_sketches.groupBy("fingerprint").agg(
            F.count("*").alias("copies"), *min_aggs
        ),
        "sets",
    )
    canonical_docs = unique_sketches.where("copies > 1").selectExpr(
        "fingerprint", "doc_id AS other"
    )
    exact_edges = salted_join(
        valid_sketches.selectExpr("fingerprint", "doc_id AS one"),
        canonical_docs,
        ["fingerprint"],
        "one",
    )

    members = checkpointed(_assign_lsh_buckets(unique_sketches, scheme))
    initial_edges = _verify_edges(
        _build_initial_stars(members, scheme), texts, scheme
    ).union(exact_edges.select("one", "other"))
    initial_components = connected_components(initial_edges, "one", "other")
    labelled_members = _relabel_components(
        members.drop("centre", "members", "n_shingles").withColumn(
            "component", F.col("doc_id")
        ),
        initial_components,
    )
    buckets = _split_large_buckets(
        checkpointed(labelled_members), texts, scheme, crowd_rows
    )
    stars = (
        _build_cross_group_stars(df, group_col, unique_sketches, scheme, block_rows)
        for group_col, df in buckets.items()
    )
    cross_group_edges = _verify_edges(
        reduce(lambda left, right: left.union(right), stars), texts, scheme
    )
    components = connected_components(
        cross_group_edges.union(initial_components), "one", "other"
    )

    result = _relabel_components(
        sketches.selectExpr("doc_id", "n_shingles", "doc_id AS component"), components
    )
    return result.selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id <=> component AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, scheme: MinHash = MinHash()
) -> DataFrame:
    """Keep the row with the minimum id in each group from :func:`find_near_duplicate_groups`, with all its columns.

    If several rows share that id, one is kept for each distinct text.
    """
    duplicate_ids = (
        find_near_duplicate_groups(documents, scheme).where("NOT kept").select("doc_id")
    )
    retained = documents.join(duplicate_ids.hint("merge"), "doc_id", "left_anti")
    return retained.dropDuplicates(["doc_id", "text"]).to(documents.schema)
