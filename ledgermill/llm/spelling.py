"""Group rare spelling variants under frequent words at edit distance one.

Two distinct words are one insertion, deletion or substitution apart if and only if their common prefix and suffix
lengths sum to at least the longer length minus one. The check is vectorised over tiles: two blocks of words, stored
as padded code point matrices, are compared forwards and backwards.

Words are compared only within buckets. The bucket key is a length, a window of positions containing the edit, and
the text on both sides of that window, which both words must share. An oversized bucket's window is halved until the
bucket is small enough or the window is one position wide, so the cost is linear rather than quadratic in vocabulary
size. Each pair is counted only in the bucket whose window contains its first mismatch, and tasks emit per-word
summaries instead of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.llm.ragged import (
    RaggedArray,
    lower_ascii,
    extract_marked_runs,
    lengths_to_offsets,
    expand_spans,
    translate,
)
from ledgermill.llm.tasks import map_groups
from ledgermill.operators.joins import lookup_join, salted_join
from ledgermill.workspace import checkpointed, stored

BUCKET_ROWS = 2048

# The UTF-8 lead byte for exactly the range U+00C0 to U+00FF.
_LATIN_LEAD_BYTE = 0xC3
_STARTS_LETTER = bytes(
    code == _LATIN_LEAD_BYTE or bytes([code]).isalpha() for code in range(256)
)
_READ_BYTES = 1 << 20
_WORDS_PER_BATCH = 1 << 20
_INITIAL_WINDOWS = 4
_BLOCK_WORDS = 32
_CELLS_PER_BATCH = 1 << 21
_BUCKET_KEYS = ("length", "start", "end", "sides")
_SUMMARY_SCHEMA = "word string, n_near long, form string, form_n long"


def _count_batch_words(words: list[pa.Array]) -> pa.RecordBatch:
    counts = pc.value_counts(pa.chunked_array(words, pa.binary()))
    return pa.record_batch(
        {"word": counts.field("values").cast(pa.string()), "n": counts.field("counts")}
    )


def _count_in_partition(
    least_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for texts in (
        texts
        for batch in batches
        for texts in RaggedArray.from_binary(batch["text"]).slices(_READ_BYTES)
    ):
        is_letter = translate(texts.values, _STARTS_LETTER) > 0
        is_letter[1:] |= texts.values[:-1] == _LATIN_LEAD_BYTE
        buffer.append(
            extract_marked_runs(lower_ascii(texts), is_letter, least_length)[0]
        )
        if (
            sum(map(len, buffer)) >= _WORDS_PER_BATCH
            or sum(words.nbytes for words in buffer) >= 32 * _WORDS_PER_BATCH
        ):
            yield _count_batch_words(buffer)
            buffer = []
    yield _count_batch_words(buffer)


def count_words(
    documents: DataFrame, least_length: int = 7, min_count: int = 2
) -> DataFrame:
    """Return each ``word`` with at least ``least_length`` code points and a count ``n`` of at least ``min_count``.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF in the full ``text``, with A-Z lowercased. Null texts contribute
    no words, duplicate rows are counted again, and other columns are ignored. Counts are pre-aggregated within each
    task before the shuffle.
    """
    texts = documents.select(F.make_valid_utf8("text").alias("text"))
    partial_counts = texts.mapInArrow(
        partial(_count_in_partition, least_length), "word string, n long"
    )
    totals = (
        partial_counts.where(F.length("word") >= least_length)
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    return totals.where(F.col("n") >= min_count)


def _split_windows(members: DataFrame, num_splits: int) -> DataFrame:
    """Split each member's window into ``num_splits`` parts and emit a bucket row for each non-empty part."""
    boundaries = [
        f"start + int((end - start) * {i}L div {num_splits})"
        for i in range(num_splits + 1)
    ]
    windows = ", ".join(
        f"{start}, {end}" for start, end in zip(boundaries, boundaries[1:])
    )
    subwindows = members.selectExpr(
        "word", "n", "length", f"stack({num_splits}, {windows}) AS (start, end)"
    )
    context_hash = "xxhash64(left(word, start), right(word, length - end)) AS sides"
    return subwindows.where("start < end").selectExpr("*", context_hash)


def _assign_word_buckets(words: DataFrame, bucket_rows: int) -> DataFrame:
    """Assign each word to buckets for its own ``length`` and, to match longer words, for ``length + 1``."""
    lengths = words.selectExpr(
        "word", "n", "stack(2, length(word), length(word) + 1) AS length"
    )
    members = _split_windows(
        lengths.selectExpr("*", "0 AS start", "length AS end"), _INITIAL_WINDOWS
    )
    finalised = []
    while True:
        sizes = (
            members.where("end - start > 1")
            .groupBy(F.xxhash64(*_BUCKET_KEYS).alias("bucket"))
            .count()
        )
        oversized = checkpointed(sizes.where(F.col("count") > bucket_rows))
        if oversized.isEmpty():
            break
        keyed = members.withColumn("bucket", F.xxhash64(*_BUCKET_KEYS))
        flagged = stored(
            lookup_join(keyed, oversized, ["bucket"], "word"), "spelling-buckets"
        )
        finalised.append(flagged.where("count IS NULL").select(members.columns))
        members = _split_windows(flagged.where("count IS NOT NULL"), 2)
    for part in finalised:
        members = members.union(part)
    return members


def _get_block_pairs(
    sizes: np.ndarray, tile_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each tile's two block start offsets and its bucket's end offset, for contiguous buckets."""
    offsets = lengths_to_offsets(sizes)
    num_blocks = -(-sizes // tile_size)
    buckets = np.repeat(np.arange(len(sizes)), num_blocks)
    left = expand_spans(np.zeros_like(num_blocks), num_blocks)
    pair_counts = num_blocks[buckets] - left
    buckets, left, right = (
        buckets.repeat(pair_counts),
        left.repeat(pair_counts),
        expand_spans(left, pair_counts),
    )
    return (
        offsets[buckets] + tile_size * left,
        offsets[buckets] + tile_size * right,
        offsets[buckets + 1],
    )


def _common_prefix_lengths(
    matrix: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the common prefix length, in code points, of each pair of rows. The two rows must differ."""
    return (matrix[left] != matrix[right]).argmax(axis=-1)


def find_single_edit_pairs(
    words: RaggedArray, sizes: np.ndarray, length: int, tile_size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the row indices and first mismatch positions of same-bucket pairs at edit distance one.

    ``words`` holds the code points of contiguous buckets with the given ``sizes``. Every word has ``length`` or
    ``length - 1`` code points, and only pairs whose longer word has ``length`` are returned. Each tile compares
    ``tile_size`` by ``tile_size`` words.
    """
    # Shift code points by one so that none collides with the padding.
    forwards = RaggedArray(words.values + 1, words.offsets).padded(length)
    backwards = (
        RaggedArray(words.values[::-1] + 1, lengths_to_offsets(words.lengths[::-1]))
        .padded(length)[::-1]
        .copy()
    )
    is_full_length = words.lengths == length
    tiles = _get_block_pairs(sizes, tile_size)
    tiles_per_batch = max(1, _CELLS_PER_BATCH // (tile_size * tile_size * length))
    for offset in range(0, len(tiles[0]), tiles_per_batch):
        left_start, right_start, end = (
            bounds[offset : offset + tiles_per_batch, None, None] for bounds in tiles
        )
        left, right = left_start + np.arange(tile_size)[
            :, None
        ], right_start + np.arange(tile_size)
        is_pair = (left < right) & (right < end)
        left, right = np.minimum(left, end - 1), np.minimum(right, end - 1)
        prefix_lens, suffix_lens = (
            _common_prefix_lengths(matrix, left, right)
            for matrix in (forwards, backwards)
        )
        is_match = (
            is_pair
            & (is_full_length[left] | is_full_length[right])
            & (prefix_lens + suffix_lens >= length - 1)
        )
        tile, row, column = np.nonzero(is_match)
        yield left[tile, row, 0], right[tile, 0, column], prefix_lens[is_match]


def _find_near_pairs(
    batch: pa.RecordBatch, buckets: list[slice]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of single-edit pairs whose first mismatch is inside their bucket's window.

    Buckets with the same word length and a similar size are tiled together, since most hold only a few words.
    """
    utf32 = (
        RaggedArray.from_binary(batch["word"])
        .values.tobytes()
        .decode()
        .encode("utf-32-le")
    )
    words = RaggedArray(
        np.frombuffer(utf32, "<u4"),
        lengths_to_offsets(pc.utf8_length(batch["word"]).to_numpy()),
    )
    offsets = np.array([bucket.start for bucket in buckets])
    sizes = np.diff(offsets, append=len(batch))
    offsets = offsets[sizes > 1]
    sizes = sizes[sizes > 1]
    lengths = batch["length"].to_numpy()[offsets]
    starts = batch["start"].to_numpy()
    ends = batch["end"].to_numpy()
    max_tile_sizes = np.clip(np.sqrt(_CELLS_PER_BATCH / lengths), 1, _BLOCK_WORDS)
    tile_sizes = np.minimum(np.exp2(np.ceil(np.log2(sizes))), max_tile_sizes).astype(
        int
    )
    for length, tile_size in set(zip(lengths.tolist(), tile_sizes.tolist())):
        in_group = (lengths == length) & (tile_sizes == tile_size)
        rows = expand_spans(offsets[in_group], sizes[in_group])
        for left, right, positions in find_single_edit_pairs(
            words.take(rows), sizes[in_group], length, tile_size
        ):
            in_window = (starts[rows[left]] <= positions) & (
                positions < ends[rows[left]]
            )
            yield rows[left[in_window]], rows[right[in_window]]


def _summarise_neighbours(
    batch: pa.RecordBatch, buckets: list[slice]
) -> pa.RecordBatch:
    """Return the neighbour count and most frequent neighbour of each word that has neighbours in its bucket."""
    order = pc.sort_indices(
        batch, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    ranks = np.argsort(order)
    counts = np.zeros(len(batch), np.int64)
    best_ranks = np.full(len(batch), len(batch))
    for left, right in _find_near_pairs(batch, buckets):
        for word_idx, neighbour_idx in ((left, right), (right, left)):
            np.add.at(counts, word_idx, 1)
            np.minimum.at(best_ranks, word_idx, ranks[neighbour_idx])
    rows = np.flatnonzero(counts)
    forms = batch.take(order[best_ranks[rows]])
    return pa.record_batch(
        {
            "word": batch["word"].take(rows),
            "n_near": counts[rows],
            "form": forms["word"],
            "form_n": forms["n"],
        }
    )


def _resolve_roots(word_forms: DataFrame, ratio: int) -> DataFrame:
    """Resolve each variant to its root form by pointer doubling.

    Each link multiplies the count by at least ``ratio``, so a few iterations reach every root.
    """
    links = word_forms.where("form IS NOT NULL")
    min_count, max_count = links.agg(F.min("n"), F.max("form_n")).first()
    links = links.selectExpr("word", "form AS root")
    hops = 1
    while max_count is not None and min_count * ratio ** (hops + 1) <= max_count:
        next_links = links.selectExpr("word AS root", "root AS further")
        joined = salted_join(links, next_links, ["root"], "word", "left")
        links = stored(
            joined.selectExpr("word", "coalesce(further, root) AS root"), "roots"
        )
        hops = 2 * hops
    return links


def group_variants(
    counts: DataFrame, ratio: int = 10, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each ``word`` in a table of counts ``n``.

    Words in any script are neighbours if they differ by one inserted, deleted or substituted code point. ``form`` is
    the most frequent neighbour, with ties broken by code point order, provided it is at least ``ratio`` times as
    frequent as the word; otherwise ``form`` and ``form_n`` are null. ``root`` is the end of the chain of forms, or the
    word itself if it has no form. Counts for duplicate words are summed, rows without a word or a positive count are
    dropped, and other columns are ignored.
    """
    if ratio <= 1:
        raise ValueError(
            "A form must be more frequent than its variants, or they could be each other's"
        )
    typed = counts.select(
        F.make_valid_utf8("word").alias("word"), F.col("n").cast("long")
    )
    words = stored(
        typed.where("word <> '' AND n > 0").groupBy("word").agg(F.sum("n").alias("n")),
        "words",
    )
    summaries = map_groups(
        _assign_word_buckets(words, bucket_rows),
        _BUCKET_KEYS,
        _summarise_neighbours,
        _SUMMARY_SCHEMA,
    )
    aggregated = (
        words.unionByName(summaries, allowMissingColumns=True)
        .groupBy("word")
        .agg(
            F.max("n").alias("n"),
            F.expr("coalesce(sum(n_near), 0) AS n_near"),
            F.expr(
                "min(if(form IS NULL, NULL, struct(-form_n AS rarity, form))) AS best"
            ),
        )
    )
    thresholded = aggregated.withColumn(
        "best", F.when(-F.col("best.rarity") >= ratio * F.col("n"), F.col("best"))
    )
    word_forms = stored(
        thresholded.selectExpr(
            "word", "best.form", "n", "n_near", "-best.rarity AS form_n"
        ),
        "forms",
    )
    with_roots = word_forms.join(
        _resolve_roots(word_forms, ratio).hint("merge"), "word", "left"
    )
    return with_roots.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )
