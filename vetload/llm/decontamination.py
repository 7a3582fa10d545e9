"""Detect and remove benchmark contamination in a corpus.

The benchmark n-grams are broadcast as a hash set and every document n-gram is looked up in it, so the corpus is
scanned but never shuffled. Each hash match is then verified word by word, so that a hash collision cannot flag a
clean document.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters. Only A to Z are lowercased.
"""

from __future__ import annotations

import math
from functools import partial
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetload.functions.columns import quoted
from vetload.llm.corpus import with_text_fields
from vetload.llm.words import (
    NOT_ALPHANUMERIC,
    Words,
    distinct,
    gather_runs,
    concat_ranges,
    split_words,
    window_hashes,
)
from vetload.workspace import materialize

_SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: long, end: long>>"
_FINDINGS_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS_TYPE}"
)
# Per-item overhead in the hash set, in addition to the item's text.
_ITEM_BYTES = 16


class _WindowIndex(NamedTuple):
    """Index of the distinct benchmark windows (n-grams) of one width, sorted by hash."""

    width: int
    hashes: np.ndarray
    # Bitmap indexed by the leading bits of each hash, used as a prefilter to reject most lookups early.
    occupied: np.ndarray
    # Word offset of each window's first occurrence in the benchmark.
    places: np.ndarray
    # Window ``i`` occurs in the items ``items[item_bounds[i]:item_bounds[i + 1]]``.
    item_bounds: np.ndarray
    items: np.ndarray


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    broadcast_bytes: int = 8 << 20,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` to every document.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A window is ``window_words`` consecutive words of an
    item, or the whole item if it is shorter. ``n_hit`` counts the document's words covered by any matching window.
    ``item_ids`` lists the matching items as sorted strings. ``spans`` holds the runs of matched words as zero-based,
    end-exclusive ranges, in words (``first_word``, ``end_word``) and in code points (``start``, ``end``).

    A benchmark with more than ``broadcast_bytes`` of text is split into chunks of about that size and the corpus is
    scanned once per chunk, which does not affect the result. A hash set takes about six times the size of its text.

    Null or empty text has no words, in both documents and items. Duplicate documents each keep their row, and
    duplicate item ids are listed once. An item with a null id still matches words but is omitted from ``item_ids``.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    ).where("text <> ''")
    total_bytes = (
        items.agg(
            F.sum(F.octet_length(F.concat_ws("", "item_id", "text")) + _ITEM_BYTES)
        ).first()[0]
        or 1
    )
    num_chunks = math.ceil(total_bytes / broadcast_bytes)
    prior_matches = [F.array().cast("array<string>"), F.array().cast(_SPANS_TYPE)]
    for chunk_id in range(num_chunks):
        chunk = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_chunks)) == chunk_id
        ).distinct()
        hash_set = docs.sparkSession.sparkContext.broadcast(
            _build_benchmark_index(chunk.toArrow(), window_words)
        )
        docs = with_text_fields(
            materialize(docs) if chunk_id else docs,
            _FINDINGS_SCHEMA,
            partial(_scan_texts, hash_set),
            *prior_matches,
        )
        prior_matches = [F.col("item_ids"), F.col("spans")]
    return docs


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    remove: Literal["documents", "spans"] = "documents",
    **options: int,
) -> DataFrame:
    """Remove the documents or spans flagged by ``find_contamination``, preserving the input columns.

    Each span is replaced with a newline. Documents with no match are returned unchanged, even if their text is null.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"Cannot remove {remove!r}")
    packed = docs.select("text", F.struct(*map(quoted, docs.columns)).alias("row"))
    scanned = find_contamination(packed, benchmark, **options)
    if remove == "documents":
        return scanned.where("n_hit = 0").select("row.*")
    cleaned_text = F.when(F.col("n_hit") == 0, F.col("text")).otherwise(
        _remove_spans(F.col("text"), F.col("spans"))
    )
    return scanned.select(
        F.col("row").withField("text", cleaned_text).alias("row")
    ).select("row.*")


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(text).cast("long"))
    return F.array_join(
        F.zip_with(
            starts, ends, lambda start, end: F.substring(text, start + 1, end - start)
        ),
        "\n",
    )


def _build_benchmark_index(items: pa.Table, window_words: int) -> tuple:
    """Return the item ids, vocabulary, word codes and one window index per width, as plain values."""
    words = split_words(
        items["text"].cast(pa.large_binary()).to_pylist(), NOT_ALPHANUMERIC, lower=True
    )
    item_indices = words.owners()
    hashes = words.hashes()
    widths = np.minimum(words.counts(), window_words)[item_indices]
    in_bounds = np.arange(len(item_indices)) + widths <= words.bounds[item_indices + 1]
    window_indexes = []
    for width in distinct(widths).tolist():
        positions = np.flatnonzero(in_bounds & (widths == width))
        keys = window_hashes(hashes, width)[positions]
        window_codes = words.codes[positions[:, None] + np.arange(width)]
        order = np.lexsort([*window_codes.T, keys])
        positions, keys, window_codes = (
            positions[order],
            keys[order],
            window_codes[order],
        )
        first_indices = np.flatnonzero(
            np.append(True, (window_codes[1:] != window_codes[:-1]).any(axis=1))
        )
        occupied = np.zeros(1 << max(18, (8 * len(first_indices)).bit_length()), bool)
        occupied[_hash_slots(keys, occupied)] = True
        lookup_arrays = (
            arr.astype(np.int32)
            for arr in (
                positions[first_indices],
                np.append(first_indices, len(positions)),
                item_indices[positions],
            )
        )
        window_indexes.append((width, keys[first_indices], occupied, *lookup_arrays))
    return items["item_id"].to_pylist(), words.vocabulary, words.codes, window_indexes


def _hash_slots(hashes: np.ndarray, occupied: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(65 - len(occupied).bit_length())).view(np.int64)


def _scan_texts(
    hash_set: Broadcast,
    texts: list[bytes],
    earlier_items: pa.Array,
    earlier_spans: pa.Array,
) -> tuple:
    """Match texts against one benchmark chunk and merge the results with those from earlier chunks."""
    item_ids, vocabulary, benchmark_codes, window_indexes = hash_set.value
    words = split_words(texts, NOT_ALPHANUMERIC, lower=True)
    hashes = words.hashes()
    to_benchmark_code = (
        pc.index_in(words.vocabulary, value_set=vocabulary).fill_null(-1).to_numpy()
    )
    items = earlier_items.to_pylist()
    spans = earlier_spans.to_pylist()

    for index in map(_WindowIndex._make, window_indexes):
        positions, windows = _probe_index(window_hashes(hashes, index.width), index)
        text_indices = np.searchsorted(words.bounds, positions, side="right") - 1
        is_match = positions + index.width <= words.bounds[text_indices + 1]
        for offset in range(index.width):
            is_match &= (
                to_benchmark_code[words.codes[positions + offset]]
                == benchmark_codes[index.places[windows] + offset]
            )
        matched_texts, first_indices = np.unique(
            text_indices[is_match], return_index=True
        )
        matches = zip(
            matched_texts,
            np.split(positions[is_match], first_indices[1:]),
            np.split(windows[is_match], first_indices[1:]),
        )
        for text_idx, starts, matched_windows in matches:
            item_indices = distinct(
                index.items[
                    gather_runs(index.item_bounds, distinct(matched_windows))[0]
                ]
            )
            items[text_idx] = sorted(
                {*items[text_idx], *(item_ids[item_idx] for item_idx in item_indices)}
                - {None}
            )
            starts = starts - words.bounds[text_idx]
            spans[text_idx] = _locate_spans(
                _merge_spans(spans[text_idx], starts, index.width),
                texts[text_idx],
                words,
                text_idx,
            )

    n_hit = [
        sum(span["end_word"] - span["first_word"] for span in text_spans)
        for text_spans in spans
    ]
    return words.counts(), n_hit, items, spans


def _probe_index(
    hashes: np.ndarray, index: _WindowIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return every (position in ``hashes``, benchmark window) pair with equal hashes, as two parallel arrays."""
    positions = np.flatnonzero(index.occupied[_hash_slots(hashes, index.occupied)])
    starts, ends = (
        np.searchsorted(index.hashes, hashes[positions], side=side)
        for side in ("left", "right")
    )
    return np.repeat(positions, ends - starts), concat_ranges(starts, ends - starts)


def _merge_spans(spans: list[dict], starts: np.ndarray, width: int) -> np.ndarray:
    """Merge ``spans`` and the new windows into disjoint word ranges, returned as (first word, end word) rows."""
    first_words = np.sort(np.array([*starts, *(span["first_word"] for span in spans)]))
    end_words = np.sort(
        np.array([*(starts + width), *(span["end_word"] for span in spans)])
    )
    gaps = first_words[1:] > end_words[:-1]
    return np.column_stack(
        [first_words[np.append(True, gaps)], end_words[np.append(gaps, True)]]
    )


def _locate_spans(
    word_ranges: np.ndarray, text: bytes, words: Words, text_idx: int
) -> list[dict]:
    byte_ranges = (
        words.edges[words.bounds[text_idx] : words.bounds[text_idx + 1]]
        - words.origins[text_idx]
    )
    character_starts = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
    starts, ends = np.searchsorted(
        character_starts,
        [byte_ranges[word_ranges[:, 0], 0], byte_ranges[word_ranges[:, 1] - 1, 1]],
    )
    rows = np.column_stack([word_ranges, starts, ends]).tolist()
    return [dict(zip(("first_word", "end_word", "start", "end"), row)) for row in rows]
