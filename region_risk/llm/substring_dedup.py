"""Remove long spans of text that duplicate an earlier document.

Near-duplicate paragraphs are found with MinHash LSH: candidate pairs are verified by exact Jaccard
similarity, and each connected component is kept only in its earliest document.

Paragraph-level matching misses passages that are embedded in a longer paragraph or made up of
short lines. Those are found by exact matching: each sliding window of words is fingerprinted by its
minimum shingle hash (winnowing), and windows are compared only where documents share that anchor.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    posexplode_outer,
    split,
    struct,
    when,
)

from region_risk.llm.arrays import (
    Batches,
    lengths_to_offsets,
    slice_by_bytes,
    concat_ranges,
    releasing_memory,
    split_batches,
)
from region_risk.llm.collisions import CandidateVerifier
from region_risk.llm.minmax_hash import (
    SKETCH_SCHEMA,
    Banding,
    SimilarityConfig,
    sketch_columns,
)
from region_risk.llm.sieve import bitmap_prefilter
from region_risk.llm.steps import stored_steps
from region_risk.llm.words import Words, distinct_per_text
from region_risk.sources.scratch import materialize

# Rows with the same id are distinguished by a hash of their text.
_ROW_KEYS = ["doc_id", "version"]
# A cut is a span of words to remove from a row: the half-open range [``first``, ``stop``).
_CUT_COLUMNS = [*_ROW_KEYS, "first", "stop"]
_ROW_SCHEMA = "doc_id bigint, version int"
_PARAGRAPH_SCHEMA = f"line bigint, first bigint, stop bigint, {SKETCH_SCHEMA}"
_CLEANED_SCHEMA = "text string, n_removed_words bigint, removed_spans array<struct<start: bigint, stop: bigint>>"


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Settings for substring deduplication.

    A duplicate is an exact match of ``min_words`` consecutive words, or a similar paragraph of at
    least that length. ``miss_rate`` bounds the LSH false negative rate for paragraph pairs exactly
    at the similarity threshold.
    """

    min_words: int = 50
    similarity: SimilarityConfig = SimilarityConfig()
    miss_rate: float = 1e-3
    signature_values: int = 160

    @property
    def anchor_words(self) -> int:
        """Anchor length: long enough to rarely match by chance, short enough to cover many windows."""
        return max(1, self.min_words // 4)


def remove_duplicate_spans(
    docs_df: DataFrame, repeats: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove duplicate paragraphs and passages from each document's ``text``.

    A paragraph is one line. Words are split on ASCII whitespace and compared ignoring ASCII case.
    Duplicate text is kept in the document with the smallest ``doc_id``, so repetition within a
    single document never causes a removal. Adds ``n_removed_words`` and ``removed_spans``, replacing
    existing columns with those names. Spans are [``start``, ``stop``) code point offsets into the
    original text. Each removal leaves one separator, and all other text is preserved exactly.

    Every row is returned, with an empty text if all of it was removed. Null or empty texts and
    rows with a null id are unchanged. Rows with the same id are treated as parts of one document.
    Texts are processed in full regardless of length.
    """
    version = F.hash("text").alias("version")
    texts_df = docs_df.select(
        col("doc_id").cast("bigint"), version, col("text").cast("string")
    )
    with stored_steps(docs_df.sparkSession) as persist:
        spans_df = persist(_find_duplicate_spans(texts_df.dropna(), repeats))

    # Mark the UDF non-deterministic so that a downstream filter does not evaluate it twice per row.
    remove_spans_udf = arrow_udf(_remove_spans, _CLEANED_SCHEMA).asNondeterministic()
    cleaned = remove_spans_udf(when(col("cuts").isNotNull(), col("row.text")), "cuts")
    candidates_df, unmatched_df = bitmap_prefilter(
        docs_df.select("doc_id", version, struct("*").alias("row")),
        spans_df,
        *_ROW_KEYS,
    )
    joined_df = candidates_df.join(spans_df, _ROW_KEYS, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )
    updated_columns = {
        "text": coalesce("cleaned.text", "row.text"),
        "n_removed_words": col("cleaned.n_removed_words"),
        "removed_spans": col("cleaned.removed_spans"),
    }
    columns = {name: col("row")[name] for name in docs_df.columns} | updated_columns
    return joined_df.select("row", cleaned.alias("cleaned")).select(
        *(column.alias(name) for name, column in columns.items())
    )


def _find_duplicate_spans(
    texts_df: DataFrame, repeats: SubstringDedupConfig
) -> DataFrame:
    """Return the word spans to remove, as a ``cuts`` array, for each row that has any."""
    schema = f"{_ROW_SCHEMA}, anchors array<bigint>, paragraphs array<struct<{_PARAGRAPH_SCHEMA}>>"
    sketched_df = texts_df.mapInArrow(partial(_sketch_batches, repeats), schema)
    # One row per paragraph. A text's anchors go on its first row, a placeholder if it has no paragraphs.
    exploded_df = sketched_df.select(
        *_ROW_KEYS, "anchors", posexplode_outer("paragraphs")
    ).select(
        *_ROW_KEYS,
        when(coalesce("pos", lit(0)) == 0, col("anchors")).alias("anchors"),
        monotonically_increasing_id().alias("item"),
        "col.*",
    )
    sketches_df = materialize(exploded_df)
    paragraph_spans_df = materialize(
        _find_paragraph_spans(texts_df, sketches_df.drop("anchors"), repeats)
    )
    passage_spans_df = _find_passage_spans(
        texts_df, sketches_df, paragraph_spans_df, repeats
    )
    return _collect_spans(paragraph_spans_df.unionByName(passage_spans_df))


def _find_paragraph_spans(
    texts_df: DataFrame, paragraphs_df: DataFrame, repeats: SubstringDedupConfig
) -> DataFrame:
    """Find paragraphs whose near-duplicate component includes one from an earlier document."""
    lines_df = texts_df.select(
        *_ROW_KEYS, posexplode(split("text", "\n")).alias("line", "text")
    )
    long_lines_df = lines_df.filter(octet_length("text") >= 2 * repeats.min_words - 1)
    components_df = CandidateVerifier(repeats.similarity).groups(
        paragraphs_df, long_lines_df, [*_ROW_KEYS, "line"]
    )

    with_roots_df = components_df.select(
        explode(array("item", "component")).alias("item"), "component"
    )
    members_df = materialize(
        paragraphs_df.join(with_roots_df.distinct(), "item").select(
            "component", *_CUT_COLUMNS
        )
    )
    earliest_docs_df = materialize(
        members_df.groupBy("component").agg(F.min("doc_id").alias("keeper"))
    )
    return (
        members_df.join(earliest_docs_df, "component")
        .filter(col("doc_id") > col("keeper"))
        .select(_CUT_COLUMNS)
    )


def _find_passage_spans(
    texts_df: DataFrame,
    sketches_df: DataFrame,
    paragraph_spans_df: DataFrame,
    repeats: SubstringDedupConfig,
) -> DataFrame:
    """Find windows of ``min_words`` words that also occur in an earlier document.

    Occurrences that paragraph deduplication removes entirely are ignored.
    """
    anchors_df = sketches_df.select(*_ROW_KEYS, explode("anchors").alias("hash"))
    shared_anchors_df = _find_shared_hashes(anchors_df)
    prefiltered_df, _ = bitmap_prefilter(anchors_df, shared_anchors_df, "hash")
    candidates_df = materialize(
        prefiltered_df.join(shared_anchors_df, "hash", "left_semi")
        .groupBy(_ROW_KEYS)
        .agg(collect_set("hash").alias("anchors"))
        .join(_collect_spans(paragraph_spans_df), _ROW_KEYS, "left")
    )
    schema = f"{_ROW_SCHEMA}, first bigint, hash bigint"
    candidate_texts_df = bitmap_prefilter(
        texts_df, candidates_df, *_ROW_KEYS
    ).likely.join(candidates_df, _ROW_KEYS)
    windows_df = materialize(
        candidate_texts_df.mapInArrow(partial(_hash_candidate_windows, repeats), schema)
    )
    # Windows that start in the same bucket of ``min_words`` words overlap, so merge them into one span.
    return (
        windows_df.join(_find_shared_hashes(windows_df), "hash")
        .filter(col("doc_id") > col("keeper"))
        .groupBy(*_ROW_KEYS, floor(col("first") / repeats.min_words))
        .agg(
            F.min("first").alias("first"),
            (F.max("first") + repeats.min_words).alias("stop"),
        )
        .select(_CUT_COLUMNS)
    )


def _find_shared_hashes(hashes_df: DataFrame) -> DataFrame:
    """Return each ``hash`` found in multiple documents, with the smallest ``doc_id`` as ``keeper``.

    The result is materialized so that Spark can split skewed hashes when it is joined back.
    """
    doc_id_ranges_df = hashes_df.groupBy("hash").agg(
        F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last")
    )
    return materialize(
        doc_id_ranges_df.filter(col("keeper") < col("last")).drop("last")
    )


def _collect_spans(spans_df: DataFrame) -> DataFrame:
    return spans_df.groupBy(_ROW_KEYS).agg(
        collect_list(struct("first", "stop")).alias("cuts")
    )


@releasing_memory
def _sketch_batches(repeats: SubstringDedupConfig, batches: Batches) -> Batches:
    banding = Banding.tuned(
        repeats.similarity.threshold, repeats.miss_rate, repeats.signature_values
    )
    for batch in split_batches(batches, "text"):
        words = Words.of(batch["text"])
        columns = {
            "anchors": _distinct_anchors(words, repeats),
            "paragraphs": _paragraph_sketches(batch["text"], words, repeats, banding),
        }
        yield pa.record_batch({name: batch[name] for name in _ROW_KEYS} | columns)


def _paragraph_sketches(
    texts: pa.Array, words: Words, repeats: SubstringDedupConfig, banding: Banding
) -> pa.Array:
    """Return, per text, the positions and sketches of lines with at least ``min_words`` words."""
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    line_offsets = lines_per_text.offsets.to_numpy()
    line_starts = lengths_to_offsets(pc.binary_length(lines).to_numpy() + 1)
    word_starts = words.starts + np.repeat(line_starts[line_offsets[:-1]], words.counts)
    first_word_idx = np.searchsorted(word_starts, line_starts)

    long_line_idx = np.flatnonzero(np.diff(first_word_idx) >= repeats.min_words)
    text_idx = pc.list_parent_indices(lines_per_text).to_numpy()[long_line_idx]
    fields = {
        "line": long_line_idx - line_offsets[text_idx],
        "first": first_word_idx[long_line_idx] - words.bounds[text_idx],
        "stop": first_word_idx[long_line_idx + 1] - words.bounds[text_idx],
    } | sketch_columns(lines.take(long_line_idx), repeats.similarity, banding)
    paragraphs = pa.record_batch(fields).to_struct_array()
    return pa.ListArray.from_arrays(
        np.searchsorted(long_line_idx, line_offsets), paragraphs
    )


def _window_anchors(
    words: Words, repeats: SubstringDedupConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and minimum shingle hash of every window that fits within one text."""
    window_starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - repeats.min_words + 1, 0)
    )
    n_shingles = len(words.hashes) - repeats.anchor_words + 1
    min_hashes = words.run_hashes(np.arange(n_shingles), repeats.anchor_words).astype(
        np.int64
    )
    width = 1
    shingles_per_window = repeats.min_words - repeats.anchor_words + 1
    while width < shingles_per_window:
        step = min(width, shingles_per_window - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    return window_starts, min_hashes[window_starts]


def _distinct_anchors(words: Words, repeats: SubstringDedupConfig) -> pa.Array:
    window_starts, anchors = _window_anchors(words, repeats)
    is_new = np.ones(len(window_starts), bool)
    is_new[1:] = (
        (anchors[1:] != anchors[:-1])
        | (np.diff(window_starts) > 1)
        | (repeats.min_words == 1)
    )
    offsets = np.searchsorted(window_starts[is_new], words.bounds)
    anchors, offsets = distinct_per_text(anchors[is_new], offsets)
    return pa.ListArray.from_arrays(offsets, anchors)


@releasing_memory
def _hash_candidate_windows(repeats: SubstringDedupConfig, batches: Batches) -> Batches:
    """Hash windows with a shared anchor, skipping those already fully marked for removal."""
    for batch in split_batches(batches, "text"):
        words = Words.of(batch["text"])
        window_starts, anchors = _window_anchors(words, repeats)
        n_retained_before = lengths_to_offsets(
            ~_removed_word_mask(words, batch["cuts"])
        )
        is_shared = np.asarray(pc.is_in(anchors, batch["anchors"].flatten()))
        window_starts = window_starts[
            is_shared
            & (
                n_retained_before[window_starts + repeats.min_words]
                > n_retained_before[window_starts]
            )
        ]
        text_idx = np.searchsorted(words.bounds, window_starts, "right") - 1
        columns = {
            "first": window_starts - words.bounds[text_idx],
            "hash": words.run_hashes(window_starts, repeats.min_words).astype(np.int64),
        }
        yield pa.record_batch(
            {name: batch[name].take(text_idx) for name in _ROW_KEYS} | columns
        )


def _removed_word_mask(words: Words, word_spans: pa.Array) -> np.ndarray:
    """Return a boolean mask of the words that fall within one of their text's removal spans."""
    text_offsets = np.repeat(
        words.bounds[:-1], pc.fill_null(word_spans.value_lengths(), 0)
    )
    deltas = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(deltas, text_offsets + word_spans.flatten().field("first").to_numpy(), 1)
    np.add.at(deltas, text_offsets + word_spans.flatten().field("stop").to_numpy(), -1)
    return deltas.cumsum()[:-1] > 0


def _remove_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
    result_type = pa.struct(
        {
            "text": pa.string(),
            "n_removed_words": pa.int64(),
            "removed_spans": spans_type,
        }
    )
    for texts, word_spans in batches:
        for chunk in slice_by_bytes(texts):
            words = Words.of(texts[chunk])
            columns = (
                words.starts,
                words.stops,
                _removed_word_mask(words, word_spans[chunk]),
            )
            word_slices = map(slice, words.bounds[:-1], words.bounds[1:])
            cleaned = [
                (
                    _remove_words(text, *(column[word_slice] for column in columns))
                    if text
                    else (None, 0, [])
                )
                for text, word_slice in zip(
                    texts[chunk].cast(pa.large_binary()).to_pylist(), word_slices
                )
            ]
            yield pa.array(cleaned, result_type)


def _remove_words(
    text: bytes, starts: np.ndarray, stops: np.ndarray, is_removed: np.ndarray
) -> tuple:
    """Return the text without the masked words, the count removed, and their spans in code points."""
    boundaries = np.flatnonzero(
        np.diff(is_removed, prepend=False, append=False)
    ).tolist()
    segments, spans = [], []
    segment_start = byte_offset = char_offset = 0
    for first_word, stop_word in zip(boundaries[0::2], boundaries[1::2]):
        byte_start = starts[first_word]
        byte_end = stops[stop_word - 1]
        char_start = char_offset + len(
            text[byte_offset:byte_start].decode(errors="replace")
        )
        byte_offset = byte_end
        char_offset = char_start + len(
            text[byte_start:byte_end].decode(errors="replace")
        )
        spans.append((char_start, char_offset))

        prev_word_end = stops[first_word - 1] if first_word > 0 else 0
        next_word_start = starts[stop_word] if stop_word < len(starts) else len(text)
        segments.append(text[segment_start:prev_word_end])
        if first_word > 0 and stop_word < len(starts):
            separators = text[prev_word_end:byte_start], text[byte_end:next_word_start]
            segments.append(max(separators, key=lambda sep: sep.count(b"\n")))
        segment_start = next_word_start
    return (
        b"".join([*segments, text[segment_start:]]).decode(errors="replace"),
        int(is_removed.sum()),
        spans,
    )
