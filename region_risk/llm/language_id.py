"""Language identification using rank-order profiles of character n-grams.

A profile ranks the most frequent n-grams of a language or document. Each document is assigned the
language with the smallest out-of-place distance (Cavnar and Trenkle, "N-Gram-Based Text
Categorization"). N-grams are one to three lowercase characters from space-padded words.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from region_risk.llm.arrays import (
    Batches,
    slice_by_bytes,
    concat_ranges,
    releasing_memory,
    split_batches,
)
from region_risk.operators.ordering import get_top_n_per_group

UNDETERMINED = "und"

# Each n-gram is packed into one integer, using this many bits per code point.
_CODE_POINT_BITS = 21
_RANKING_SALTS = 64
_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"


@dataclass(frozen=True)
class LanguageProfiles:
    """All language profiles, as parallel arrays of n-gram, language and rank, sorted by n-gram."""

    languages: list[str]
    length: int
    grams: np.ndarray
    language_numbers: np.ndarray
    ranks: np.ndarray

    def similarities(self, ngrams: np.ndarray) -> np.ndarray:
        """Score ranked n-grams against each language as 1 - normalized out-of-place distance.

        An n-gram's distance is the difference between its document and language ranks, or the
        profile length if it is missing from the language profile.
        """
        starts = np.searchsorted(self.grams, ngrams, "left")
        n_matches = np.searchsorted(self.grams, ngrams, "right") - starts
        match_indices = concat_ranges(starts, n_matches)
        rank_distances = np.abs(
            self.ranks[match_indices] - np.repeat(np.arange(len(ngrams)), n_matches)
        )
        match_scores = np.maximum(self.length - rank_distances, 0)
        totals = np.bincount(
            self.language_numbers[match_indices], match_scores, len(self.languages)
        )
        return totals / (self.length * len(ngrams))


def fit_language_profiles(
    docs: DataFrame, length: int = 1000, max_languages: int = 1000
) -> LanguageProfiles:
    """Build a profile of the ``length`` most frequent n-grams in the full ``text`` per ``lang``.

    Rows with a null in either column are ignored, and duplicate rows are counted each time.
    Frequency ties are broken by n-gram length, then by code points. More than ``max_languages``
    distinct labels raise ``ValueError``, which bounds the data collected to the driver and later
    sent to every task.
    """
    labelled_df = docs.select(col("lang").cast("string"), _valid_utf8_text()).dropna()
    partial_counts_df = labelled_df.mapInArrow(
        _count_ngrams_by_language, "lang string, gram bigint, n bigint"
    )
    counts_df = partial_counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order_by = [desc("n"), "gram"]
    salted_df = counts_df.withColumn(
        "salt", pmod(xxhash64("gram"), lit(_RANKING_SALTS))
    )
    top_per_salt_df = get_top_n_per_group(salted_df, ["lang", "salt"], order_by, length)
    top_ngrams_df = get_top_n_per_group(top_per_salt_df, ["lang"], order_by, length)
    entries = (
        top_ngrams_df.select("lang", "gram", "list_rank")
        .limit(max_languages * length + 1)
        .toArrow()
    )

    entries = entries.sort_by("gram")
    languages, language_ids = np.unique(entries["lang"].to_numpy(), return_inverse=True)
    if len(languages) > max_languages:
        raise ValueError(f"lang holds more than {max_languages} distinct labels")
    ranks = entries["list_rank"].to_numpy() - 1
    return LanguageProfiles(
        languages.tolist(), length, entries["gram"].to_numpy(), language_ids, ranks
    )


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    document_length: int = 300,
    min_score: float = 0.1,
) -> DataFrame:
    """Add or overwrite the ``lang_pred``, ``score`` (0 to 1) and ``rejected`` columns.

    The ``document_length`` most frequent n-grams of the full ``text`` are compared with each
    profile; no other column is read. Ties go to the first language by name. A text is rejected if
    it scores below ``min_score``, e.g. when it is written in an unknown script.

    Null texts and texts without letters are labelled ``und``, score 0 and are rejected. If
    ``profiles`` is empty, every text is ``und`` with score 0, but those with letters are not
    rejected.
    """

    def predict(
        text: str | None, translation_table: _LetterTranslationTable
    ) -> tuple[str, float, bool]:
        if not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0, True
        if not profiles.languages:
            return UNDETERMINED, 0.0, False
        ngrams, counts = _count_ngrams(text, translation_table)
        scores = profiles.similarities(
            ngrams[np.argsort(-counts, kind="stable")[:document_length]]
        )
        score = float(scores.max())
        return profiles.languages[scores.argmax()], score, score < min_score

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        result_type = pa.struct(
            {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
        )
        translation_table = _LetterTranslationTable()
        for texts in batches:
            for row_slice in slice_by_bytes(texts):
                yield pa.array(
                    [
                        predict(text, translation_table)
                        for text in texts[row_slice].to_pylist()
                    ],
                    result_type,
                )

    # Mark the UDF non-deterministic so that filtering on one field does not evaluate it again.
    predict_udf = arrow_udf(predict_batches, _PREDICTION_SCHEMA).asNondeterministic()
    output_columns = {
        name: col("lang_pred")[name] for name in ("lang_pred", "score", "rejected")
    }
    return docs.withColumn("lang_pred", predict_udf(_valid_utf8_text())).withColumns(
        output_columns
    )


def _valid_utf8_text() -> Column:
    return make_valid_utf8(col("text").cast("string")).alias("text")


class _LetterTranslationTable(dict):
    """A ``str.translate`` table that maps everything but letters and combining marks to spaces."""

    def __missing__(self, code_point: int) -> int:
        is_letter_or_mark = unicodedata.category(chr(code_point))[0] in "LM"
        return self.setdefault(
            code_point, code_point if is_letter_or_mark else ord(" ")
        )


def _count_ngrams(
    text: str, translation_table: _LetterTranslationTable
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text's distinct n-grams in ascending order, and their counts."""
    padded_text = f" {text.lower().translate(translation_table)} "
    unigrams = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32).astype(
        np.int64
    )
    bigrams = unigrams[:-1] << _CODE_POINT_BITS | unigrams[1:]
    trigrams = bigrams[:-1] << _CODE_POINT_BITS | unigrams[2:]
    is_letter = unigrams != ord(" ")
    ngrams = (
        unigrams[is_letter],
        bigrams[is_letter[:-1] | is_letter[1:]],
        trigrams[is_letter[1:-1]],
    )
    return np.unique(np.concatenate(ngrams), return_counts=True)


@releasing_memory
def _count_ngrams_by_language(batches: Batches) -> Batches:
    translation_table = _LetterTranslationTable()
    for batch in split_batches(batches, "text"):
        texts_by_language: dict[str, list[str]] = {}
        for language, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            texts_by_language.setdefault(language, []).append(text)
        for language, texts in texts_by_language.items():
            ngrams, counts = _count_ngrams(" ".join(texts), translation_table)
            columns = {
                "lang": pa.repeat(language, len(ngrams)),
                "gram": ngrams,
                "n": counts,
            }
            yield pa.record_batch(columns)
