"""Near-duplicate detection using min-max hash LSH, with verification on full shingle sets."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, struct

from region_risk.llm.arrays import Batches, releasing_memory, split_batches
from region_risk.llm.collisions import CandidateVerifier
from region_risk.llm.minmax_hash import (
    SKETCH_SCHEMA,
    Banding,
    SimilarityConfig,
    sketch_columns,
)
from region_risk.llm.sieve import bitmap_prefilter
from region_risk.llm.steps import stored_steps
from region_risk.operators.ordering import get_top_n_per_group
from region_risk.sources.scratch import materialize


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    miss_rate: float = 1e-6,
    signature_values: int = 256,
    block_shingles: int = CandidateVerifier.block_shingles,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each document.

    Similar documents are grouped into connected components. Each component is identified by its
    smallest ``doc_id``, and only that document is kept. There are no false positives. A pair
    exactly at the threshold is missed with probability at most ``miss_rate``, and more similar
    pairs are missed far less often.

    The output has one row per input row, and only ``doc_id`` and ``text`` are read. Null or blank
    texts have no shingles and match nothing. A text shorter than the shingle size forms a single
    shingle, and long texts are not truncated. Rows with the same id are treated as one document
    with their matches combined. Rows with a null id are excluded from matching and are kept with
    a null ``component_id``.
    """
    banding = Banding.tuned(similarity.threshold, miss_rate, signature_values)
    texts_df = docs.select(
        col("doc_id").cast("bigint").alias("item"), col("text").cast("string")
    )
    sketch_fn = partial(_sketch_batches, similarity, banding)
    with stored_steps(docs.sparkSession) as persist_result:
        sketches_df = materialize(
            texts_df.mapInArrow(sketch_fn, f"item bigint, {SKETCH_SCHEMA}")
        )
        components_df = CandidateVerifier(similarity, block_shingles).groups(
            sketches_df.filter(col("item").isNotNull()), texts_df, ["item"]
        )
        return persist_result(
            sketches_df.join(components_df, "item", "left").select(
                col("item").alias("doc_id"),
                "n_shingles",
                coalesce("component", "item").alias("component_id"),
                col("component").isNull().alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one document per `find_near_duplicates` component, preserving all columns.

    Among rows with the same id, keep the one whose text sorts first. All null-id rows are kept.
    """
    id_counts_df = (
        find_near_duplicates(docs, similarity).groupBy("doc_id", "kept").count()
    )
    duplicate_ids_df = materialize(
        id_counts_df.filter(~col("kept") | (col("count") > 1))
    )
    packed_df = docs.select("doc_id", struct("*").alias("row"))
    candidates_df, passthrough_df = bitmap_prefilter(
        packed_df, duplicate_ids_df, "doc_id"
    )
    retained_df = candidates_df.join(
        duplicate_ids_df.filter(~col("kept")), "doc_id", "left_anti"
    )
    deduplicated_df = get_top_n_per_group(
        retained_df, ["doc_id"], [asc_nulls_last("row.text")], 1
    )
    return deduplicated_df.select("row.*").union(passthrough_df.select("row.*"))


@releasing_memory
def _sketch_batches(
    similarity: SimilarityConfig, banding: Banding, batches: Batches
) -> Batches:
    for batch in split_batches(batches, "text"):
        columns = sketch_columns(batch["text"], similarity, banding)
        yield pa.record_batch({"item": batch["item"]} | columns)
