"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the input table directory. All but the
last preserve the input columns, whatever their names, and modify only ``text`` and ``n_chars``.
Empty input produces empty output. See the individual operators for how null ids and duplicate rows
are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, struct, when

from region_risk.llm.language_id import identify_languages, fit_language_profiles
from region_risk.llm.near_dedup import drop_near_duplicates
from region_risk.llm.packing import pack_documents
from region_risk.llm.pseudonyms import pseudonymize
from region_risk.llm.steps import stored_steps
from region_risk.llm.substring_dedup import remove_duplicate_spans
from region_risk.llm.tables import (
    get_pseudonym_key,
    read_table,
    tokenizer_path,
    limit_arrow_batch_size,
)
from region_risk.operators.columns import quoted
from region_risk.session import build_session
from region_risk.sources.files import write_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language."""
    limit_arrow_batch_size(spark)
    predictions = identify_languages(
        _pack_passthrough_columns(docs), fit_language_profiles(docs)
    )
    return (
        predictions.filter(~col("rejected"))
        .select("others.*", "text")
        .select(_quoted_column_names(docs))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster. Blank texts are never clustered."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that occur in earlier documents, and drop documents emptied as a result."""
    limit_arrow_batch_size(spark)
    deduplicated = remove_duplicate_spans(_pack_passthrough_columns(docs))
    is_modified = col("n_removed_words") > 0
    remaining = deduplicated.filter(~is_modified | (col("text") != ""))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(is_modified, length).otherwise(col("others.n_chars"))
        remaining = remaining.withColumn(
            "others", col("others").withField("n_chars", n_chars)
        )
    return remaining.select("others.*", "text").select(_quoted_column_names(docs))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms of the same length. No documents are dropped."""
    pseudonymized = pseudonymize(
        _pack_passthrough_columns(docs), get_pseudonym_key(spark)
    )
    return pseudonymized.select("others.*", "text").select(_quoted_column_names(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token ids, checksum and position in a packed sequence."""
    limit_arrow_batch_size(spark)
    return pack_documents(docs, tokenizer_path()).withColumn(
        "ids_crc32", crc32("token_ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared scratch directory and deleted once
    the next stage has consumed it.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if n_stages == 0:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[n_stages - 1]
        with stored_steps(spark) as persist:
            return persist(stage(spark, run_stages(n_stages - 1), sf_dir))

    return run_stages(len(STAGES))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument(
        "output", help="where to write the pieces of the sequences, as Parquet"
    )
    options = parser.parse_args()
    write_parquet(run(build_session(), options.tables), options.output)


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select the id and text, nesting all non-text columns in ``others`` to avoid name clashes."""
    return docs.select(
        "doc_id",
        "text",
        struct(_quoted_column_names(docs.drop("text"))).alias("others"),
    )


def _quoted_column_names(docs: DataFrame) -> list[str]:
    return [quoted(name) for name in docs.columns]


if __name__ == "__main__":
    main()
