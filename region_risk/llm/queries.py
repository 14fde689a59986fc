"""Predefined queries that apply each corpus operator to a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2

from region_risk.llm import bpe
from region_risk.llm.embedding_dedup import find_near_duplicate_embeddings
from region_risk.llm.html_extraction import extract_main_text
from region_risk.llm.language_id import identify_languages, fit_language_profiles
from region_risk.llm.near_dedup import find_near_duplicates
from region_risk.llm.neighbours import nearest_neighbours
from region_risk.llm.packing import pack_documents
from region_risk.llm.pseudonyms import pseudonymize
from region_risk.llm.substring_dedup import remove_duplicate_spans
from region_risk.llm.tables import get_pseudonym_key, read_table, tokenizer_path
from region_risk.llm.warc import read_archives, write_archives
from region_risk.sources.scratch import new_scratch_path


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of documents when fitting the profiles."""
    docs = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    predictions = identify_languages(
        docs, fit_language_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and spans that already appear in earlier documents."""
    return remove_duplicate_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read the records back."""
    archives = write_archives(
        read_table(spark, data_dir, "pages"), new_scratch_path(spark, "warc")
    )
    records = read_archives(archives)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and its character count."""
    pages = read_table(spark, data_dir, "pages")
    articles = pages.select(
        "page_id", "url", extract_main_text(col("html")).alias("text")
    )
    return articles.withColumn("n_chars", length("text").cast("bigint"))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document and list the PII types replaced."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymize(docs, get_pseudonym_key(spark))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and checksum."""
    chunks = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path())
    checksum = crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(tokenizer_path())
    ids = col("token_ids")
    docs = read_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", bpe.encode(col("text"), vocabulary).alias("token_ids")
    ).select(
        "doc_id",
        bpe.token_count(ids).alias("n_tokens"),
        sha2(ids, 256).alias("ids_sha256"),
        sha2(bpe.decode(ids, vocabulary), 256).alias("decoded_sha256"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings.filter(col("vec_id") % 50 == 0), embeddings)


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group near-duplicate embeddings within each label, and flag the ones to keep."""
    return find_near_duplicate_embeddings(read_table(spark, data_dir, "embeddings"))
