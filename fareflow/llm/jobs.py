"""Corpus jobs over a folder of tables: each takes (spark, tables_dir) and returns one row per document, page or vector."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm import embeddings, fingerprints, language, lines, minhash, mixing, packing, pages, pieces, quality, search, toxicity, whitening
from fareflow.sources.tables import read_table
from fareflow.workspace import StepTables, fresh_area, stored


def fold(parts: int) -> Column:
    """Stable fold of a document: the checksum of its id as text, modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def held_out(parts: int, part: int) -> Column:
    """Whether a document's fold is kept from learning; a null id is never held out."""
    return F.coalesce(fold(parts) == part, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned on three of four folds."""
    documents = read_table(spark, tables_dir, "documents").withColumn("held_out", held_out(4, 2))
    model = language.fit_language_model(documents.where(~F.col("held_out")))
    return language.add_language(documents.select("doc_id", "held_out", "text"), model).drop("text")


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Learn toxicity from labelled documents; one with several labels is toxic if one of them says so."""
    known = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labelled = documents.select("doc_id", "text").join(known, "doc_id").withColumnRenamed("doc_id", "id")
    return toxicity.fit_toxicity_model(documents, labelled)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned on four of five folds, with the examples that speak for it."""
    documents = read_table(spark, tables_dir, "documents")
    model = toxicity_model(documents, read_table(spark, tables_dir, "labels").where(~held_out(5, 0)))
    rows = documents.select("doc_id", held_out(5, 0).alias("held_out"), "text")
    return toxicity.add_toxicity(rows, model).drop("text")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, from good labels on two of three folds and unlabelled text."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", held_out(3, 1).alias("held_out"), "text")
    labels = read_table(spark, tables_dir, "labels").where((F.col("quality") == 1) & ~held_out(3, 1))
    positives = documents.join(labels.select("doc_id").distinct(), "doc_id", "left_semi")
    return quality.add_quality(documents, quality.fit_quality_model(positives, documents)).drop("text")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page with its length in code points."""
    found = pages.extract_pages(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return lines.drop_repeated_passages(documents)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    return pieces.encode_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return minhash.near_duplicates(read_table(spark, tables_dir, "documents"), width=2).drop("version")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrase fingerprints of every document and of an edited version, with their likeness."""
    return fingerprints.compare_with_edits(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents").select("doc_id", "text", "source"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more, over all labels."""
    return embeddings.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four leading whitened components of every complete embedding."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return whitening.whitened_vectors(vectors, "vec_id", "embedding")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that come closest to each benchmark item by its words."""
    return search.search_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every token of every document lies in training sequences, with a checksum of each piece."""
    with StepTables(spark, "tokens") as tables:
        tokens = tables.store(packing.tokenize(read_table(spark, tables_dir, "documents")))
        placed = packing.packed_sequences(tokens).select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
        return stored(placed, fresh_area(spark, "packed_documents"))
