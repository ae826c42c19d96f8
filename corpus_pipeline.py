"""From raw documents to training tokens: filter, deduplicate, mix and encode a corpus.

Each stage takes (spark, documents, tables_dir) and returns the next stage's
documents. ``run`` stores every stage's result before the next one reads it, so
a lost executor never sends the work back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow import workspace
from fareflow.llm import jobs, lines, minhash, mixing, pieces, toxicity
from fareflow.llm.text import set_apart
from fareflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose nearest labelled examples are mostly toxic. Those without text stay."""
    model = jobs.toxicity_model(documents, read_table(spark, tables_dir, "labels"))
    rows, names = set_apart(documents)
    scored = toxicity.add_toxicity(rows, model, names["text"])
    return scored.where("predicted = 0").select(*rows.columns).toDF(*documents.columns)


def drop_repeats(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages that an earlier document has, and documents of which nothing is left.

    Documents that had no text before stay.
    """
    rows, names = set_apart(documents)
    cleaned = lines.drop_repeated_passages(rows, names["doc_id"], names["text"])
    left = (F.col("removed_lines") == 0) | (F.trim(names["text"]) != "")
    return with_length(cleaned.where(left).select(*rows.columns).toDF(*documents.columns))


def drop_near_copies(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id."""
    return minhash.drop_near_duplicates(documents)


def mix(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Take words from each source by its weight; a document comes once per pass that takes some of it.

    Documents without words end here.
    """
    return with_length(mixing.mixed_documents(documents))


def encode(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return pieces.encode_texts(documents).drop("text")


def with_length(documents: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with a changed ``text``."""
    return documents.withColumn("n_chars", F.char_length("text").cast("long"))


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop repeated passages", drop_repeats),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix),
    ("encode", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    documents = read_table(spark, tables_dir, "documents")
    base = workspace.fresh_area(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{base}/{number}"
        stage(spark, documents, tables_dir).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
