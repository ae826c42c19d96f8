"""Operators and the pipeline keep columns whose names they use themselves.

All texts and pages here are made up for the tests.
"""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from fareflow.llm import lines, mixing, pages

NAMES = ["id", "version", "repeated", "host", "template", "score", "predicted", "size", "row"]


def with_names(frame):
    return frame.select("*", *(F.lit(f"own {name}").alias(name) for name in NAMES))


def check(found, columns):
    assert found.columns == columns
    rows = found.collect()
    assert rows and all(row[name] == f"own {name}" for row in rows for name in NAMES)
    return rows


def test_operators_keep_columns_of_any_name(spark):
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(5000)}" for _ in range(80)) for _ in range(12)]
    texts[5] = texts[4][:200] + " " + texts[2]
    documents = with_names(spark.createDataFrame(
        [(at, text, "en", f"s{at % 2}", len(text)) for at, text in enumerate(texts)],
        "doc_id long, text string, lang string, source string, n_chars long"))
    cleaned = check(lines.drop_repeated_passages(documents), [*documents.columns, "removed_lines"])
    assert texts[2] not in next(row.text for row in cleaned if row.doc_id == 5)
    check(mixing.mixed_documents(documents), documents.columns)
    site = with_names(spark.createDataFrame([(1, "//a.example/x", "<p>Text")], "page_id long, url string, html string"))
    assert check(pages.extract_pages(site), [*site.columns, "text"])[0].text == "Text"


def test_pipeline_keeps_columns_of_any_name_in_every_stage(spark, tmp_path):
    rng = random.Random(4)
    texts = [" ".join(f"w{rng.randrange(3000)}" for _ in range(60)) for _ in range(60)]
    texts += [texts[3], None, "", texts[7] + " more"]
    rows = [(at, text, "en", f"s{at % 3}", len(text or "")) for at, text in enumerate(texts)]
    documents = with_names(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"))
    spark.createDataFrame([(at, 1, 0) for at in range(30)], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    columns = documents.columns
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES, 1):
        result = stage(spark, documents, str(tmp_path))
        if number == len(corpus_pipeline.STAGES):
            columns = [name for name in columns if name != "text"] + ["token_ids", "n_tokens", "restored"]
        check(result, columns)
        result.write.parquet(str(tmp_path / str(number)))
        documents = spark.read.parquet(str(tmp_path / str(number)))
    # The copy and the texts without words are gone; of the last text, its own word is left.
    assert {row.doc_id for row in documents.collect()} == {*range(60), 63}
