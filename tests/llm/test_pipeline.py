"""The stages from raw documents to packed sequences, on made-up documents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelhouse.llm.common import table

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
# Letters that the made-up words of each language are spelt with.
ALPHABETS = dict(zip([f"l{i:02}" for i in range(10)], ["abcde", "fghij", "klmno", "pqrst", "uvwxy", "acegi", "bdfhj", "kmoqs", "lnprt", "uwyae"], strict=True))
INSULT = "grumblefink"  # made up for the test; only toxic texts have it


def words(chance, lang, n):
    return " ".join("".join(chance.choices(ALPHABETS[lang], k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    chance, path = random.Random(2), str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, words(chance, lang, 60), lang) for i, lang in enumerate(sorted(ALPHABETS) * 12)]
    toxic = {i for i, *_ in rows if i % 9 == 4}
    rows = [(i, f"{t} {INSULT} {INSULT}" if i in toxic else t, lang) for i, t, lang in rows]
    rows += [(1000, words(chance, "l03", 3), "l03"), (1001, None, "l01"), (1002, "", None), (1003, "12 34", "l02"),
             (1004, rows[0][1], "l00"), (None, rows[0][1], "l00"), (1, rows[1][1], "l01"), (1005, rows[2][1] + " " + rows[3][1], "l02")]
    spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t, lang in rows], DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i, *_ in rows if i is not None], "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet")
    return path, toxic


def ids(docs):
    return {r.doc_id for r in docs.select("doc_id").collect()}


def test_each_stage_takes_what_it_should(spark, folder):
    path, toxic = folder
    docs = table(spark, path, "documents")
    given = ids(docs)

    clean = corpus_pipeline.drop_toxic(spark, docs, path).persist()
    assert clean.columns == docs.columns and given - ids(clean) == toxic

    known = corpus_pipeline.keep_known_languages(spark, clean, path).persist()
    assert known.columns == docs.columns
    assert ids(clean) - ids(known) == {1001, 1002, 1003}  # the text of three words stays

    single = corpus_pipeline.keep_one_of_each_group(spark, known, path).persist()
    assert single.columns == docs.columns
    assert ids(known) - ids(single) == {1004, None} and single.where("doc_id = 1").count() == 1

    cut = corpus_pipeline.cut_repeats(spark, single, path).persist()
    assert cut.columns == docs.columns and ids(cut) == ids(single)
    assert cut.where("doc_id = 1005").first().n_chars < 60
    assert cut.where(F.length("text") != F.col("n_chars")).count() == 0

    packed = corpus_pipeline.pack(spark, cut, path)
    assert ids(packed) == ids(cut)


def test_an_empty_table_passes_all_stages(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
