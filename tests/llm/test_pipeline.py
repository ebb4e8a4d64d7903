"""The whole corpus pipeline on small tables with odd rows."""

import corpus_pipeline
import pytest

CLEAN = "the harbour master counted every boat that came in before the storm and wrote {} into the book"
QUESTION = "which river flows through the old town and reaches the sea near the lighthouse"


@pytest.fixture
def tables(spark, tmp_path):
    # insults and the password are made up for this test
    docs = [(i, f"{word} " * 3 + CLEAN.format(word)) for i, word in enumerate(("one", "two", "three"))]
    docs = [(i, " ".join(f"{w}{i}" for w in text.split())) for i, text in docs]
    docs += [(10, docs[0][1]), (11, f"Quiz of the day: {QUESTION}?"), (12, "my password = abcdefgh12345678 is safe"), (13, None), (14, ""), (14, "")]
    docs += [(100 + i, f"note{i} " + ("you grumbler blockhead" if i % 2 else "good morning friend") + f" number{i}") for i in range(60)]
    labels = [(i, int(i >= 100 and i % 2 == 1)) for i, _ in docs if i != 14]
    made = {
        "documents": spark.createDataFrame([(i, t, "en", "web") for i, t in docs], "doc_id long, text string, lang string, source string"),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame([(1, QUESTION), (2, None)], "item_id long, text string"),
    }

    def write(name, empty=()):
        for table, rows in made.items():
            (rows.limit(0) if table in empty else rows).write.parquet(str(tmp_path / name / f"{table}.parquet"))
        return str(tmp_path / name)

    return write


def test_each_stage_takes_effect(spark, tables):
    kept = corpus_pipeline.run(spark, tables("odd"))
    ids = {r.doc_id for r in kept.collect()}
    assert {0, 1, 2, 12, 13, 14} <= ids                              # clean, null and empty texts stay
    assert not ids & {10, 11} and not {i for i in ids if i >= 100 and i % 2}  # a copy, a benchmark text, insults
    assert {i for i in range(100, 160, 2)} <= ids


def test_an_empty_table_gives_an_empty_corpus(spark, tables):
    assert corpus_pipeline.run(spark, tables("empty", ["documents"])).count() == 0
