"""Clean a corpus of documents for training a language model, stage by stage.

Each stage takes the documents that the one before it kept and writes its own as a table, so
a stopped run loses one stage at most:

1. toxicity: toxic documents go;
2. near_duplicates: of each group of similar documents one stays;
3. decontamination: documents that hold a benchmark text go;
4. secrets: passwords, keys and tokens in texts are masked;
5. tokens: texts become token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidepool.llm import byte_pairs, contamination, near_duplicates, secrets, toxicity
from tidepool.llm.queries import RANKS, table
from tidepool.llm.stages import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the classifier on the labelled documents and drop what it rejects."""
    model = toxicity.fit(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    return toxicity.without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return near_duplicates.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a text of the benchmark."""
    return contamination.decontaminate(docs, table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a placeholder; every document stays."""
    return secrets.mask_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, by the vocabulary in the folder TOKENIZER_DIR."""
    return byte_pairs.encode(docs, byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS)))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
