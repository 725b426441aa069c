"""Turn raw documents into token ids: judge, deduplicate, decontaminate, mask, encode.

Each stage takes ``(spark, docs, root)`` and works on all that the stage before it
kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from candlewick.llm.common import stored
from candlewick.llm.decontamination import remove_contamination
from candlewick.llm.jaccard_join import drop_near_duplicates
from candlewick.llm.personal_data import mask_personal_data
from candlewick.llm.piece_encoding import encode_pieces
from candlewick.llm.quality_rules import keep_good
from candlewick.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut benchmark passages out, and drop documents that are mostly benchmark text."""
    return remove_contamination(docs, read_table(spark, root, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind."""
    return mask_personal_data(docs)


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the texts with the SentencePiece model in the folder that TOKENIZER_DIR names."""
    found = encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return found.select("row.doc_id", "ids", "n_tokens", "ids_sha256", "decoded_sha256")


STAGES = [
    ("quality rules", quality),
    ("n-gram Jaccard join", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("personal data", personal_data),
    ("piece encoding", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` under ``root``; each result is stored for the next."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root))
    return STAGES[-1][1](spark, docs, root)
