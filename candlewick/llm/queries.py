"""Each text operator applied to its whole table: ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.chat_format import format_chats
from candlewick.llm.common import stored
from candlewick.llm.decontamination import find_contamination
from candlewick.llm.jaccard_join import ngram_components
from candlewick.llm.language_id import fit_languages, predict_languages
from candlewick.llm.line_dedup import drop_repeated_lines
from candlewick.llm.personal_data import personal_spans, span_list
from candlewick.llm.piece_encoding import encode_pieces
from candlewick.llm.quality_rules import judge_quality
from candlewick.llm.token_alignment import align_tokenizers
from candlewick.llm.token_packing import pack_tokens
from candlewick.llm.url_filters import judge_urls
from candlewick.llm.vector_codes import encode_vectors
from candlewick.sources.tables import read_table


def _piece_model() -> str:
    """The model ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether to keep it."""
    judged = judge_quality(read_table(spark, root, "documents").select("doc_id", "text"))
    return judged.select("row.doc_id", "measures.n_words", "measures.word_chars", "measures.n_symbols", "measures.n_dup_lines", "measures.n_repeat_words", "base_failed", "kept", "probability")


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles."""
    found = ngram_components(read_table(spark, root, "documents"), n=3, percent=90)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that repeat ten words in a row of a benchmark item."""
    found = find_contamination(read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "benchmark"))
    n_hit = F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.start)")
    return found.select("row.doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Mail and network addresses, cards, phone numbers, secrets and more in each document."""
    spans = personal_spans(F.col("text"))
    found = read_table(spark, root, "documents").select("doc_id", spans.alias("found"))

    def of(kind: str) -> Column:
        return F.filter("found", lambda s: s["kind"] == kind)

    base = F.filter("found", lambda s: s["rank"] < 4)
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("found")).alias("spans"), F.size("found").cast("long").alias("n_spans"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to allow or block each page by its url, and the rule that says so."""
    return judge_urls(read_table(spark, root, "pages").select("page_id", "url")).select("row.page_id", "host", "path", "rule", "verdict")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, learnt from three quarters of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(~held_out))
    found = predict_languages(docs.select("doc_id", "text"), model).select("row.doc_id", "lang_pred", "score")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = encode_pieces(docs, _piece_model(), with_ids=False)
    return found.select("row.doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def rendered_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Logged conversations in ChatML, without those that a longer one begins with."""
    return format_chats(read_table(spark, root, "conversations"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token ids in rows of 2,048."""
    return pack_tokens(read_table(spark, root, "documents").select("doc_id", "text"), _piece_model())


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the long lines that a later document repeats and many share."""
    found = drop_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding as 16 entries of codebooks with 64 entries each, with its error and its label's."""
    found = encode_vectors(read_table(spark, root, "embeddings").select("vec_id", "embedding", "label"))
    rows = stored(found.rows)
    totals = rows.groupBy(F.col("label").alias("other")).agg(F.sum("error").alias("label_error"))
    numbers = ",".join(str(x) for entries in found.codebooks for x in entries.ravel().tolist())
    digest = F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256")
    return rows.join(totals, rows["label"].eqNullSafe(totals["other"])).select(F.col("id").alias("vec_id"), "code", "error", "label_error", digest)


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level tokenizer and of a SentencePiece model line up in each document."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = align_tokenizers(read_table(spark, root, "documents").select("doc_id", "text"), tokenizer, _piece_model())
    return found.texts.withColumnRenamed("id", "doc_id")
