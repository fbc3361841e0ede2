"""Each operator over a folder of tables, with the settings used in production."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicledger.llm.language_id import identify_language, train_language_model
from civicledger.llm.mixing import mix_sources, word_count
from civicledger.llm.near_duplicates import near_duplicates
from civicledger.llm.piece_codec import encode_pieces
from civicledger.llm.quality_classifier import score_quality, train_quality_model
from civicledger.llm.quality_rules import apply_rules
from civicledger.llm.sampling import held_out
from civicledger.llm.sharding import interleave_shards
from civicledger.llm.shingle_join import similar_documents
from civicledger.llm.token_counts import count_tokens
from civicledger.llm.token_store import read_tokens, write_tokens
from civicledger.llm.vector_codes import encode_vectors, learn_codebooks
from civicledger.llm.vector_search import top_k
from civicledger.session import cut_lineage, new_folder, read_table

#: Documents with at least this quality score are kept.
GOOD_FROM = 0.3


def tokenizer_file(name: str) -> str:
    """A public tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def scaled_embeddings(spark: SparkSession, tables_dir: str, unit: int) -> DataFrame:
    """Embeddings with finite components alone, each as a whole number of 1/unit, rounded down."""
    finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))  # null, NaN and infinite are not
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * unit))
    return read_table(spark, tables_dir, "embeddings").where(finite).withColumn("embedding", whole)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten embeddings with the highest inner product for every hundredth one, with components as 1024ths."""
    scaled = scaled_embeddings(spark, tables_dir, 1024).select("vec_id", "embedding")
    return top_k(scaled, scaled.where("vec_id % 100 = 0"), 10)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document's piece ids and of the text decoded from them."""
    docs = read_table(spark, tables_dir, "documents")
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"), carry=["doc_id"], with_ids=False)


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of equal row counts and the same mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return interleave_shards(docs, 24).select(
        "doc_id", "source", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mixture of sources takes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", word_count("text").alias("size"))
    mixed = mix_sources(docs, "size")
    return mixed.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and which go over 512 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    return count_tokens(docs, tokenizer_file("byte_bpe_50k.json"), limit=512, carry=["doc_id"])


def stored_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents as packed blocks, and fingerprint what is read back."""
    path = new_folder(spark, "tokens")
    write_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), 2, path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def quality_model(spark: SparkSession, tables_dir: str) -> bytes:
    """Learned from the labelled documents outside fold 0 of 5."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    return train_quality_model(docs, labels.where(~held_out("doc_id", 5, 0)))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; fold 0 of 5 is held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score_quality(docs, quality_model(spark, tables_dir), carry=["doc_id"])
    return scored.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def language_model(spark: SparkSession, tables_dir: str) -> bytes:
    """Learned from the documents outside fold 2 of 4."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return train_language_model(docs.where(~held_out("doc_id", 4, 2)))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; fold 2 of 4 is held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    found = identify_language(docs, language_model(spark, tables_dir), carry=["doc_id"])
    return found.withColumn("held_out", held_out("doc_id", 4, 2)).select("doc_id", "held_out", "lang_pred", "score", "lang_accepted")


def rule_checked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document, and whether it passes all rules."""
    return apply_rules(read_table(spark, tables_dir, "documents"), carry=["doc_id"])


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents; the smallest id of each is kept."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose shingle sets have a similarity of 0.8 or more."""
    return similar_documents(read_table(spark, tables_dir, "documents"))


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings as hex digits, with the squared error of each vector and of each label."""
    scaled = scaled_embeddings(spark, tables_dir, 4096)
    books = learn_codebooks(scaled, "embedding", "vec_id")
    coded = cut_lineage(encode_vectors(scaled, books, "embedding", ["vec_id", "label"]))
    totals = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digits = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    fingerprint = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(totals, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", digits.alias("code"), "error", "label_error", F.lit(fingerprint).alias("codebooks_sha256")
    )
