"""From raw documents to the encoded training mixture, in five stages.

Each stage takes the documents that the one before it kept and returns them as
a table of documents again; the last returns their token ids. `run` stores the
result of each stage, so that a stage is computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicledger.llm.language_id import identify_language
from civicledger.llm.mixing import mix_sources, word_count
from civicledger.llm.near_duplicates import near_duplicates
from civicledger.llm.piece_codec import encode_pieces
from civicledger.llm.quality_classifier import score_quality
from civicledger.llm.queries import GOOD_FROM, language_model, quality_model, tokenizer_file
from civicledger.session import cut_lineage, read_table


def _numbered(docs: DataFrame, *columns: str) -> tuple[DataFrame, DataFrame]:
    """The documents with a number for each row, and the columns that a stage works with beside that number.

    The rows are stored, so that each keeps its number. Ids may be null or
    repeated, and documents may have any further columns, for operators see neither."""
    rows = cut_lineage(docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), F.monotonically_increasing_id().alias("row")))
    return rows, rows.select("row", *(F.col(f"doc.`{c}`").alias(c) for c in columns))


def _chosen(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents of the rows numbered in `kept`, as often as these come."""
    return rows.join(kept.select("row"), "row").select("doc.*")


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the learned languages; texts without a letter and doubtful ones go."""
    named = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), "text")
    return identify_language(named, language_model(spark, tables_dir), carry=["doc"]).where("lang_accepted").select("doc.*")


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model doesn't take for poor ones."""
    named = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), "text")
    return score_quality(named, quality_model(spark, tables_dir), carry=["doc"]).where(F.col("score") >= GOOD_FROM).select("doc.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one of smallest id. Repeated rows and rows without an id count too."""
    rows, docs = _numbered(docs, "doc_id", "text")
    groups = near_duplicates(docs, "row").select(F.col("doc_id").alias("row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    return _chosen(rows, docs.select("row", "doc_id").join(groups, "row").groupBy("component_id").agg(first.alias("first")).select("first.row"))


def mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mixture of sources takes them: never, once or twice. Every row counts on its own."""
    rows, docs = _numbered(docs, "source", "text")
    mixed = mix_sources(docs.select("row", "source", word_count("text").alias("size")), "size").where("times > 0")
    return _chosen(rows, mixed.select("row", F.explode(F.sequence(F.lit(1), "times"))))


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of every document in the mixture."""
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"), carry=["doc_id", "lang", "source"])


STAGES = [
    ("language identification", known_language),
    ("quality classifier", good_quality),
    ("near-duplicates", one_of_each_group),
    ("source mixture", mixture),
    ("piece encoding", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
