"""From raw documents to token ids for training, in five stages.

Every stage is a function of (session, documents, tables folder). ``run`` applies them in order and
writes each result as Parquet, so a later stage never repeats an earlier one. All stages but the
last return the columns of ``documents``; further columns pass through unchanged, whatever their names.
Equal rows are copies of each other. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import mixing, near_copies, pieces, quality, repeats
from ledgerflow.llm.columns import put_back, set_aside
from ledgerflow.session import run_folder


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the text's length brought up to date."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, null and empty texts among them."""
    trees = quality.fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    judged = quality.judge_quality(set_aside(docs, "doc_id", "text"), trees)
    return put_back(judged.where("kept"), docs.columns, "doc_id", "text")


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; texts without words stay."""
    return near_copies.drop_near_copies(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that also occur elsewhere; documents of which nothing is left go, and so do those without words."""
    cut = repeats.remove_repeats(set_aside(docs, "doc_id", "text"))
    return _measured(put_back(cut.where("n_removed < n_words"), docs.columns, "doc_id", "text"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin out documents until the sources have their target weights; null is a source, too."""
    return _measured(mixing.mix_documents(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace each text by its token ids."""
    return pieces.encode(docs, pieces.load_vocabulary()).select("doc_id", "source", "lang", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_good),
    ("near copies", keep_one_copy),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents in ``tables_dir``; results go to the session's shared folder."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        written = f"{folder}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
