"""Topic models over short texts: latent Dirichlet allocation (Blei, Ng and Jordan, 2003).

Texts are tokenised by splitting at runs of whitespace, keeping case and Unicode; texts without
tokens are left out of training. Topics are learned by Gibbs sampling over partitioned counts, and
the model is a table with one row per term. So every term has weights of its own, and neither the
vocabulary nor the corpus has to fit in one place. Per-document topic proportions are arrays of
doubles summing to 1.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.text import split_segments, tokens
from ledgerflow.operators.word_topics import GibbsSettings, word_topics
from ledgerflow.session import run_folder

TOKENS = "tokens"
# Steps in which the proportions of a new text are found; they hardly move after about ten.
INFERENCE_STEPS = 30


@dataclass(frozen=True)
class TopicModel:
    """``terms`` has ``term, weights``: the term's share of each topic, which sum to 1 over all terms.

    ``post_prior`` is added to each topic's words when proportions are found.
    """

    k: int
    post_prior: float
    terms: DataFrame


def tokenized(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``tokens``; keeps only documents with at least one token."""
    return docs.withColumn(TOKENS, tokens(F.col(text_col))).where(F.size(TOKENS) > 0)


def vocabulary_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per distinct token: total occurrences and the number of documents containing it.

    Every token gives a row, and every distinct token of a document one more, so one aggregate that
    combines inside each task gives both numbers.
    """
    held = docs.select(tokens(F.col(text_col)).alias(TOKENS))
    marked = lambda terms, n, d: F.transform(terms, lambda t: F.struct(t.alias("term"), F.lit(n).alias("n"), F.lit(d).alias("d")))
    rows = held.select(F.explode(F.concat(marked(F.col(TOKENS), 1, 0), marked(F.array_distinct(TOKENS), 0, 1))).alias("x"))
    return rows.groupBy("x.term").agg(F.sum("x.n").alias("occurrences"), F.sum("x.d").alias("docs"))


def train(docs: DataFrame, settings: GibbsSettings = GibbsSettings(), folder: str | None = None) -> tuple[TopicModel, DataFrame]:
    """Learns topics from all documents (``doc_id``, ``text``) with at least one token.

    Returns the model and ``doc_id, topic_dist`` for these documents. The sampling rounds are written under
    ``folder``, by default a new one in the session's shared folder. Reruns give the same model.
    """
    words = word_topics(docs, folder or run_folder(docs.sparkSession, "topic_rounds"), settings)
    uses = [F.count_if(F.col("topic") == i).alias(f"uses_{i}") for i in range(settings.k)]

    terms = words.groupBy("term").agg(*uses)
    n_terms, *totals = terms.agg(F.count("*"), *(F.sum(f"uses_{i}") for i in range(settings.k))).first()
    weights = [(F.col(f"uses_{i}") + settings.term_prior) / ((total or 0) + n_terms * settings.term_prior) for i, total in enumerate(totals)]
    model = TopicModel(settings.k, settings.post_prior, terms.select("term", F.array(*weights).alias("weights")))

    all_uses = F.count("*") + settings.k * settings.post_prior
    shares = words.groupBy("doc_id").agg(F.array(*((F.count_if(F.col("topic") == i) + settings.post_prior) / all_uses for i in range(settings.k))).alias("topic_dist"))
    return model, shares


def proportions(weights: np.ndarray, prior: float) -> np.ndarray:
    """Topic proportions of a text whose words have these ``weights``, one line per word and one column per topic."""
    shares = np.full(weights.shape[1], 1 / weights.shape[1])
    for _ in range(INFERENCE_STEPS if len(weights) else 0):
        of_words = weights * shares
        shares = (of_words / of_words.sum(axis=1, keepdims=True)).sum(axis=0) + prior
        shares /= shares.sum()
    return shares


def topic_proportions(model: TopicModel, docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """``*keep, topic_dist``: proportions for every document with at least one token, from a trained model.

    Tokens that the model doesn't know are ignored; a document that has no others gets equal
    proportions.
    """
    k, prior = model.k, model.post_prior

    @F.pandas_udf("array<double>")
    def found(weights: pd.Series) -> pd.Series:
        return pd.Series([proportions(np.asarray(w, dtype=float).reshape(-1, k), prior) for w in weights])

    numbered = tokenized(docs, text_col).select(*keep, TOKENS, F.monotonically_increasing_id().alias("_row"))
    words = numbered.select(*keep, "_row", F.explode(TOKENS).alias("term"))
    known = words.join(model.terms, "term", "left").groupBy("_row", *keep)
    weights = F.flatten(F.array_sort(F.collect_list("weights")))
    return known.agg(weights.alias("weights")).select(*keep, found("weights").alias("topic_dist"))


def top_terms(model: TopicModel, per_topic: int = 10) -> DataFrame:
    """``topic, rank, term, weight``: each topic's highest-weighted terms; equal weights rank by term bytes."""
    each = model.terms.select("term", F.posexplode("weights").alias("topic", "weight"))
    rank = F.row_number().over(Window.partitionBy("topic").orderBy(F.desc("weight"), "term"))
    return each.withColumn("rank", rank).where(F.col("rank") <= per_topic).select("topic", "rank", "term", "weight")


def user_profiles(proportions: DataFrame) -> DataFrame:
    """``user_id, topic_weights, total``: the sum of each topic's proportions over a user's posts.

    ``proportions`` has ``user_id`` and ``topic_dist`` per post. Topics are summed as rows, which
    combine inside each task, so a user with very many posts costs no more than others.
    """
    each = proportions.select("user_id", F.posexplode("topic_dist").alias("topic", "share"))
    sums = each.groupBy("user_id", "topic").agg(F.sum("share").alias("weight"))
    weights = F.transform(F.array_sort(F.collect_list(F.struct("topic", "weight"))), lambda x: x["weight"])
    return sums.groupBy("user_id").agg(weights.alias("topic_weights"), F.sum("weight").alias("total"))


def split_requests(requests: DataFrame, id_col: str = "req_id", payload_col: str = "payload",
                   separator: str = "@#@") -> DataFrame:
    """One row per segment of each payload: ``id, position, text`` (segments kept as they are)."""
    return requests.select(
        id_col, F.posexplode(split_segments(F.col(payload_col), separator)).alias("position", "text")
    ).select(id_col, F.col("position").cast("int").alias("position"), "text")


def save(model: TopicModel, path: str) -> None:
    """Save the model into a new folder ``path``."""
    model.terms.write.parquet(f"{path}/terms")
    spark = model.terms.sparkSession
    spark.createDataFrame([(model.k, model.post_prior)], "k int, post_prior double").coalesce(1).write.parquet(f"{path}/settings")


def load(spark: SparkSession, path: str) -> TopicModel:
    """Load a model saved by :func:`save`."""
    settings = spark.read.parquet(f"{path}/settings").first()
    return TopicModel(settings["k"], settings["post_prior"], spark.read.parquet(f"{path}/terms"))
