"""Topic model jobs and queries over the post corpus."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import topics as ops
from ledgerflow.operators.word_topics import GibbsSettings, word_topics
from ledgerflow.session import run_folder, shared_root
from ledgerflow.sinks.versioned import Published
from ledgerflow.plans.tables import read_table

SETTINGS = GibbsSettings()
PROPORTIONS = "proportions"


def model_home(spark: SparkSession, tables_dir: str, settings: GibbsSettings = SETTINGS) -> str:
    """Where the training job publishes the models of these posts with these settings.

    The folder's name comes from the settings and from a fingerprint of all posts, so a model is
    found again only while both are the same.
    """
    seen = posts(spark, tables_dir).agg(
        F.count("*"), *(F.bit_xor(F.xxhash64("doc_id", "text", F.lit(i))) for i in (1, 2))).first()
    key = hashlib.sha1(repr((settings, tuple(seen))).encode("utf-8")).hexdigest()[:16]
    return f"{shared_root(spark)}/ledgerflow/topic_models/{key}"


def latest_model_path(spark: SparkSession, home: str) -> str | None:
    """Folder of the latest model published under ``home``, or None."""
    return Published(spark, home).folder()


def saved_model(spark: SparkSession, tables_dir: str, settings: GibbsSettings = SETTINGS):
    """The saved model of ``tables_dir``'s posts; runs the training job first if there is none."""
    return ops.load(spark, saved_model_path(spark, tables_dir, settings))


def saved_model_path(spark: SparkSession, tables_dir: str, settings: GibbsSettings = SETTINGS) -> str:
    """Folder of :func:`saved_model`."""
    home = model_home(spark, tables_dir, settings)
    if latest_model_path(spark, home) is None:
        topic_train_job(spark, tables_dir, settings=settings)
    return latest_model_path(spark, home)


def posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The post corpus: ``doc_id, text``."""
    return read_table(spark, tables_dir, "posts").select("doc_id", "text")


def corpus_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct token: total occurrences and number of posts containing it."""
    return ops.vocabulary_counts(posts(spark, tables_dir))


def infer_text_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each inference request split into its texts at ``@#@``."""
    return ops.split_requests(read_table(spark, tables_dir, "infer_requests"))


def run_topic_train(spark: SparkSession, docs: DataFrame, model_home_dir: str, settings: GibbsSettings = SETTINGS) -> str:
    """Train on ``docs`` and publish the model as the new latest under ``model_home_dir``, together
    with the proportions of every post. Returns the model folder."""
    model, shares = ops.train(docs, settings)

    def write(folder: str) -> None:
        ops.save(model, folder)
        shares.write.parquet(f"{folder}/{PROPORTIONS}")

    published = Published(spark, model_home_dir)
    published.publish(write)
    return published.folder()


def saved_proportions(spark: SparkSession, model_path: str) -> DataFrame:
    """``doc_id, topic_dist`` of every post that the model was trained on, as saved beside it."""
    return spark.read.parquet(f"{model_path}/{PROPORTIONS}").select("doc_id", "topic_dist")


def topic_train_job(spark: SparkSession, tables_dir: str, settings: GibbsSettings = SETTINGS) -> DataFrame:
    """Trains the 10-topic model, saves it in the corpus's model folder, and returns each
    training post's proportions as written."""
    return saved_proportions(spark, run_topic_train(spark, posts(spark, tables_dir), model_home(spark, tables_dir, settings), settings))


def topic_top_terms(spark: SparkSession, tables_dir: str, settings: GibbsSettings = SETTINGS) -> DataFrame:
    """Describes every topic of the saved model by its ten highest-weighted terms."""
    return ops.top_terms(saved_model(spark, tables_dir, settings))


def run_topic_infer(spark: SparkSession, requests: DataFrame, model_path: str, out: str) -> None:
    """Topic proportions for every text of every request, from a saved model (never retrained)."""
    model = ops.load(spark, model_path)
    segments = ops.split_requests(requests)
    theta = ops.topic_proportions(model, segments, ["req_id", "position"])
    theta.withColumnRenamed("topic_dist", "theta").write.mode("errorifexists").parquet(out)


def topic_infer_job(spark: SparkSession, tables_dir: str, output: str | None = None,
                    settings: GibbsSettings = SETTINGS) -> DataFrame:
    """Theta for the requests from the model the training job saved (trained first if absent)."""
    output = output or run_folder(spark, "topic_infer_job")
    model_path = saved_model_path(spark, tables_dir, settings)
    run_topic_infer(spark, read_table(spark, tables_dir, "infer_requests"), model_path, f"{output}/theta")
    return spark.read.parquet(f"{output}/theta").select("req_id", "position", "theta")


def user_topic_profile_job(spark: SparkSession, tables_dir: str, output: str | None = None,
                           settings: GibbsSettings = SETTINGS) -> DataFrame:
    """One record per user: the topic proportions of the user's posts, summed, and their total."""
    output = output or run_folder(spark, "user_topic_profile_job")
    shares = saved_proportions(spark, saved_model_path(spark, tables_dir, settings))
    shares = shares.join(read_table(spark, tables_dir, "posts").select("doc_id", "user_id"), "doc_id")
    ops.user_profiles(shares).write.mode("errorifexists").parquet(f"{output}/profiles")
    return spark.read.parquet(f"{output}/profiles")


def word_topic_job(spark: SparkSession, tables_dir: str, output: str | None = None, settings: GibbsSettings = GibbsSettings()) -> DataFrame:
    """Learns topics from all posts and writes the topic in which each word of each post is used."""
    output = output or run_folder(spark, "word_topic_job")
    word_topics(posts(spark, tables_dir), f"{output}/rounds", settings).write.mode("errorifexists").parquet(f"{output}/words")
    return spark.read.parquet(f"{output}/words")
