"""The topic of every single word, by collapsed Gibbs sampling over partitioned counts.

Posts are packed into blocks of about ``BLOCK_TOKENS`` tokens. In a round, every block samples its words'
topics anew a few times, starting from the counts of all blocks (Newman et al., 2009, "Distributed
algorithms for topic models"); then the counts are added up again. A block receives counts only for
the terms that it holds, so neither the vocabulary nor the corpus has to fit in one place. Terms are
never merged: each has counts of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import tokens
from ledgerflow.session import default_parallelism

BLOCK_TOKENS = 1 << 16
# Blocks that a task samples, unless there are too few to keep all cores busy.
BLOCKS_PER_TASK = 8


@dataclass(frozen=True)
class GibbsSettings:
    """``rounds`` times ``sweeps`` is the number of passes over the words.

    ``post_prior`` and ``term_prior`` are added to a post's and a term's count of each topic. Words are sampled in
    ``turns`` groups, each of which sees the groups before it.
    """

    k: int = 10
    rounds: int = 10
    sweeps: int = 10
    turns: int = 4
    post_prior: float = 0.1
    term_prior: float = 0.01
    seed: int = 42


BLOCKS = "block long, posts array<long>, terms array<string>, post array<int>, term array<int>, topic array<int>"


def pack(k: int, seed: int) -> Callable[[pa.Table], pa.Table]:
    """One row for a block's posts; every word starts with a random topic.

    ``terms`` are the block's distinct terms by their UTF-8 bytes. ``post`` and ``term`` say for each word where its
    post and its term are in ``posts`` and ``terms``.
    """
    def block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("doc_id")
        words = rows["tokens"].combine_chunks()
        found = words.flatten().dictionary_encode()
        texts = found.dictionary.to_pylist()
        order = sorted(range(len(texts)), key=lambda i: texts[i].encode())
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order))
        number = rows["block"][0].as_py()
        topic = np.random.default_rng([seed, number]).integers(0, k, len(found), dtype=np.int32)
        return pa.table({
            "block": pa.array([number], pa.int64()), "posts": pa.array([rows["doc_id"].to_pylist()], pa.list_(pa.int64())),
            "terms": pa.array([[texts[i] for i in order]], pa.list_(pa.string())),
            "post": one_list(np.repeat(np.arange(len(words), dtype=np.int32), words.value_lengths().to_numpy())),
            "term": one_list(place[found.indices.to_numpy()]), "topic": one_list(topic),
        })

    return block


def one_list(values: np.ndarray) -> pa.Array:
    """A column of one row that holds all ``values``."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))


def count_terms(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How often each block uses each of its terms in each topic."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                terms = batch["terms"][i].values
                uses = counts(batch["term"][i].values.to_numpy(), batch["topic"][i].values.to_numpy(), len(terms), k)
                rows = pa.ListArray.from_arrays(pa.array(np.arange(0, uses.size + 1, k), pa.int32()), pa.array(uses.ravel()))
                yield pa.RecordBatch.from_pydict({"block": pa.array([batch["block"][i].as_py()] * len(terms), pa.int64()), "term": terms, "uses": rows})

    return count


def counts(owner: np.ndarray, topic: np.ndarray, n_owners: int, k: int) -> np.ndarray:
    """Words of each owner (a post or a term) in each topic."""
    return np.bincount(owner.astype(np.int64) * k + topic, minlength=n_owners * k).reshape(n_owners, k)


def sample(post: np.ndarray, term: np.ndarray, topic: np.ndarray, term_uses: np.ndarray, topic_uses: np.ndarray, n_terms: int,
           settings: GibbsSettings, random: np.random.Generator) -> np.ndarray:
    """New topics for all words of a block, each drawn given the others' topics.

    Counts have a line per topic, and each turn goes through them topic by topic, which is much faster than word by word.
    """
    k, topic, post, term = settings.k, topic.astype(np.intp), post.astype(np.intp), term.astype(np.intp)
    post_uses = np.ascontiguousarray(counts(post, topic, int(post.max(initial=-1)) + 1, k).T, float)
    term_uses, topic_uses = np.ascontiguousarray(term_uses.T, float), topic_uses.astype(float)
    room = np.empty((k, -(-len(topic) // settings.turns)))
    for _ in range(settings.sweeps):
        for turn in np.array_split(random.permutation(len(topic)), settings.turns):
            p, t, old = post[turn], term[turn], topic[turn]
            in_post, in_term, in_topic = post_uses + settings.post_prior, term_uses + settings.term_prior, topic_uses + n_terms * settings.term_prior
            weight = room[:, :len(turn)]
            for i in range(k):
                np.multiply(in_post[i][p], in_term[i][t], out=weight[i])
                weight[i] /= in_topic[i]
            # A word doesn't count for its own topic.
            at_post, at_term = old * post_uses.shape[1] + p, old * term_uses.shape[1] + t
            own = (post_uses.ravel()[at_post] - 1 + settings.post_prior) * (term_uses.ravel()[at_term] - 1 + settings.term_prior)
            weight[old, np.arange(len(turn))] = own / (topic_uses[old] - 1 + n_terms * settings.term_prior)
            for i in range(1, k):
                weight[i] += weight[i - 1]
            drawn, new = random.random(len(turn)) * weight[-1], np.zeros(len(turn), np.intp)
            for i in range(k - 1):
                new += weight[i] <= drawn
            np.subtract.at(post_uses.ravel(), at_post, 1.0)
            np.add.at(post_uses.ravel(), new * post_uses.shape[1] + p, 1.0)
            np.subtract.at(term_uses.ravel(), at_term, 1.0)
            np.add.at(term_uses.ravel(), new * term_uses.shape[1] + t, 1.0)
            topic_uses += np.bincount(new, minlength=k) - np.bincount(old, minlength=k)
            topic[turn] = new
    return topic.astype(np.int32)


def sampler(settings: GibbsSettings, topic_uses: list[int], n_terms: int, number: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One round over blocks that carry the corpus's counts of their terms in ``uses``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                post, term, topic = (batch[c][i].values.to_numpy() for c in ("post", "term", "topic"))
                uses = batch["uses"][i].values.flatten().to_numpy().reshape(-1, settings.k)
                random = np.random.default_rng([settings.seed, batch["block"][i].as_py(), number])
                found = sample(post, term, topic, uses, np.array(topic_uses), n_terms, settings, random)
                kept = {c: batch[c].slice(i, 1) for c in ("block", "posts", "terms", "post", "term")}
                yield pa.RecordBatch.from_pydict(kept | {"topic": one_list(found)})

    return run


def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per word of each block."""
    for batch in batches:
        for i in range(batch.num_rows):
            post = batch["post"][i].values.to_numpy()
            first = np.flatnonzero(np.diff(post, prepend=-1))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["posts"][i].values.take(pa.array(post)),
                "position": pa.array((np.arange(len(post)) - first[post]).astype(np.int32)),
                "term": batch["terms"][i].values.take(batch["term"][i].values), "topic": batch["topic"][i].values,
            })


def word_topics(posts: DataFrame, folder: str, settings: GibbsSettings = GibbsSettings(), block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``doc_id, position, term, topic`` for every word of ``posts`` (``doc_id``, ``text``).

    Words are separated by white space; positions count from 0. Posts without words give no row. Every round's
    blocks and counts are written under ``folder``, which must not exist. Reruns give the same topics. A post isn't divided.
    """
    spark = posts.sparkSession
    words = posts.select("doc_id", tokens(F.col("text")).alias("tokens")).where(F.size("tokens") > 0)
    n_blocks = (words.agg(F.sum(F.size("tokens"))).first()[0] or 0) // block_tokens + 1
    # Blocks are small but take long to sample, so their size says too little about the tasks they need.
    n_tasks = min(n_blocks, max(4 * default_parallelism(spark), n_blocks // BLOCKS_PER_TASK))
    in_blocks = words.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)))
    packed = in_blocks.groupBy("block").applyInArrow(pack(settings.k, settings.seed), BLOCKS)
    packed.write.parquet(f"{folder}/round-0")
    blocks = spark.read.parquet(f"{folder}/round-0")
    for number in range(1, settings.rounds + 1):
        uses = blocks.mapInArrow(count_terms(settings.k), "block long, term string, uses array<long>")
        sums = [F.sum(F.col("uses")[topic]) for topic in range(settings.k)]
        uses.groupBy("term").agg(F.array(*sums).alias("uses")).write.parquet(f"{folder}/terms-{number}")
        terms = spark.read.parquet(f"{folder}/terms-{number}")
        *topic_uses, n_terms = terms.agg(*sums, F.count("*")).first()
        if not n_terms:
            break
        known = uses.select("block", "term").join(terms, "term").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("term", "uses"))).alias("uses"))
        current = blocks.join(known.select("block", "uses.uses"), "block").repartition(n_tasks, "block")
        current.mapInArrow(sampler(settings, topic_uses, n_terms, number), BLOCKS).write.parquet(f"{folder}/round-{number}")
        blocks = spark.read.parquet(f"{folder}/round-{number}")
    return blocks.mapInArrow(unpack, "doc_id long, position int, term string, topic int")
