"""The topic of every word: planted topics come back, whatever the blocks. All posts are made up."""

import random
from collections import Counter, defaultdict

import pytest

from ledgerflow.operators.word_topics import GibbsSettings, word_topics
from ledgerflow.plans import topics as plans

N_TOPICS = 4


@pytest.fixture(scope="module")
def posts():
    """Each post keeps to one or two of four vocabularies; ``bank`` belongs to two of them."""
    rng = random.Random(8)
    words = {t: [f"t{t}w{i}" for i in range(30)] + ["bank"] * 4 * (t < 2) for t in range(N_TOPICS)}
    rows = []
    for i in range(600):
        subjects = rng.sample(range(N_TOPICS), rng.choice([1, 1, 2]))
        rows.append((i, "  ".join(rng.choice(words[rng.choice(subjects)]) for _ in range(rng.randint(3, 25)))))
    return rows + [(600, None), (601, ""), (602, " \t "), (603, rows[0][1]), (604, "É é é")]


@pytest.mark.parametrize("block_tokens", [1 << 18, 900])
def test_planted_topics_are_found(spark, out, posts, block_tokens):
    df = spark.createDataFrame(posts, "doc_id long, text string").repartition(3)
    rows = word_topics(df, out + "/rounds", GibbsSettings(k=N_TOPICS), block_tokens).collect()
    texts = defaultdict(dict)
    for r in rows:
        texts[r.doc_id][r.position] = r.term
    assert len(rows) == sum(len(t) for t in texts.values())
    assert {i: [t[p] for p in range(len(t))] for i, t in texts.items()} == {i: t.split() for i, t in posts if t and t.split()}
    found = Counter((r.term[1], r.topic) for r in rows if r.term[0] == "t")
    main = {t: max(range(N_TOPICS), key=lambda z: found[str(t), z]) for t in range(N_TOPICS)}
    assert sorted(main.values()) == list(range(N_TOPICS))
    assert sum(found[str(t), main[t]] for t in main) > 0.95 * sum(found.values())
    bank = Counter(r.topic for r in rows if r.term == "bank")
    assert min(bank[main[0]], bank[main[1]]) > 0.3 * bank.total() and bank[main[2]] + bank[main[3]] < 0.05 * bank.total()


def test_reruns_agree_and_no_posts(spark, out, posts):
    settings = GibbsSettings(k=2, rounds=2, sweeps=2)
    df = spark.createDataFrame(posts[:50], "doc_id long, text string")
    first, second = (sorted(word_topics(df, f"{out}/{run}", settings, 100).collect()) for run in "ab")
    assert first == second
    assert word_topics(df.limit(0), f"{out}/none", settings).collect() == []


def test_sampling_is_spread_over_tasks(spark, out, posts):
    df = spark.createDataFrame(posts, "doc_id long, text string")
    word_topics(df, f"{out}/rounds", GibbsSettings(k=2, rounds=1, sweeps=1), 900)
    assert len(spark.read.parquet(f"{out}/rounds/round-1").inputFiles()) > 2


def test_profiles_read_the_saved_proportions(spark, out, posts):
    spark.createDataFrame([(i, i % 7, t) for i, t in posts], "doc_id long, user_id long, text string").write.parquet(f"{out}/posts.parquet")
    settings = GibbsSettings(k=2, rounds=2)
    shares = {r.doc_id: r.topic_dist for r in plans.topic_train_job(spark, out, settings).collect()}
    found = plans.user_topic_profile_job(spark, out, settings=settings).collect()
    for r in found:
        own = [v for i, v in shares.items() if i % 7 == r.user_id]
        assert r.topic_weights == pytest.approx([sum(v[t] for v in own) for t in range(2)]) and r.total == pytest.approx(len(own))
    assert len(found) == 7
