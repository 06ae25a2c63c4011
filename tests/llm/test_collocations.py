"""Phrase mining against a plain count of every phrase, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from ledgerflow.llm import collocations
from ledgerflow.llm.words import text_bytes


def mined_by_hand(rows, top, least):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    found = set()
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        around = Counter()
        for p, a in phrases.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    around[p[i : i + n]] = max(around[p[i : i + n]], a)
        ranked = []
        for p, a in phrases.items():
            if around[p] * 100 < 80 * a:
                score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return found


@pytest.fixture(scope="module")
def texts():
    """Few words, so that phrases repeat and overlap; languages share words, and a language's name is a word."""
    rng = random.Random(5)
    words = ["en", "de", "a", "b", "c", "É", "New", "york", "x y", "z" * 30] + [f"w{i}" for i in range(40)]
    rows = [(None, None), ("en", ""), ("en", " \t "), ("de", "..,,"), ("und", "a b"), ("en", "a a a a a a a a")]
    for i in range(400):
        drawn = rng.choices(words, [30, 20, 9, 9, 9, 9, 5, 5, 3, 3] + [1] * 40, k=rng.randint(1, 40))
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ",", "\r\n"]) for w in drawn)
        rows.append((rng.choice(["en", "en", "de", None, "und"]), text))
    return rows + rows[10:200]


@pytest.mark.parametrize("sample, top", [(0.05, 7), (0.0, 2000), (1.0, 2000)])
def test_phrases_and_scores(spark, texts, sample, top):
    docs = spark.createDataFrame(texts, "lang string, text string")
    found = [tuple(r) for r in collocations.collocations(docs, top, 6, sample).collect()]
    assert len(found) == len(set(found)) > 10
    assert set(found) == mined_by_hand(texts, top, 6)


@pytest.mark.parametrize("size", [7, 60, 1 << 20])
def test_chunks_start_every_phrase_once(texts, size):
    """However the bytes are cut, all phrases are counted as often."""
    table = pa.table({"lang": [lang or "und" for lang, _ in texts], "text": [text for _, text in texts]})
    data, offsets = text_bytes(table["text"])
    langs = table["lang"].combine_chunks()
    found = Counter()
    for chunk in collocations.chunks(data, offsets, size):
        for n_words, _, where, counts, _ in collocations.count_chunk(chunk, collocations.lang_hashes(langs), collocations.EVERYTHING):
            for lang, phrase, n in zip(chunk.lang[where], chunk.texts(where, n_words).to_pylist(), counts):
                found[langs[lang].as_py(), phrase] += n
    expected = Counter()
    for lang, text in texts:
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            expected.update((lang or "und", " ".join(words[i : i + n])) for n in range(1, 5) for i in range(len(words) - n + 1))
    assert found == expected


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
