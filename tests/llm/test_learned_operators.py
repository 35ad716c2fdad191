"""Target resampling, language identification and hard negatives, each compared
with a plain version."""

from __future__ import annotations

import hashlib
import math
import re
import zlib

import numpy as np
import pytest

from wayfarer.llm.crc import length_constants, span_registers
from wayfarer.llm.hard_negatives import hard_negatives, spanning_tree
from wayfarer.llm.importance import BUCKETS, importance_ranks, resampled
from wayfarer.llm.language import context_trees, text_languages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_crc_of_spans_of_any_length():
    random = np.random.default_rng(3)
    data = random.integers(0, 256, 60_000).astype(np.uint8)
    lengths = np.array([1, 2, 63, 64, 65, 127, 128, 129, 1000, 20_001, 5, 8191])
    starts = random.integers(0, 30_000, len(lengths))
    got = span_registers(data, starts, starts + lengths) ^ length_constants(lengths)
    assert got.tolist() == [zlib.crc32(data[a:a + n].tobytes()) for a, n in zip(starts, lengths)]
    assert len(span_registers(data, starts[:0], starts[:0])) == 0


def plain_ranks(documents, target, percent, min_words, longest):
    def features(text):
        lowered = "".join(c.lower() if c < "\x80" else c for c in text or "")
        words = WORD.findall(lowered)
        runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % BUCKETS for r in runs]

    def counts(texts):
        return np.bincount([b for t in texts for b in features(t)[1]], minlength=BUCKETS)
    s, t = counts([d for _, d in documents]), counts(target)
    gains = [math.floor(1000 * math.log((b + 1) * (s.sum() + BUCKETS) / ((a + 1) * (t.sum() + BUCKETS))))
             for a, b in zip(s.tolist(), t.tolist())]
    out = []
    for doc_id, text in documents:
        n_words, found = features(text)
        weight = sum(gains[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        out.append([doc_id, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None])
    able = sorted((r for r in out if r[1] >= min_words), key=lambda r: (-r[4], r[0]))
    for i, row in enumerate(able[:percent * len(able) // 100]):
        row[5] = i + 1
    return sorted(map(tuple, out))


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_plain_version(spark, longest):
    random = np.random.default_rng(4)
    words = ["Haus", "the", "Ärger", "ÉTÉ", "x" * 300, "数据", "42", "a b", "İzmir"] + [f"w{i}" for i in range(60)]
    texts = [" ,;-\n"[random.integers(5)].join(random.choice(words, random.integers(1, 60))) for _ in range(300)]
    rows = list(enumerate([None, "", "  ..", *texts, texts[0], texts[0], "y" * 100_000]))
    target = ["w1 w2 w3 w4 haus", "w1 w1 W2", None]
    got = importance_ranks(spark.createDataFrame(rows, "doc_id long, text string"),
                           spark.createDataFrame([(t,) for t in target], "text string"), 30, 20, longest)
    assert sorted(map(tuple, got.collect())) == plain_ranks(rows, target, 30, 20, longest)


def test_resampling_of_odd_tables(spark, odd, make):
    ranks = importance_ranks(odd, odd.select("text"), percent=100)
    assert ranks.count() == odd.count() and sorted(r.rank for r in ranks.where("rank is not null").collect()) == [1, 2, 3]
    empty = make([])
    assert importance_ranks(empty, empty).collect() == [] and importance_ranks(odd, empty).count() == 6
    assert resampled(odd, odd, percent=100).columns == odd.columns


def test_languages_of_unseen_texts(spark):
    # Made-up sentences from small vocabularies.
    vocabulary = {
        "en": "the weather was cold and they walked through old streets with their friends".split(),
        "de": "das wetter war kalt und sie gingen durch alte straßen mit ihren freunden".split(),
        "ru": "погода была холодной и они шли по старым улицам со своими друзьями".split()}
    random = np.random.default_rng(6)
    texts = [(lang, " ".join(random.choice(words, 12))) for lang, words in vocabulary.items() for _ in range(40)]
    rows = [(i, text, lang if i % 4 else None) for i, (lang, text) in enumerate(texts)]
    odd = [(900, None, "en"), (901, "", "en"), (902, "12 34, 5!", "de"), (None, "the old streets", None), (903, "ж" * 3_000_000, None)]
    documents = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in text_languages(documents, context_trees(documents)).collect()}
    assert all(got[i].lang_pred == lang for i, (lang, _) in enumerate(texts))
    assert all(0 < got[i].score <= 1 for i in range(len(texts)))
    assert [got[i].lang_pred for i in (900, 901, 902, None, 903)] == ["und", "und", "und", "en", "ru"] and got[900].score == 0
    assert {r.lang_pred for r in text_languages(documents, context_trees(documents.limit(0))).collect()} == {"und"}


def test_code_lengths_are_exact(spark):
    """Code lengths are those of a plain coder that follows the same contexts."""
    text = "abracadabra abra"
    documents = spark.createDataFrame([(1, text, "x")], "doc_id long, text string, lang string")
    trees = context_trees(documents)
    padded = b"    " + text.encode()
    seen: dict[bytes, dict[int, int]] = {}
    for i in range(4, len(padded)):
        for order in range(5):
            follow = seen.setdefault(padded[i - order:i], {})
            follow[padded[i]] = follow.get(padded[i], 0) + 1

    def bits(context: bytes, byte: int) -> float:
        follow = seen.get(context)
        if follow:
            room = sum(follow.values()) + len(follow)
            if byte in follow:
                return math.log2(room / follow[byte])
            escape = math.log2(room / len(follow))
        else:
            escape = 0.0
        return escape + (bits(context[1:], byte) if context else 8.0)
    asked = b"abra cad braxabr"
    preceded = b"    " + asked
    want = sum(bits(preceded[i - 4:i], preceded[i]) for i in range(4, len(preceded)))
    got = trees.code_lengths(np.frombuffer(asked, np.uint8), np.array([0, 0, len(asked)]))
    assert got.shape == (1, 2) and got[0, 0] == 0 and math.isclose(got[0, 1], want, rel_tol=1e-6)


def plain_negatives(rows, every, positives, k):
    found = []
    scored = {i: (label, np.floor(256 * np.array(v, float))) for i, v, label in rows}
    for a in (i for i in scored if i % every == 0):
        label, vector = scored[a]
        ranked = sorted((-int(v @ vector), i, other == label) for i, (other, v) in scored.items() if i != a)
        for minus, p, _ in [r for r in ranked if r[2]][:positives]:
            fit = [(n, -s) for s, n, same in ranked if not same and -30 * minus <= -100 * s <= -90 * minus][:k]
            found += [(a, p, rank + 1, n, -minus, s) for rank, (n, s) in enumerate(fit)]
    return sorted(found)


@pytest.mark.parametrize("spread", [0.0, 0.4, 3.0])
def test_hard_negatives_equal_brute_force(spark, spread):
    random = np.random.default_rng(7)
    centres = random.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + spread * random.normal(size=8)).astype(np.float32).tolist(), int(i % 6 + (i % 5 == 0)) % 6)
            for i in range(800)]
    odd = [(801, None, 1), (None, rows[0][1], 1), (900, rows[0][1], None), (1000, [None] * 8, 1), (1100, [float("nan")] * 8, 2),
           (1200, [1.0], 3), (1300, [float("inf")] * 8, 2), rows[7]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    got = hard_negatives(table, every=20)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, 20, 5, 10)


def test_hard_negatives_of_few_rows(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert hard_negatives(spark.createDataFrame([], schema)).collect() == []
    assert hard_negatives(spark.createDataFrame([(0, [1.0], 1), (1, [0.5], 2)], schema)).collect() == []


def test_spanning_tree_is_shortest():
    points = np.array([[0.0], [10.0], [1.0], [12.0], [3.0]])
    order, parent, edge = spanning_tree(points)
    assert order[0] == 0 and sorted(order) == list(range(5)) and edge.sum() == 12
    assert all(list(order).index(parent[i]) < list(order).index(i) for i in order[1:])
