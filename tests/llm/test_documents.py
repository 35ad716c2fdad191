"""Operators on documents, against brute force and cases worked by hand."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from conftest import sentence
from pyspark.sql import functions as F

from wayfarer.llm.decontamination import contamination, without_benchmarks
from wayfarer.llm.jaccard_join import near_duplicates, one_of_each
from wayfarer.llm.line_dedup import _line_groups, _pairs_between_groups, without_repeated_lines
from wayfarer.llm.personal_data import pattern_spans, personal_data
from wayfarer.llm.quality import QualityFilter, documents_among
from wayfarer.llm.source_mix import mixed_documents, planned_copies, source_targets
from wayfarer.llm.token_counts import build_automaton, token_counts
from wayfarer.llm.toxicity import toxicity_model, toxicity_scores


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def items(spark, *texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "item_id long, text string")


def test_shared_passages_are_found_to_the_word(spark, make):
    docs = make([sentence(200, 40) + " " + sentence(5, 13) + " " + sentence(300, 40),
                 sentence(200, 40) + " " + sentence(5, 12) + " " + sentence(300, 40), "Only, THESE words! and more", None])
    found = by_id(contamination(docs, items(spark, sentence(0, 60), "only these words", "", None)))
    assert [(found[i].n_words, found[i].n_hit, found[i].item_ids, found[i].contaminated) for i in range(4)] == [
        (93, 13, ["0"], True), (92, 0, [], False), (5, 3, ["1"], True), (0, 0, [], False)]
    left = without_benchmarks(docs, items(spark, sentence(0, 60)))
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {1, 2, 3}


def test_near_duplicates_count_all_links(make):
    base = [f"w{i}" for i in range(200)]
    texts = [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in range(0, 60, 2)]
    docs = make([*texts, texts[0].upper(), sentence(0, 50), "too short", "Too short", "", None])
    shingles = [{tuple(t.lower().split()[i:i + 5]) for i in range(196)} for t in [*texts, texts[0]]]
    links = [sum(len(a & b) >= 0.8 * len(a | b) for b in shingles) - 1 for a in shingles]
    found = by_id(near_duplicates(docs))
    assert [found[i].n_links for i in range(36)] == [*links, 0, 1, 1, 0, 0]
    assert [found[i].class_id for i in range(36)] == [0] * 31 + [31, 32, 32, 34, 35]
    assert {r.doc_id for r in one_of_each(docs).collect()} == {0, 31, 32, 34, 35}


def test_a_group_larger_than_a_block_loses_no_link(make):
    base = [f"w{i}" for i in range(400)]
    docs = make([" ".join(base[:k] + [f"new{k}"] + base[k + 1:]) for k in range(390)])
    found = near_duplicates(docs).collect()
    assert {(r.class_id, r.n_links) for r in found} == {(0, 389)}


def test_repeated_and_similar_lines_go_but_the_first(make):
    line, long = sentence(0, 8), sentence(100, 300)
    docs = make([f"{line}\nNew here.\n{long}", f"Title\n{line.upper()}!\nown words of this one text stay\n", f"{long}s\n\nend", None, ""])
    texts = [r.text for r in without_repeated_lines(docs).orderBy("doc_id").collect()]
    assert texts == [f"{line}\nNew here.\n{long}", "Title\nown words of this one text stay\n", "\nend", None, ""]


def test_lines_with_one_word_changed_are_found_at_any_length(make):
    pairs = [(sentence(i * 28, 28), i * 28) for i in range(30)]
    docs = make([*[line for line, _ in pairs], *[f"{sentence(at, 13)} changed {sentence(at + 14, 14)}" for _, at in pairs]])
    texts = [r.text for r in without_repeated_lines(docs).orderBy("doc_id").collect()]
    assert texts == [*[line for line, _ in pairs], *[""] * 30]


def test_short_and_unspaced_lines_repeat_too(make):
    chinese = "我们今天去公园散步然后回家吃晚饭看电视明天早上还要坐火车到北京参加朋友的婚礼"  # invented sentence
    docs = make([f"All rights reserved.\n\nbuy now buy now buy now\nPart 1\n{chinese}",
                 f"all rights reserved\n\nBuy now, buy now, buy now!\nPart 2\n{chinese[:-1]}书"])
    texts = [r.text for r in without_repeated_lines(docs).orderBy("doc_id").collect()]
    assert texts[1] == "\nPart 2\n"


def test_long_lines_are_judged_as_a_whole(make):
    """Two different lines with a long common beginning both stay; a near copy goes."""
    begun, rest, other = sentence(0, 600), sentence(600, 400), " ".join(f"{w}q" for w in sentence(200, 400).split()[::-1])
    texts = [f"{begun} {rest}", f"{begun} {other}", f"{begun} {rest[:-4]}"]
    assert min(map(len, texts)) > 7000
    got = [r.text for r in without_repeated_lines(make(texts)).orderBy("doc_id").collect()]
    assert got == [texts[0], texts[1], ""]


def test_lines_that_share_a_phrase_all_stay(make):
    random = Random(1)
    words = ["".join(random.choices("abcdefghijklmnop", k=7)) for _ in range(600)]
    lines = [" ".join([*words[i * 12:i * 12 + 6], "as has been said before", *words[i * 12 + 6:i * 12 + 12]]) for i in range(40)]
    got = [r.text for r in without_repeated_lines(make([*lines, lines[7]])).orderBy("doc_id").collect()]
    assert got == [*lines, ""]


def test_gradually_differing_lines_are_one_group(spark):
    # Each text is similar to the next one only; the leader is 1, and 2 leaves with it.
    texts = spark.createDataFrame([(1, "a" * 20), (2, "a" * 16 + "b" * 4), (3, "a" * 12 + "b" * 8)], "line long, signs string")
    groups = _line_groups(texts.select("line", F.lit(7).alias("block")), texts, 0.8)
    assert {r.node: r.group for r in groups.collect()} == {1: 1, 2: 1, 3: 1}


def _changed(signs: str, places: range, by: str) -> str:
    return "".join(by if i in places else sign for i, sign in enumerate(signs))


@pytest.mark.parametrize("pairs", [4, 40])
def test_similar_lines_that_are_unlike_the_first_of_their_block_are_grouped(spark, pairs):
    """Every line is similar to one other line of the block only."""
    random = Random(1)
    lines = ["".join(chr(0x1000 + random.randrange(5000)) for _ in range(20)) for _ in range(pairs)]
    rows = [(0, "\u4000" * 20)] + [(2 * i + 1 + copy, _changed(line, range(3, 15, 3) if copy else range(0), "\u4001"))
                                   for i, line in enumerate(lines) for copy in (0, 1)]
    texts = spark.createDataFrame(rows, "line long, signs string")
    groups = _line_groups(texts.select("line", F.lit(7).alias("block")), texts, 0.8)
    assert {(r.node, r.group) for r in groups.collect()} == {(line, line - (line + 1) % 2) for line, _ in rows[1:]}


def test_every_member_of_a_group_links_its_own_near_copy(spark):
    """Each of 40 lines differs from the first in four words, and its copy in four more."""
    first = "".join(chr(0x1000 + i) for i in range(20))
    rows = [(0, first)]
    for i in range(40):
        near = _changed(first, range(i % 4, 16, 4), chr(0x2000 + i))
        rows += [(i + 1, near), (i + 101, _changed(near, range((i + 1) % 4, 16, 4), chr(0x3000 + i)))]
    texts = spark.createDataFrame(rows, "line long, signs string")
    groups = _line_groups(texts.select("line", F.lit(7).alias("block")), texts, 0.8)
    assert {(r.node, r.group) for r in groups.collect()} == {(line, 0) for line, _ in rows}


def test_lines_that_share_most_words_of_a_passage_are_not_all_paired(spark):
    """Three fifths of each line are the same; only the last line is similar to another one."""
    random = Random(3)
    passage = "".join(chr(0x1000 + i) for i in range(12))
    lines = [passage + "".join(chr(0x2000 + random.randrange(40_000)) for _ in range(8)) for _ in range(200)]
    texts = spark.createDataFrame([*enumerate(lines), (200, _changed(lines[5], range(0, 20, 7), "\u1fff"))], "line long, signs string")
    blocks = texts.select("line", F.explode(F.array(F.lit(7), F.lit(8))).alias("block"))
    pairs = [tuple(r) for r in _pairs_between_groups(blocks, spark.createDataFrame([], "node long, group long"), texts, 0.8).collect()]
    assert (5, 200) in pairs and len(pairs) < 20


def test_targets_are_capped_and_reshared(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 100), (None, 90)], "source string, source_size long")
    got = {r.source: r.target for r in source_targets(sizes).collect()}
    # Weights 1, 2, 3, 1 share 1200 words; b and c stop at 30 and 300, null at 270, and a takes the rest.
    assert got == pytest.approx({"a": 600.0, "b": 30.0, "c": 300.0, None: 270.0})


def test_mix_comes_near_its_targets(make):
    docs = make([sentence(i, 1 + i * 7 % 90) for i in range(600)], ["big"] * 500 + ["small"] * 60 + [None] * 40)
    plan = planned_copies(docs)
    sums = plan.groupBy("source_size", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most"))
    for row in sums.collect():
        assert row.taken == pytest.approx(row.target, rel=0.05) and row.most <= 3
    assert sorted(plan.collect()) == sorted(planned_copies(docs).collect())
    assert mixed_documents(docs).count() == plan.agg(F.sum("copies")).first()[0]


def greedy(pieces, word):
    count = at = 0
    while at < len(word):
        ends = [e for e in range(at + 1, len(word) + 1) if word[at:e] in pieces]
        if not ends:
            return 1
        at, count = max(ends), count + 1
    return count


def test_token_counts_equal_greedy_splitting(make):
    random = np.random.default_rng(3)
    words = ["".join(random.choice(list("abc"), random.integers(1, 12))) for _ in range(300)]
    for size in (1, 4, 12):
        pieces = {w[:random.integers(1, 6)] for w in words[:size]}
        got = by_id(token_counts(make([*words, None, ""]), {p.encode() for p in pieces}))
        assert [got[i].n_tokens for i in range(302)] == [*[greedy(pieces, w) for w in words], 0, 0]


def test_personal_data_patterns():
    text = "a.b@mail.example.com, 10.0.0.256 10.0.0.25 4111 1111 1111 1111; +1 (348) 555-9642."  # invented data
    assert sorted((k, text[a:b]) for k, a, b in pattern_spans(text)) == [
        (0, "a.b@mail.example.com"), (1, "10.0.0.25"), (3, "+1 (348) 555-9642")]


def test_toxicity_is_learned_from_words(spark, make):
    texts = [sentence(i * 3, 20) + (" vileness" if i % 4 == 0 else "") for i in range(240)]  # invented insult
    docs = make([*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(160)], "doc_id long, label int")
    got = by_id(toxicity_scores(docs, toxicity_model(docs, labels)))
    assert all((got[i].score >= 0.7) == (i % 4 == 0) for i in range(160, 240))
    assert got[240].score == got[241].score < 0.7


def test_quality_rejects_text_unlike_the_trusted(make):
    docs = make([*[sentence(i * 2, 60) for i in range(80)], *["$%& ZZ || 99 ##" * 20] * 3, None, ""])
    judged = QualityFilter(docs, docs.where("doc_id < 40"))
    got = by_id(judged.verdicts())
    assert not any(got[i].accepted for i in (80, 81, 82)) and all(got[i].accepted for i in (*range(40), 83, 84))
    kept = judged.accepted(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.accepted}


def test_scrambled_text_is_rejected_in_any_script(make):
    # Made-up sentences; the scrambled ones have the same characters in another order.
    random = Random(2)
    words = {"ru": "погода была холодной и они шли по старым улицам со своими друзьями".split(),
             "zh": "我们 今天 去 公园 散步 然后 回家 吃 晚饭 看 电视 明天 早上 坐火车 到 北京 参加 朋友 婚礼".split()}
    texts = [("" if lang == "zh" else " ").join(random.choices(words[lang], k=80)) for lang in words for _ in range(60)]
    mixed = ["".join(random.sample(text, len(text))) for text in texts[50:60] + texts[110:]]
    docs = make([*texts, *mixed])
    judged = QualityFilter(docs, docs.where("doc_id < 50 or doc_id between 60 and 109"))
    got = by_id(judged.verdicts())
    assert [got[i].accepted for i in range(140)] == [True] * 120 + [False] * 20
    assert sorted(r.doc_id for r in judged.accepted(docs).collect()) == list(range(120))


@pytest.mark.parametrize("far", [10 ** 12, 32_770])
def test_documents_are_picked_by_id(spark, far):
    ids = {0, 1, 7, 8, 32_767, 32_768, 32_769, 65_537, -1, -32_768, -32_769, far}
    near = sorted({i + step for i in ids for step in (-2, -1, 0, 1, 2)})
    documents = spark.createDataFrame([(i, "x") for i in [*near, None, 7]], "doc_id long, text string")
    trusted = spark.createDataFrame([(i,) for i in [*ids, None]], "doc_id long")
    for limit in (1 << 20, 0):  # by bitmap, by join
        assert sorted(r.doc_id for r in documents_among(documents, trusted, limit).collect()) == sorted([*ids, 7])


OPERATORS = {
    "quality": lambda d, b: QualityFilter(d, d).accepted(d),
    "lines": lambda d, b: without_repeated_lines(d),
    "duplicates": lambda d, b: near_duplicates(d),
    "one_of_each": lambda d, b: one_of_each(d),
    "contamination": lambda d, b: contamination(d, b),
    "mix": lambda d, b: planned_copies(d),
    "tokens": lambda d, b: token_counts(d, {b"a"}),
    "personal": lambda d, b: personal_data(d, None),
    "toxicity": lambda d, b: toxicity_scores(d, toxicity_model(d, d.select("doc_id", F.lit(1).alias("label")))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(spark, odd, name):
    got = OPERATORS[name](odd, items(spark, None, "", sentence(0, 20))).collect()
    assert len(got) == 6
    assert OPERATORS[name](odd.limit(0), items(spark)).collect() == []
