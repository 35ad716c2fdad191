"""Remove lines that repeat, exactly or nearly, across all documents.

Lines compare in a normal form: lower case, with only letters and digits kept
as words. Lines with the same words are exact repeats, however short. Lines
without any, such as blank ones, always stay.

For near repeats, the pairs of neighbouring words of every longer line are hashed,
and the ten least hashes kept in order. Lines that agree on three in a row share a block.
Lines that share a block are compared by their edit distance in words, as a share of
the longer line's words; similar ones form groups, of which the first line stays.

A block shared by very many lines is worked off in turns. In each, all its lines
are compared with one of them, and those that are not similar go on to the next
turn, where a further MinHash value splits the block. So a group of thousands of
near copies costs thousands of comparisons, not millions, and lines that merely
share a phrase soon part.

What the turns leave out follows, as far as it can join two groups. Lines that went on are
compared with the members of the group they left, the outermost first, unless they are too far
from its leader. Then they are compared with each other, in large blocks those that share one of
their rarest words, as similar lines always do. So all similar lines of a block end in one group.
"""

from __future__ import annotations

from functools import reduce
from math import log2
from random import Random

from pyspark.sql import Column, DataFrame, functions as F

from wayfarer.llm.storage import connected_groups, stored

#: A line with its line break.
LINE = r"[^\n]+\n?|\n"
#: Words that are compared at a time. Of longer lines, the parts at the same
#: places are compared, whose distances add up to at least that of the lines.
PART = 4_000
#: Words become characters from this one on, so many different ones. All are valid.
FIRST_SIGN, SIGNS = 0x1000, 50_000
#: How many members of a group are compared first with lines near its leader.
OUTER = 16
#: In blocks of more lines, only those are compared that share one of their rarest words.
SMALL_BLOCK = 32
#: Lines that share several of these words are paired once, if at most so many others stand between.
EARLIER = 16
#: Lines of fewer words only count as repeats if they are equal: numbered headings differ little.
MIN_WORDS = 5
#: Scripts that put no spaces between words. Every two characters in a row count as a word there.
#: Thai and Lao, Burmese, Khmer, Japanese kana and Chinese characters, as ranges, which are faster than script names.
UNSPACED = (r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3041-\u3096\u30A1-\u30FA\u30FC-\u30FF"
            r"\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}")
SPACED = rf"[\p{{L}}\p{{N}}&&[^{UNSPACED}]]"
#: How many least hashes a line keeps, and how many in a row make a block.
LEAST, ROW = 10, 3
#: Keeps a limit that is a whole number from being rounded down to the one below.
ROUNDING = 1e-9


def lines_of(text: Column) -> Column:
    """The text cut into lines, which together are the text again."""
    return F.regexp_extract_all(text, F.lit(LINE), F.lit(0))


def line_words(line: Column) -> Column:
    """The words by which lines are found to be equal or alike, as an array: runs of
    letters and digits in lower case."""
    lower = F.lower(line)
    mixed = rf"(?=([{UNSPACED}]{{1,2}}|(?<!{SPACED}){SPACED}+))"
    return F.when(F.octet_length(line) == F.length(line), F.array_remove(F.split(lower, "[^a-z0-9]+"), "")).when(
        line.rlike(f"[{UNSPACED}]"), F.regexp_extract_all(lower, F.lit(mixed), F.lit(1))).otherwise(
        F.array_remove(F.split(lower, r"[^\p{L}\p{N}]+"), ""))


def word_signs(words: Column) -> Column:
    """A text with one character for every word, so that an edit distance counts words.
    Two different words have the same sign with a chance of one in ``SIGNS``."""
    codes = F.transform(words, lambda word: F.hex(F.pmod(F.xxhash64(word), F.lit(SIGNS)) + FIRST_SIGN))
    return F.decode(F.unhex(F.array_join(codes, "")), "UTF-16BE")


def _pairs(words: Column) -> Column:
    """Hashes of every two neighbouring words."""
    count = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, count), F.slice(words, 2, count),
                      lambda a, b: F.xxhash64(a, b).bitwiseAND(F.lit(0x7FFFFFFF)))


def _least(pairs: Column, order: int) -> Column:
    """The MinHash value of hashed pairs: the least after an odd factor, another one
    for each ``order``, has put them into a new order."""
    factor = Random(order).getrandbits(32) | 1
    return F.array_min(F.transform(pairs, lambda pair: (pair * F.lit(factor)).bitwiseAND(F.lit(0xFFFFFFFF))))


def _distance(limit: str) -> Column:
    """How many words have to be put in, taken out or replaced to turn the line signs into
    other; -1 if more than ``limit``."""
    part, other = (f"substr({text}, place * {PART} + 1, {PART})" for text in ("signs", "other"))
    # A distance costs less the lower its limit, and most pairs differ in a few words only.
    return F.expr(f"""case when greatest(length(signs), length(other)) <= {PART} then
            coalesce(nullif(levenshtein(signs, other, cast({limit} div 4 as int)), -1), levenshtein(signs, other, {limit}))
        else aggregate(sequence(0, cast(greatest(length(signs), length(other)) div {PART} as int)), 0, (total, place) -> case
            when total < 0 or levenshtein({part}, {other}, {limit} - total) < 0 then -1
            else total + levenshtein({part}, {other}, {limit} - total) end) end""")


def _allowed(similarity: float) -> Column:
    """The greatest distance of similar lines."""
    return F.floor((1 - similarity) * F.greatest(F.length("signs"), F.length("other")) + ROUNDING).cast("int")


def _near_leaders(compared: DataFrame, groups: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Lines that are not similar to a leader, but may be to lines of its group: rows
    (line, leader, signs, away), where away is the distance of line and leader."""
    others = texts.select(F.col("line").alias("leader"), F.col("signs").alias("other"))
    led = compared.where("distance > 0").select("leader").distinct()
    apart = _in_other_groups(compared.where("distance < 0").select("line", "leader").distinct().join(led, "leader"), groups)
    # If a line is similar to both, the distance of line and leader is at most the sum of the two
    # distances, and no text is shorter than similarity times one that it is similar to.
    reach = F.floor((1 - similarity) / similarity * (F.length("signs") + F.length("other")) + ROUNDING).cast("int")
    return stored(apart.join(texts, "line").join(others, "leader").withColumn("reach", reach).select(
        "line", "leader", "signs", _distance("reach").alias("away")).where("away >= 0"), "near_lines")


def _in_other_groups(near: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows whose line is not in the group of the leader."""
    return near.join(groups.select(F.col("node").alias("leader"), F.col("group").alias("led")), "leader").join(
        groups.withColumnRenamed("node", "line"), "line", "left").where(F.coalesce("group", "line") != F.col("led")).drop("group", "led")


def _left_links(near: DataFrame, members: DataFrame, groups: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Edges that join two groups, between lines near a leader and ``members``, the
    lines similar to it, which the turns never compare."""
    others = texts.select(F.col("line").alias("member"), F.col("signs").alias("other"))
    pairs = _in_other_groups(near, groups).join(members.withColumnRenamed("line", "member"), "leader").join(
        others, "member").withColumn("allowed", _allowed(similarity))
    return pairs.where("away - distance <= allowed").where(_distance("allowed") >= 0).select(
        F.col("line").alias("a"), F.col("member").alias("b"))


def _rarest_words(texts: DataFrame, similarity: float) -> Column:
    """The rarest words of a line, rarest first, so many that two similar lines have one in
    common: no more of a line's words can be missing in a similar one than edits are allowed."""
    codes = F.array_distinct(F.transform(F.split("signs", ""), F.ascii))
    rarity = bytearray(SIGNS)
    for at, count in texts.select(F.explode(codes).alias("code")).groupBy(F.col("code") % SIGNS).count().collect():
        rarity[at] = min(255, int(6 * log2(count + 1)))
    ordered = F.array_sort(F.transform(codes, lambda code: F.struct(
        F.substring(F.lit(bytes(rarity)), code % SIGNS + 1, F.lit(1)).alias("rarity"), code.alias("code"))))
    return F.slice(ordered, F.lit(1), F.floor((1 - similarity) * F.length("signs") + ROUNDING).cast("int") + 1)["code"]


def _pairs_between_groups(blocks: DataFrame, groups: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs (line, member) of lines that share one of these blocks and are in different
    groups: all that are similar, and few others. Some come more than once."""
    lines = blocks.join(groups.withColumnRenamed("node", "line"), "line", "left").withColumn("group", F.coalesce("group", "line"))
    # One of two lines from different groups is outside the block's largest group, whose lines needn't be paired.
    mixed = lines.groupBy("block", "group").agg(F.count("*").alias("n")).groupBy("block").agg(
        F.sum("n").alias("n"), F.count("*").alias("groups"), F.max(F.struct("n", "group")).alias("main")).where(
        "groups > 1").select("block", "n", F.col("main.group").alias("main"))
    open_lines = lines.join(mixed, "block")
    # A line has few blocks. With those before each, two lines that share several are paired in the first only.
    open_lines = stored(open_lines.groupBy("line", "group").agg(F.sort_array(F.collect_set(F.struct("block", "n", "main"))).alias("all")).select(
        "line", "group", "all", F.posexplode("all").alias("at", "in")).select(
        "line", "group", "in.*", F.slice("all.block", F.lit(1), F.col("at")).alias("blocks")), "mixed_blocks")
    large = F.col("n") > SMALL_BLOCK
    crowd = stored(texts.join(open_lines.where(large).select("line").distinct(), "line", "left_semi"), "crowd")
    words = crowd.select("line", _rarest_words(crowd, similarity).alias("words")).select(
        "line", "words", F.posexplode("words").alias("at", "word")).select(
        "line", "word", F.slice("words", F.greatest(F.col("at") - EARLIER + 1, F.lit(1)), F.least("at", F.lit(EARLIER))).alias("words"))
    keyed = open_lines.where(~large).withColumns({"key": F.col("block"), "words": F.array().cast("array<int>")}).unionByName(
        open_lines.where(large).join(words, "line").withColumn("key", F.xxhash64("block", "word")).drop("word"))
    keyed = stored(keyed.join(texts.select("line", F.length("signs").alias("length")), "line").select(
        "key", "line", "group", "main", "length", "blocks", "words"), "keyed_lines")
    one, other = keyed.where("group != main").alias("one"), keyed.alias("other")
    longer = F.greatest("one.length", "other.length")
    return one.join(other, (F.col("one.key") == F.col("other.key")) & (
        (F.col("other.group") == F.col("one.main")) | (F.col("one.group") < F.col("other.group"))) & (
        longer - F.least("one.length", "other.length") <= (1 - similarity) * longer + ROUNDING) & ~F.arrays_overlap(
        "one.blocks", "other.blocks") & ~F.arrays_overlap("one.words", "other.words")).select(
        F.least("one.line", "other.line").alias("line"), F.greatest("one.line", "other.line").alias("member"))


def _links_between_groups(blocks: DataFrame, groups: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Edges between all similar lines that share one of these blocks and are in different groups."""
    pairs = _pairs_between_groups(blocks, groups, texts, similarity).distinct()
    others = texts.select(F.col("line").alias("member"), F.col("signs").alias("other"))
    return pairs.join(texts, "line").join(others, "member").withColumn("allowed", _allowed(similarity)).where(
        _distance("allowed") >= 0).select(F.col("line").alias("a"), F.col("member").alias("b"))


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups after these links have joined some of them."""
    links = stored(links, "group_links")
    if links.isEmpty():
        return groups
    return connected_groups(groups.select(F.col("node").alias("a"), F.col("group").alias("b")).unionByName(links), "line_groups")


def _line_groups(blocks: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Connected groups of similar lines that share a block: rows (node, group).
    ``blocks`` has the columns line and block, ``texts`` line and signs."""
    others = texts.select(F.col("line").alias("leader"), F.col("signs").alias("other"))
    open_lines, turns = blocks, []
    while True:
        leaders = open_lines.groupBy("block").agg(F.min("line").alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n")
        turn = stored(open_lines.join(leaders, "block").where("line != leader"), "line_turn")
        if turns and turn.isEmpty():
            break
        # Lines often share several blocks with a leader, but are compared with it once.
        value = _least(_pairs(F.split("signs", "")), len(turns) + 1)
        compared = stored(turn.select("line", "leader").distinct().join(texts, "line").join(others, "leader").withColumn(
            "allowed", _allowed(similarity)).withColumn("distance", _distance("allowed")).select(
            "line", "leader", "distance", F.when(F.col("distance") < 0, value).alias("value")), "compared_lines")
        turns.append(compared.drop("value"))
        left = turn.join(compared.where("distance < 0"), ["line", "leader"])
        if len(turns) == 1:
            unlike_first = left.select("block", "line")
        open_lines = left.select(F.xxhash64("block", "value").alias("block"), "line")
    compared = reduce(DataFrame.unionByName, turns)
    edges = compared.where("distance >= 0").select(F.col("line").alias("a"), F.col("leader").alias("b"))
    groups = connected_groups(edges, "line_groups")
    near = _near_leaders(compared, groups, texts, similarity)
    members = compared.where("distance > 0").select("leader", "line", "distance").distinct()
    # The outermost members join most groups, so that few lines are left to compare with all members.
    outer = members.groupBy("leader", F.pmod("line", F.lit(OUTER)).alias("part")).agg(
        F.max(F.struct("distance", "line")).alias("outer")).select("leader", "outer.*")
    for some in (outer, members):
        groups = _joined(groups, _left_links(near, some, groups, texts, similarity))
    return _joined(groups, _links_between_groups(unlike_first, groups, texts, similarity))


def repeated_lines(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The lines to remove: rows (doc_key, lines), with the numbers, from 0, of
    a document's lines that repeat an earlier one. doc_key is xxhash64(doc_id,
    text), so rows repeated as a whole count once. The line that stays is the
    first by doc_id (null first) and line number."""
    # The outer form keeps Spark from computing the array twice, first to see whether it is empty;
    # the rows it adds have no words.
    keyed = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("doc_key"), lines_of(F.col("text")).alias("lines"))
    lines = keyed.select("doc_id", "doc_key", F.posexplode_outer("lines").alias("at", "line")).select(
        F.struct("doc_id", "doc_key", "at").alias("place"), line_words(F.col("line")).alias("words"))
    least = F.slice(F.sort_array(F.array_distinct(_pairs(F.col("words")))), 1, LEAST)
    # Lines without words are left out on reading, or Spark would cut every line into words once more to filter.
    sketched = stored(lines.select(
        "place", F.when(F.size("words") > 0, F.xxhash64("words")).alias("line"),
        F.when(F.size("words") >= MIN_WORDS, least.cast("array<int>")).alias("least"),
        F.when(F.size("words") >= MIN_WORDS, word_signs(F.col("words"))).alias("signs")), "lines").where("line is not null")

    distinct = stored(sketched.groupBy("line").agg(
        F.min("place").alias("place"), F.count("*").alias("n"), F.first("least").alias("least")), "distinct_lines")
    starts = F.sequence(F.lit(1), F.greatest(F.size("least") - ROW + 1, F.lit(1)))
    blocks = distinct.where("least is not null").select(
        "line", F.explode(F.transform(starts, lambda i: F.xxhash64(F.slice("least", i, ROW)))).alias("block"))
    crowded = stored(blocks.groupBy("block").agg(F.count("*").alias("n")).where("n > 1").drop("n"), "crowded_blocks")
    shared = stored(blocks.join(crowded, "block"), "shared_blocks")
    wanted = stored(shared.select("line").distinct(), "wanted_lines")
    texts = stored(sketched.select("line", "signs").join(wanted, "line").dropDuplicates(["line"]), "line_texts")
    groups = _line_groups(shared, texts, similarity)

    grouped = stored(distinct.join(groups.withColumnRenamed("node", "line"), "line", "left").where("n > 1 or group is not null").select(
        "line", "place", F.coalesce("group", "line").alias("group")), "grouped_lines")
    firsts = grouped.groupBy("group").agg(F.min("place").alias("stays"))
    repeated = stored(grouped.join(firsts, "group").select("line", "stays"), "repeats")
    return sketched.join(repeated, "line").where("place != stays").groupBy("place.doc_key").agg(
        F.collect_set("place.at").alias("lines"))


def without_repeated_lines(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The documents with repeated lines taken out of their texts. All documents
    stay, some with an empty text; null texts stay null. A column n_chars is
    brought up to date."""
    gone = stored(repeated_lines(documents, similarity), "repeated_lines")
    joined = documents.join(gone, F.xxhash64(documents["doc_id"], documents["text"]) == gone["doc_key"], "left")
    kept = F.filter(lines_of(documents["text"]), lambda line, at: ~F.array_contains(gone["lines"], at))
    text = F.when(gone["lines"].isNull(), documents["text"]).otherwise(F.array_join(kept, ""))
    cleaned = {"text": text, "n_chars": F.length(text).cast("long")}
    return joined.select(*[cleaned.get(c, documents[c]).alias(c) for c in documents.columns])
