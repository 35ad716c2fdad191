"""Reject documents that read unlike trusted text.

An interpolated Kneser-Ney model with modified discounts (Chen and Goodman,
1999) is trained on the characters of trusted documents. It gives every
document a perplexity per character; a document is rejected above a quantile of
the perplexities of trusted documents in its language that were held out.

The model consists of tables of n-grams and of their contexts, which grow with
the trusted text. Documents are dealt into blocks. The different n-grams of every
block are joined to the model, and what it gives for them goes back to the block, so that
an n-gram travels once for a block and not once for every document that has it.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wayfarer.llm.storage import stored
from wayfarer.llm.words import ODD, text_slices

#: Characters of the longest n-grams.
ORDER = 5
#: Stands before a text's first character.
START = "\x01"
#: How many characters there are; all are equally likely where nothing is known.
CHARACTERS = 0x110000
#: Text bytes of a block, about.
BLOCK_BYTES = 32 << 20
#: One in so many trusted documents is held out of the model to find the limits.
HELD_OUT = 10
#: Every text's perplexity counts as if this many characters of average trusted
#: text came before it, so that a few odd characters don't reject a short text.
PRIOR = 200
#: Size of a bitmap of 32,768 ids, and up to which size all bitmaps are broadcast.
BITMAP_BYTES = 4096
BROADCAST_BYTES = 64 << 20

#: Per length of n-grams, from 1: their counts (n) with the discounts, and what the n-grams of each
#: context add up to (total) with the sum of their discounts, which is left over for shorter ones.
Model = list[tuple[DataFrame, DataFrame]]


def text_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The different n-grams of a slice of texts: their characters, one n-gram a row, and
    their hashes; which of them ends at every character, and every text's first character."""
    before = START * (ORDER - 1)
    texts = [before + data[a:b].tobytes().decode("utf-8", "replace").replace("\0", "\ufffd") for a, b in zip(offsets[:-1], offsets[1:])]
    codes = np.frombuffer("".join([*texts, START]).encode("utf-32-le"), np.uint32)
    lengths = np.array([len(text) - len(before) for text in texts])
    firsts = np.arange(lengths.sum()) + np.repeat(np.arange(len(texts)) * len(before), lengths)
    windows = np.lib.stride_tricks.sliding_window_view(codes, ORDER)
    hashes = np.zeros(len(windows), np.uint64)
    for place in range(ORDER):
        hashes *= ODD
        hashes += codes[place:place + len(windows)]
    encoded = pa.array(hashes[firsts].view(np.int64)).dictionary_encode()
    which = np.asarray(encoded.indices)
    example = np.zeros(len(encoded.dictionary), np.int64)
    example[which] = firsts
    return windows[example], np.asarray(encoded.dictionary), which, np.concatenate(([0], np.cumsum(lengths)))


def _strings(grams: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(grams).view(f"<U{ORDER}").ravel(), pa.string())


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, data, offsets in text_slices(batches):
        grams, _, which, _ = text_grams(data, offsets)
        yield pa.RecordBatch.from_arrays([_strings(grams), pa.array(np.bincount(which, minlength=len(grams)))], names=["gram", "n"])


def _counts(texts: DataFrame) -> DataFrame:
    return texts.select("text").mapInArrow(_count, "gram string, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))


def _discounted(counts: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """The counts of n-grams of one length with their discounts, and both summed up by context."""
    seen = counts.agg(*[F.count(F.when(F.col("n") == k, 1)) for k in (1, 2, 3, 4)]).first()
    n1, n2, n3, n4 = (max(1, x) for x in seen)
    y = n1 / (n1 + 2 * n2)
    discounts = [min(max(d, 0.1), k - 0.1) for k, d in (
        (1, 1 - 2 * y * n2 / n1), (2, 2 - 3 * y * n3 / n2), (3, 3 - 4 * y * n4 / n3))]
    discount = F.when(F.col("n") == 1, discounts[0]).when(F.col("n") == 2, discounts[1]).otherwise(discounts[2])
    grams = counts.withColumn("discount", discount)
    contexts = grams.groupBy(F.substring("gram", 1, size - 1).alias("context")).agg(
        F.sum("n").alias("total"), F.sum("discount").alias("left_over"))
    return grams, stored(contexts, "contexts")


def language_model(texts: DataFrame) -> Model:
    """The Kneser-Ney model of these texts."""
    levels = [stored(_counts(texts), "character_counts")]
    for size in range(ORDER - 1, 0, -1):  # shorter n-grams count the characters seen before them
        levels.append(stored(levels[-1].groupBy(F.substring("gram", 2, size).alias("gram")).agg(F.count("*").alias("n")), "character_counts"))
    return [_discounted(level, size) for size, level in enumerate(reversed(levels), 1)]


def gram_chances(grams: DataFrame, model: Model) -> DataFrame:
    """The probability (chance) of every n-gram's last character given the others."""
    asked = [grams]
    for size in range(ORDER - 1, 0, -1):
        asked.append(asked[-1].select(F.substring("gram", 2, size).alias("gram")).distinct())
    shorter = None
    for size, ((counts, contexts), wanted) in enumerate(zip(model, reversed(asked)), 1):
        found = wanted.join(counts, "gram", "left").withColumn("context", F.substring("gram", 1, size - 1)).join(contexts, "context", "left")
        if shorter is None:
            found = found.withColumn("shorter", F.lit(1 / CHARACTERS))
        else:
            found = found.withColumn("ending", F.substring("gram", 2, size - 1)).join(
                shorter.select(F.col("gram").alias("ending"), F.col("chance").alias("shorter")), "ending")
        share = F.coalesce((F.col("n") - F.col("discount")) / F.col("total"), F.lit(0.0))
        rest = F.coalesce(F.col("left_over") / F.col("total"), F.lit(1.0))
        shorter = stored(found.select("gram", (share + rest * F.col("shorter")).alias("chance")), "chances")
    return shorter


def text_bits(documents: DataFrame, model: Model, columns: list[str] | None = None) -> DataFrame:
    """The documents, or these columns of them, with the columns text_length, in
    characters, and text_bits, the length of the text under the model."""
    columns = columns or documents.columns
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // BLOCK_BYTES + 1))
    dealt = documents.select(block.alias("block"), F.struct("*").alias("row")).groupBy("block")

    def slices(rows: pa.Table) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        return text_slices(pa.RecordBatch.from_struct_array(part) for part in rows.column("row").chunks)

    def different(rows: pa.Table) -> pa.Table:
        found = [text_grams(data, offsets)[:2] for _, data, offsets in slices(rows)]
        hashes, at = np.unique(np.concatenate([hashes for _, hashes in found]), return_index=True)
        return pa.table({"block": pa.repeat(rows.column("block")[0], len(at)), "hash": hashes,
                         "gram": _strings(np.concatenate([grams for grams, _ in found])[at])})

    def score(rows: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(known.column("hash"))
        hashes, bits = np.asarray(known.column("hash"))[order], np.asarray(known.column("bits"))[order]
        scored = []
        for part, data, offsets in slices(rows):
            _, found, which, starts = text_grams(data, offsets)
            sums = np.concatenate(([0.0], np.cumsum(bits[np.searchsorted(hashes, found)][which], dtype=np.float64)))
            scored.append(pa.RecordBatch.from_arrays(
                [*[part.column(c) for c in columns], pa.array(np.diff(starts)), pa.array(np.diff(sums[starts]))],
                names=[*columns, "text_length", "text_bits"]))
        return pa.Table.from_batches(scored)

    # One query deals the texts into blocks once, both to find the n-grams of a block and to score it.
    chances = gram_chances(stored(_counts(documents).select("gram"), "grams"), model)
    grams = dealt.applyInArrow(different, "block bigint, hash bigint, gram string")
    bits = grams.join(chances, "gram").select("block", "hash", (-F.log2("chance")).cast("float").alias("bits"))
    schema = documents.select(*columns, F.lit(0).cast("long").alias("text_length"), F.lit(0.0).alias("text_bits")).schema
    return dealt.cogroup(bits.groupBy("block")).applyInArrow(score, schema)


def documents_among(documents: DataFrame, ids: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """The documents with one of these ids. The ids travel as one bit each, so that
    no text is shuffled; ids too many or too scattered for that go by an ordinary join."""
    bits = stored(ids.groupBy(F.bitmap_bucket_number("doc_id").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("doc_id")).alias("bits")), "trusted_bitmap")
    if bits.count() * BITMAP_BYTES > broadcast_bytes:
        return documents.join(ids, "doc_id", "left_semi")
    at = F.bitmap_bit_position("doc_id")
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return documents.join(F.broadcast(bits), (F.bitmap_bucket_number("doc_id") == F.col("bucket")) & (
        F.getbit(byte, (at % 8).cast("int")) == 1), "left_semi")


class QualityFilter:
    """A model of trusted text with a perplexity limit for every language.

    ``trusted`` has a column doc_id, an integer as in the documents. The limits come
    from trusted documents that the model was not trained on, since it finds its own texts
    likelier than new ones; where they are few, from a normal distribution of their
    perplexities' logarithms. A language without trusted documents, also
    null, has the limit of all trusted documents. Null and empty texts have the
    perplexity of average trusted text and are accepted.
    """

    def __init__(self, documents: DataFrame, trusted: DataFrame, quantile: float = 0.999):
        ids = trusted.select("doc_id").distinct()
        held_out = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
        self.model = language_model(documents_among(documents.select("doc_id", "text"), ids.where(~held_out)))
        self.scored = stored(text_bits(documents.select("doc_id", "lang", "text"), self.model, ["doc_id", "lang"]), "text_bits")
        known = stored(self.scored.join(ids, "doc_id", "left_semi").where("text_length > 0").withColumn("new", held_out), "trusted_bits")
        average = F.sum("text_bits") / F.sum("text_length")
        self.average = known.where("new").agg(average).first()[0] or known.agg(average).first()[0] or 0.0
        new = F.when(F.col("new"), F.log(self._perplexity()))
        limit = F.greatest(F.percentile_approx(self._perplexity(), quantile, 10000), F.exp(F.percentile_approx(new, quantile, 10000)),
                           F.exp(F.avg(new) + NormalDist().inv_cdf(quantile) * F.stddev_pop(new)))
        self.overall = known.agg(limit).first()[0] or float("inf")
        self.limits = stored(known.where("lang is not null").groupBy(F.col("lang").alias("limit_lang")).agg(
            limit.alias("lang_limit")), "limits")

    def _perplexity(self):
        return F.pow(2.0, (F.col("text_bits") + PRIOR * self.average) / (F.col("text_length") + PRIOR))

    def _judged(self, scored: DataFrame) -> DataFrame:
        return scored.withColumn("perplexity", self._perplexity()).join(
            self.limits, F.col("lang") == F.col("limit_lang"), "left").withColumn(
            "limit", F.coalesce("lang_limit", F.lit(self.overall))).withColumn(
            "accepted", (F.col("text_length") == 0) | (F.col("perplexity") <= F.col("limit")))

    def verdicts(self) -> DataFrame:
        """Per document doc_id, lang, perplexity, limit and accepted."""
        return self._judged(self.scored).select("doc_id", "lang", "perplexity", "limit", "accepted")

    def accepted(self, documents: DataFrame) -> DataFrame:
        """The accepted ones of any documents, with all their columns."""
        packed = documents.select("doc_id", "text", "lang", F.struct(*[c for c in documents.columns if c != "text"]).alias("row"))
        kept = self._judged(text_bits(packed, self.model, ["text", "lang", "row"])).where("accepted")
        return kept.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in documents.columns])
