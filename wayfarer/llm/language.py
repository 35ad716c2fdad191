"""Which language a text is in, by prediction by partial matching.

Every language has a tree of byte contexts of up to ORDER bytes with counts of the
bytes that followed. A byte is coded in the longest context that was seen; where
it never followed, an escape is coded and the next shorter context tried (Cleary
and Witten, 1984; escapes by method C). The language with the shortest code for
the whole text wins. Scoring leaves the counts as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wayfarer.llm.words import text_slices

ORDER = 4
#: Documents of each language that the trees are grown from, on average.
TRAINING = 1_000
#: Leaves of all trees together; the most frequent ones are kept.
LEAVES = 1_500_000
#: Bytes handled at a time.
PIECE = 1 << 20
#: What a text's first bytes are preceded by.
PAD = np.uint64(32)


def byte_runs(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each byte with the ORDER bytes before it in its text, as one number, and
    the text's index; in pieces."""
    for low in range(0, len(data), PIECE):
        high = min(len(data), low + PIECE)
        text = np.searchsorted(offsets, np.arange(low, high), "right") - 1
        within = np.arange(low, high) - offsets[text]
        runs = data[low:high].astype(np.uint64)
        for back in range(1, ORDER + 1):
            earlier = np.where(within >= back, data[np.maximum(np.arange(low - back, high - back), 0)], PAD)
            runs |= earlier.astype(np.uint64) << np.uint64(8 * back)
        yield runs, text


def _place(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the wanted values are in the sorted keys, and whether they are."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class ContextTrees:
    """Code lengths in bits of every byte in every context, for all languages.

    ``counts`` has the columns language (its index), run (context and byte as one
    number) and n.
    """

    def __init__(self, languages: list[str], counts: pd.DataFrame):
        self.languages = languages
        runs, at = np.unique(counts["run"].to_numpy(np.uint64), return_inverse=True)
        seen = np.zeros((len(languages), len(runs)))
        np.add.at(seen, (counts["language"].to_numpy(), at), counts["n"].to_numpy())
        levels = [(runs, seen)]
        for order in range(ORDER, 0, -1):  # a shorter context's counts sum those of the longer ones
            runs, at = np.unique(runs & np.uint64((1 << 8 * order) - 1), return_inverse=True)
            shorter = np.zeros((len(languages), len(runs)))
            np.add.at(shorter.T, at, seen.T)
            seen = shorter
            levels.append((runs, seen))
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        for order, (runs, seen) in enumerate(reversed(levels)):
            contexts, at = np.unique(runs >> np.uint64(8), return_inverse=True)
            total, kinds = np.zeros((2, len(languages), len(contexts)))
            np.add.at(total.T, at, seen.T)
            np.add.at(kinds.T, at, (seen > 0).T)
            escape = np.log2((total + kinds) / np.maximum(kinds, 1), out=np.zeros_like(total), where=kinds > 0)
            if order:
                shorter = self.levels[-1][1][:, np.searchsorted(self.levels[-1][0], runs & np.uint64((1 << 8 * order) - 1))]
            else:
                shorter = 8.0
            bits = np.where(seen > 0, np.log2(np.maximum(total + kinds, 1)[:, at] / np.maximum(seen, 1)), escape[:, at] + shorter)
            self.levels.append((runs, bits.astype(np.float32), contexts, escape.astype(np.float32)))

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits of every text's code, by language and text."""
        bits = np.zeros((len(self.languages), len(offsets) - 1))

        def add(text: np.ndarray, lengths: np.ndarray, at: np.ndarray) -> None:
            for total, language in zip(bits, lengths):
                total += np.bincount(text, language[at], len(total))

        for runs, text in byte_runs(data, offsets):
            for order in range(ORDER, -1, -1):
                known, lengths, contexts, escape = self.levels[order]
                at, found = _place(known, runs)
                add(text[found], lengths, at[found])
                runs, text = runs[~found], text[~found]
                at, found = _place(contexts, runs >> np.uint64(8))
                add(text[found], escape, at[found])
                runs = runs & np.uint64((1 << 8 * order) - 1)
            bits += 8.0 * np.bincount(text, minlength=bits.shape[1])
        return bits


def context_trees(documents: DataFrame, training: int = TRAINING, leaves: int = LEAVES) -> ContextTrees | None:
    """Grow trees from documents with text and lang. About ``training`` of each
    language are used, drawn by a hash of their id; all, if there are fewer. None
    if there is no such document."""
    labelled = documents.where("lang is not null and text != ''").select("doc_id", "text", "lang")
    sizes = sorted(labelled.groupBy("lang").count().collect())
    if not sizes:
        return None
    chance = F.create_map(*[F.lit(v) for lang, n in sizes for v in (lang, training / n)])
    index = F.create_map(*[F.lit(v) for i, (lang, _) in enumerate(sizes) for v in (lang, i)])
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit(13)), F.lit(1 << 30)) < chance[F.col("lang")] * float(1 << 30))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            language = np.asarray(rows.column("language")).astype(np.uint64)
            for runs, text in byte_runs(data, offsets):
                found, n = np.unique(language[text] << np.uint64(8 * ORDER + 8) | runs, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(n)], names=["leaf", "n"])

    found = drawn.select("text", index[F.col("lang")].alias("language")).mapInArrow(count, "leaf bigint, n bigint")
    counts = found.groupBy("leaf").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "leaf").limit(leaves).toPandas()
    leaf = counts.pop("leaf").to_numpy()
    return ContextTrees([lang for lang, _ in sizes], counts.assign(
        language=leaf >> 8 * ORDER + 8, run=leaf & ((1 << 8 * ORDER + 8) - 1)))


def text_languages(documents: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """Per document doc_id, lang_pred and score, the language's probability if all
    are equally likely beforehand.

    Null texts and those without a letter are ``und`` with score 0, and so is
    everything without trees. Equal code lengths go to the first language by name.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    if trees is None:
        return documents.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    model = documents.sparkSession.sparkContext.broadcast(trees)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(model.value.languages)
        for rows, data, offsets in text_slices(batches):
            bits = model.value.code_lengths(data, offsets)
            odds = np.exp2(bits.min(axis=0) - bits).sum(axis=0)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(names[bits.argmin(axis=0)], pa.string()), pa.array(1 / odds),
                 rows.column("lettered")], names=["doc_id", "lang_pred", "score", "lettered"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    judged = documents.select("doc_id", "text", lettered).mapInArrow(
        judge, f"doc_id {kind}, lang_pred string, score double, lettered boolean")
    return judged.select("doc_id", F.when(F.col("lettered"), F.col("lang_pred")).otherwise("und").alias("lang_pred"),
                         F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"))
