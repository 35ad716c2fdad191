"""Find e-mail addresses, IP addresses, card and phone numbers in texts.

Patterns find the common forms. A character tagger, trained on what the patterns
find and on the same data written in other ways, such as phone numbers without a
country code, adds the forms that the patterns miss.

All four kinds hold a digit or an @. The tagger therefore reads every stretch of
text around these characters and skips the rest. Stretches are read in windows
that overlap; where two windows disagree, the one that sees more text on both
sides of a character decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from wayfarer.llm.sequence_tagger import Weights, best_tags, character_codes, train

KINDS = ("email", "ip", "card", "phone")
#: A kind's number, the first character and the one after the last.
Span = tuple[int, int, int]

WINDOW = 96
OVERLAP = 48
#: Characters read before and after a digit or @.
MARGIN = 28
#: Windows that the tagger is trained on, at most.
MAX_TRAINING = 3000

MAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# No match can begin within a run of digits, so the patterns don't try to.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"(?<![0-9])[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def _is_card(text: str) -> bool:
    digits = digits_of(text)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by kind and position."""
    spans, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in MAIL_NAME:
            start -= 1
        host = MAIL_HOST.match(text, at) if start < at else None
        if host:
            done = host.end()
            spans.append((0, start, done))
        at = text.find("@", max(done, at + 1))
    for kind, pattern, valid in ((1, IP, _is_ip), (2, CARD, _is_card), (3, PHONE, lambda t: 9 <= len(digits_of(t)) <= 15)):
        spans += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if valid(m[0])]
    return spans


def window_starts(text: str) -> list[int]:
    """Where the windows begin that cover all text around digits and @."""
    stretches: list[list[int]] = []
    for m in re.finditer("[0-9@]+", text):
        if stretches and m.start() - MARGIN <= stretches[-1][1]:
            stretches[-1][1] = m.end() + MARGIN
        else:
            stretches.append([max(0, m.start() - MARGIN), m.end() + MARGIN])
    return [at for start, end in stretches
            for at in range(start, max(start + 1, min(end, len(text)) - OVERLAP), WINDOW - OVERLAP)]


def _other_forms(kind: int, text: str, random: np.random.Generator) -> str:
    """The same datum as people also write it."""
    if kind == 3:
        local = digits_of(text)[-10:]
        return local[:3] + random.choice(["-", ".", " "]) + local[3:6] + random.choice(["-", "."]) + local[6:]
    if kind == 0:
        return text.replace("@", " @ ")
    return text


def _examples(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Windows and their tags: 0, or 1 plus the kind. Every other datum that lies
    within its window is written in another form."""
    random = np.random.default_rng(1)
    codes, tags = [], []
    for text in texts:
        spans = pattern_spans(text)
        if len(spans) == 1 and random.random() < 0.5:
            kind, start, end = spans[0]
            other = _other_forms(kind, text[start:end], random)
            text, spans = text[:start] + other + text[end:], [(kind, start, start + len(other))]
        tag = np.zeros(WINDOW, np.int64)
        for kind, start, end in spans:
            tag[start:end] = kind + 1
        codes.append(character_codes(text, WINDOW))
        tags.append(tag)
    return np.array(codes), np.array(tags)


def train_tagger(documents: DataFrame, max_training: int = MAX_TRAINING) -> Weights | None:
    """A tagger trained on at most ``max_training`` windows of the documents,
    drawn by a hash, or None if no window holds personal data."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            yield pa.RecordBatch.from_arrays([pa.array([t[at:at + WINDOW] for t in texts for at in window_starts(t)], pa.string())],
                                             names=["window"])

    windows = documents.where(F.col("text").rlike("[0-9@]")).select("text").mapInArrow(cut, "window string")
    drawn = [r.window for r in windows.orderBy(F.xxhash64("window"), "window").limit(max_training).collect()]
    codes, tags = _examples(drawn) if drawn else (np.zeros((0, WINDOW)), np.zeros(0))
    return train(codes, tags, len(KINDS) + 1) if tags.any() else None


def _plausible(kind: int, text: str) -> bool:
    digits = len(digits_of(text))
    if kind == 0:
        return re.fullmatch(r"[A-Za-z0-9._%+-]+ ?@ ?[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text) is not None
    if kind == 1:
        return text.count(".") == 3 and re.fullmatch("[0-9.]+", text) is not None and IP.fullmatch(text) is not None and _is_ip(text)
    if kind == 2:
        return _is_card(text)
    return 9 <= digits <= 15 and re.fullmatch(r"[0-9(+][0-9 ().-]+[0-9]", text) is not None and digits < len(text)


def tagged_spans(tagger: Weights, texts: list[str]) -> list[list[Span]]:
    """What the tagger finds in every text, windows reconciled."""
    where = [(i, at) for i, text in enumerate(texts) for at in window_starts(text)]
    found: list[list[Span]] = [[] for _ in texts]
    tags = [best_tags(tagger, np.array([character_codes(texts[i][at:at + WINDOW], WINDOW) for i, at in where[k:k + 256]]))
            for k in range(0, len(where), 256)]
    sight = np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1]) + 1
    by_text: dict[int, list[tuple[int, np.ndarray]]] = {}
    for (i, at), row in zip(where, np.concatenate(tags) if tags else []):
        by_text.setdefault(i, []).append((at, row))
    for i, rows in by_text.items():
        length = len(texts[i]) + WINDOW
        tag, seen = np.zeros(length, np.int8), np.zeros(length, np.int8)
        for at, row in rows:
            better = sight > seen[at:at + WINDOW]
            tag[at:at + WINDOW][better] = row[better]
            seen[at:at + WINDOW][better] = sight[better]
        edges = np.flatnonzero(np.diff(tag, prepend=0, append=0))
        for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if tag[start]:
                text = texts[i][start:end]
                start += len(text) - len(text.lstrip(" .,;:"))
                text = text.strip(" .,;:")
                if _plausible(int(tag[start]) - 1, text):
                    found[i].append((int(tag[start]) - 1, start, start + len(text)))
    return found


def personal_data(documents: DataFrame, tagger: Weights | None) -> DataFrame:
    """Per document doc_id, patterns and spans: what the patterns find, and that
    together with what the tagger adds beside it. Both are arrays of (kind,
    start, end) in characters, by kind and start. Null and empty texts have none.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tagger)
    span = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            patterns: list[list[Span]] = [[] for _ in range(batch.num_rows)]
            spans = list(patterns)
            some = np.flatnonzero(np.asarray(pc.match_substring_regex(batch.column("text").fill_null(""), "[0-9@]")))
            texts = batch.column("text").take(pa.array(some)).to_pylist()
            tagged = tagged_spans(shared.value, texts) if shared.value else [[] for _ in texts]
            for row, text, more in zip(some, texts, tagged):
                patterns[row] = base = sorted(pattern_spans(text))
                spans[row] = sorted(base + [s for s in more if all(s[2] <= b[1] or b[2] <= s[1] for b in base)])
            columns = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in row] for row in rows], pa.list_(span))
                       for rows in (patterns, spans)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "patterns", "spans"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    spans = "array<struct<kind:int,start:int,end:int>>"
    return documents.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, patterns {spans}, spans {spans}")
