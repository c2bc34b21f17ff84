"""Find personal data with patterns and a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers in their usual
form. The field then looks at every word with a digit or an @ sign. Its potentials link a word
to its shape, to the word next to it, and, by skip edges, to the previous word in the document
with the same digits or the same name before the @. Loopy message passing makes the labels of a
document consistent: a number that is a phone number in one place is one where the pattern
misses it.

The potentials are learned from all documents, with the patterns' finds as labels. They are
tables of counts, whose size does not depend on the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracehound.llm.words import scan_texts
from tracehound.session import stored
from tracehound.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
#: Words with a digit or an @ sign, without the punctuation around them.
WORD = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*")
OUTER = "()[]{}<>\"'.,;:!?*#$%&|"

#: A word of interest: its place, shape, label (0: none, else the kind's number + 1), and the
#: hash of what similar words share (0: nothing).
WORDS = np.dtype([("start", "<i4"), ("end", "<i4"), ("shape", "<i2"), ("label", "<i2"), ("same", "<i8")])
SHAPES, LABELS = 1024, len(KINDS) + 1
#: A word gets a label that the patterns missed from this probability on.
SURE = 0.8


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost e-mail addresses. Looks around each @, so long words cost no more than others."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the patterns' finds, in order; finds that fail a check are dropped."""
    found = [(a, 0, b) for a, b in emails(text)]
    if DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(DIGIT.findall(m[0])) <= 15]
    return sorted(found)


def words_of_interest(text: str, spans: list[tuple[int, int, int]]) -> np.ndarray:
    rows, at = [], 0
    for m in WORD.finditer(text):
        word = m[0].strip(OUTER)
        if not word:
            continue
        start = m.start() + m[0].index(word)
        end = start + len(word)
        while at < len(spans) and spans[at][2] <= start:
            at += 1
        label = next((k + 1 for a, k, b in spans[at:at + 4] if a < end and b > start), 0)
        digits = "".join(DIGIT.findall(word))
        n, signs = len(digits), "@" in word
        shape = int(np.searchsorted([1, 4, 5, 7, 10, 12, 20], n, side="right"))
        for bit in (signs, m[0].startswith("+"), "-" in word, word.isupper() or word.islower(), 12 <= n <= 19 and luhn(digits)):
            shape = 2 * shape + bit
        same = word.split("@")[0].lower() if signs else digits if n >= 5 else ""
        rows.append((start, end, 4 * shape + min(word.count("."), 3), label,
                     xxhash.xxh3_64_intdigest(same) >> 1 if same else 0))
    return np.array(rows, dtype=WORDS)


def links(words: np.ndarray, text: np.ndarray) -> list[np.ndarray]:
    """Pairs of neighbours, and pairs of similar words: each with the one before it in its text."""
    after = np.flatnonzero((text[1:] == text[:-1]) & (words["start"][1:] - words["end"][:-1] <= 3))
    alike = np.flatnonzero(words["same"] != 0)
    alike = alike[np.lexsort([alike, words["same"][alike], text[alike]])]
    follows = (np.diff(words["same"][alike]) == 0) & (np.diff(text[alike]) == 0)
    return [np.stack([after, after + 1]), np.stack([alike[:-1][follows], alike[1:][follows]])]


def read_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All words of a column of word records, and the row of each."""
    parts = [np.frombuffer(x.as_py(), dtype=WORDS) for x in column]
    return np.concatenate([np.empty(0, WORDS), *parts]), np.repeat(np.arange(len(parts)), [len(p) for p in parts])


def potentials(found: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log potentials of shapes, neighbours and similar words, from label counts over all rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SHAPES * LABELS + 2 * LABELS**2, dtype=np.int64)
        for batch in batches:
            words, text = read_rows(batch.column("words"))
            label = words["label"].astype(np.int64)
            codes = [words["shape"].astype(np.int64) * LABELS + label]
            codes += [SHAPES * LABELS + i * LABELS**2 + label[a] * LABELS + label[b] for i, (a, b) in enumerate(links(words, text))]
            total += np.bincount(np.concatenate(codes), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["code", "n"])

    total = np.zeros(SHAPES * LABELS + 2 * LABELS**2)
    for r in found.select("words").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).collect():
        total[r.code] = r.n
    shapes = total[:SHAPES * LABELS].reshape(SHAPES, LABELS)
    share = (shapes.sum(axis=0) + 1) / (shapes.sum() + LABELS)
    tables = [np.log((shapes + share) / (shapes.sum(axis=1, keepdims=True) + 1))]
    for pairs in total[SHAPES * LABELS:].reshape(2, LABELS, LABELS):
        pairs = pairs + pairs.T + 0.5
        alone = pairs.sum(axis=0) / pairs.sum()
        tables.append(np.log(pairs / pairs.sum() / np.outer(alone, alone)))
    return tuple(tables)


def beliefs(words: np.ndarray, text: np.ndarray, tables: tuple, rounds: int = 20) -> np.ndarray:
    """Label probabilities of every word by loopy message passing; pattern finds are given."""
    own = tables[0][words["shape"]].copy()
    given = words["label"] > 0
    own[given] = np.where(np.arange(LABELS) == words["label"][given, None], 0.0, -50.0)
    edges = links(words, text)
    a, b = np.concatenate(edges, axis=1)
    link = np.repeat([0, 1], [e.shape[1] for e in edges])
    source, target = np.r_[a, b], np.r_[b, a]
    table = np.stack(tables[1:])[np.r_[link, link]]  # symmetric, so one table serves both ways
    back = np.r_[np.arange(len(a)) + len(a), np.arange(len(a))]
    messages = np.zeros((len(source), LABELS))

    def gather():
        total = own.copy()
        np.add.at(total, target, messages)
        return total

    for _ in range(rounds if len(a) else 0):
        out = (gather()[source] - messages[back])[:, :, None] + table
        new = np.logaddexp.reduce(out, axis=1)
        new -= np.logaddexp.reduce(new, axis=1)[:, None]
        change = np.abs(new - messages).max()
        messages = 0.5 * messages + 0.5 * new
        if change < 1e-3:
            break
    total = gather()
    return np.exp(total - np.logaddexp.reduce(total, axis=1)[:, None])


def joined(words: np.ndarray, text: np.ndarray, kind: np.ndarray, new: np.ndarray) -> Iterator[tuple[int, tuple]]:
    """The text and span of each run of neighbouring new words of one kind.

    A run needs a word that can name someone; a few digits alone are no personal data.
    """
    at = np.flatnonzero(new)
    begins = np.ones(len(at), dtype=bool)
    begins[1:] = ((np.diff(at) > 1) | (np.diff(text[at]) != 0) | (np.diff(kind[at]) != 0)
                  | (words["start"][at[1:]] - words["end"][at[:-1]] > 3))
    first = np.flatnonzero(begins)
    last = np.r_[first[1:], len(at)][:len(first)] - 1
    for a, b in zip(first.tolist(), last.tolist()):
        if words["same"][at[a:b + 1]].any():
            yield int(text[at[a]]), (int(words["start"][at[a]]), int(kind[at[a]]), int(words["end"][at[b]]))


def personal_data(documents: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep``, ``base`` (the patterns' finds) and ``added`` (the field's).

    Both are arrays of ``start, kind, end`` in code points, end exclusive, sorted by start and
    then kind (0 e-mail, 1 IP, 2 card, 3 phone). Null and empty texts hold nothing. Whole
    texts are read once; the field works on the words of interest, which are stored.
    """
    def scan(texts):
        texts = [t.decode("utf-8", "replace") for t in texts]
        spans = [pattern_spans(t) for t in texts]
        return [spans, [words_of_interest(t, s).tobytes() if "@" in t or DIGIT.search(t) else b"" for t, s in zip(texts, spans)]]

    span = "array<struct<start:int,kind:int,end:int>>"
    found = stored(scan_texts(documents, scan, f"base {span}, words binary", keep), "personal-data")
    shared = documents.sparkSession.sparkContext.broadcast(potentials(found))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, text = read_rows(batch.column("words"))
            chance = beliefs(words, text, shared.value)
            kind = chance[:, 1:].argmax(axis=1)
            new = (words["label"] == 0) & (chance[np.arange(len(words)), kind + 1] >= SURE)
            added: list[list] = [[] for _ in range(batch.num_rows)]
            for i, span in joined(words, text, kind, new):
                added[i].append(span)
            names = [*keep, "base"]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in names], pa.array(added, batch.schema.field("base").type)], names=[*names, "added"])

    return found.mapInArrow(add, f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in found.schema if f.name in keep)}, "
                                 f"base {span}, added {span}")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of the patterns' finds, and all spans."""
    found = personal_data(read_table(spark, tables_dir, "documents"), ["doc_id"])
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long").alias(f"n_{KINDS[k]}")
    return found.select("doc_id", *map(count, range(len(KINDS))),
                        F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        listed(F.concat("base", "added")).alias("spans"))
