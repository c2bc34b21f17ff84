"""Find benchmark passages in documents by a prefix-filtered set join.

A window is a run of consecutive words of a benchmark item. A document contains it only if it
contains all of its shingles, so it is enough to look for one: the window's rarest shingle in
the documents. Where that occurs, its place in the window tells where the window must begin
and end, and the words there are compared one by one.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracehound.llm.words import plain_words, scan_texts, text_or_empty
from tracehound.sources.tables import read_table

#: Consecutive words that count as a copy; shorter items count as a whole.
WINDOW = 10
#: Words in a shingle. Benchmarks are searched in blocks of this many bytes, so what a task
#: holds of them does not grow with the benchmark.
SHINGLE, BLOCK_BYTES = 3, 8 << 20
#: Odd factors that mix word numbers into shingle codes; equal codes are verified word by word.
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


class Passages:
    """The windows of a block of benchmark items, ready to be found in texts."""

    def __init__(self, items: list[tuple[str, bytes]]):
        self.names = sorted({name for name, _ in items})
        number = {name: i for i, name in enumerate(self.names)}
        self.words: dict[bytes, int] = {}
        windows: dict[tuple, set[int]] = {}
        for name, text in items:
            ids = [self.words.setdefault(w, len(self.words) + 1) for w in plain_words(text)]
            for i in range(max(len(ids) - WINDOW, 0) + 1 if ids else 0):
                windows.setdefault(tuple(ids[i:i + WINDOW]), set()).add(number[name])
        self.length = np.array([len(w) for w in windows], dtype=np.int64)
        self.windows = np.zeros((len(windows), WINDOW), dtype=np.int32)
        for i, w in enumerate(windows):
            self.windows[i, :len(w)] = w
        self.owners = [np.array(sorted(o)) for o in windows.values()]
        self.codes = np.unique(np.concatenate([c for c, _ in self._shingles()] or [np.empty(0, np.uint64)]))
        self.select(np.zeros(len(self.codes), dtype=np.int64))

    def _shingles(self):
        """Codes of the shingles at each offset, and the windows that have one there."""
        for at in range(WINDOW):
            size = np.minimum(self.length, SHINGLE)
            has = np.flatnonzero(at + size <= self.length)
            if len(has):
                padded = np.pad(self.windows, ((0, 0), (0, SHINGLE)))[has, at:at + SHINGLE].astype(np.uint64)
                padded[np.arange(SHINGLE) >= size[has, None]] = 0
                yield (padded * FACTORS).sum(axis=1, dtype=np.uint64), has

    def select(self, counts: np.ndarray) -> Passages:
        """Look for each window by its shingle with the smallest count."""
        best = np.full(len(self.length), np.iinfo(np.int64).max)
        code, offset = np.zeros(len(best), dtype=np.int64), np.zeros(len(best), dtype=np.int64)
        for at, (codes, has) in enumerate(self._shingles()):
            where = np.searchsorted(self.codes, codes)
            better = counts[where] < best[has]
            best[has[better]], code[has[better]], offset[has[better]] = counts[where][better], where[better], at
        self.by_code = np.argsort(code, kind="stable")
        self.offset = offset
        self.first = np.searchsorted(code[self.by_code], np.arange(len(self.codes) + 1))
        return self

    def read(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of all texts (0: not in the benchmark) with gaps between, and the texts' starts."""
        ids, starts, get = [], [0], self.words.get
        for text in texts:
            ids += [get(w, 0) for w in plain_words(text)]
            ids.append(0)
            starts.append(len(ids))
        return np.array(ids + [0] * WINDOW, dtype=np.int32), np.array(starts)

    def occurrences(self, ids: np.ndarray):
        """``(places, code numbers)`` of the benchmark's shingles, for each shingle length in use."""
        code, known = np.zeros(len(ids) - SHINGLE, dtype=np.uint64), np.ones(len(ids) - SHINGLE, dtype=bool)
        shorter = set(np.minimum(self.length, SHINGLE).tolist())
        for k in range(SHINGLE):
            word = ids[k:len(code) + k]
            known &= word > 0
            code += word.astype(np.uint64) * FACTORS[k]
            if k + 1 in shorter:
                places = np.flatnonzero(known)
                where = np.minimum(np.searchsorted(self.codes, code[places]), len(self.codes) - 1)
                same = self.codes[where] == code[places]
                yield places[same], where[same]

    def find(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(start, window)`` of every occurrence of a window."""
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for places, codes in self.occurrences(ids):
            n = self.first[codes + 1] - self.first[codes]
            ends = np.cumsum(n)
            at = 0
            while at < len(places):  # a million candidates at a time
                to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + 1_000_000)))
                many = n[at:to]
                within = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                window = self.by_code[np.repeat(self.first[codes[at:to]], many) + within]
                start = np.repeat(places[at:to], many) - self.offset[window]
                fits = (start >= 0) & (start + self.length[window] <= len(ids))
                start, window = start[fits], window[fits]
                for k in range(WINDOW):
                    same = (k >= self.length[window]) | (ids[np.minimum(start + k, len(ids) - 1)] == self.windows[window, k])
                    start, window = start[same], window[same]
                found.append((start, window))
                at = to
        return np.concatenate([s for s, _ in found]), np.concatenate([w for _, w in found])


def shingle_counts(documents: DataFrame, passages: Passages) -> np.ndarray:
    """How often each of the benchmark's shingles occurs in all documents."""
    shared = documents.sparkSession.sparkContext.broadcast(passages)

    def scan(texts):
        p = shared.value
        ids, _ = p.read(texts)
        counts = sum((np.bincount(c, minlength=len(p.codes)) for _, c in p.occurrences(ids)))
        seen = np.flatnonzero(counts)
        return [[list(zip(seen.tolist(), counts[seen].tolist()))] + [[]] * (len(texts) - 1)]

    counts = np.zeros(len(passages.codes), dtype=np.int64)
    found = (scan_texts(documents, scan, "seen array<struct<code:int,n:long>>", [])
             .select(F.inline("seen")).groupBy("code").agg(F.sum("n").alias("n")))
    for row in found.toLocalIterator():
        counts[row.code] = row.n
    return counts


def passages_in(documents: DataFrame, passages: Passages, keep: list[str]) -> DataFrame:
    """Add ``n_words``, ``runs`` (first word and end of each copied stretch) and ``items``."""
    shared = documents.sparkSession.sparkContext.broadcast(passages)

    def scan(texts):
        p = shared.value
        ids, starts = p.read(texts)
        begin, window = p.find(ids)
        edge = np.zeros(len(ids) + 1, dtype=np.int64)
        np.add.at(edge, begin, 1)
        np.add.at(edge, begin + p.length[window], -1)
        hit = np.diff(np.concatenate([[0], np.cumsum(edge) > 0, [0]]).astype(np.int8))
        runs: list[list] = [[] for _ in texts]
        items: list[set] = [set() for _ in texts]
        for a, b in zip(np.flatnonzero(hit == 1).tolist(), np.flatnonzero(hit == -1).tolist(), strict=True):
            text = int(np.searchsorted(starts, a, side="right")) - 1
            runs[text].append((a - int(starts[text]), b - int(starts[text])))
        text = np.searchsorted(starts, begin, side="right") - 1
        for pair in np.unique(text * len(p.length) + window).tolist():
            items[pair // len(p.length)].update(p.owners[pair % len(p.length)].tolist())
        return [np.diff(starts) - 1, runs, [[p.names[i] for i in sorted(s)] for s in items]]

    return scan_texts(documents, scan, "n_words long, runs array<struct<first:int,end:int>>, items array<string>", keep)


def words_in_runs(runs: Column) -> Column:
    """Words covered by runs that may overlap."""
    grow = lambda t, r: F.struct(F.greatest(t["end"], r["end"]).alias("end"), (
        t["n"] + F.greatest(r["end"] - F.greatest(t["end"], r["first"]), F.lit(0))).alias("n"))
    return F.aggregate(F.array_sort(runs), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), grow,
                       lambda t: t["n"].cast("long"))


def benchmark_copies(documents: DataFrame, benchmark: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every document with the benchmark passages it holds.

    Adds ``n_words``, ``n_hit`` (words inside any occurrence of a window) and ``items`` (the
    ids of the items concerned, as sorted strings). Null texts have no words, items without
    words match nothing, a null item id counts as an empty string. A benchmark of more than
    BLOCK_BYTES is searched block by block, each over all documents.
    """
    names = [F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("name"), text_or_empty().cast("binary").alias("text")]
    items = benchmark.select(*names)
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        passages = Passages([(r.name, bytes(r.text)) for r in rows])
        if len(passages.codes) or not found:
            found.append(passages_in(documents, passages.select(shingle_counts(documents, passages)), keep))
    if len(found) == 1:
        hits = found[0]
    else:
        each = reduce(DataFrame.unionAll, found)
        hits = (each.groupBy(*keep, "n_words")
                .agg(F.flatten(F.collect_list("runs")).alias("runs"), F.count("*").alias("n"),
                     F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
                .withColumn("copy", F.explode(F.sequence(F.lit(1), (F.col("n") / len(found)).cast("int")))))
    return hits.select(*keep, "n_words", words_in_runs(F.col("runs")).alias("n_hit"),
                       F.array_sort("items").alias("items"))


def without_benchmark_copies(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with their columns unchanged."""
    marked = documents.withColumnsRenamed({c: f"d_{i}" for i, c in enumerate(documents.columns) if c != "text"})
    clean = benchmark_copies(marked, benchmark, marked.columns).where("n_hit = 0")
    return clean.select(*[F.col(m).alias(c) for m, c in zip(marked.columns, documents.columns)])


def document_benchmark_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's share of benchmark words."""
    found = benchmark_copies(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), ["doc_id"])
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
