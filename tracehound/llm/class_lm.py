"""A class-based bigram language model: Brown classes found by exchange clustering.

Words fall into classes so that the class of one word says much about the class of the next.
The model predicts a word's class from the class before it, then the word from its class. The
exchange moves words to the class where the likelihood of the corpus grows most. It starts on
the driver with the most frequent words and groups of endings; then every word of the corpus
moves by itself, whatever its count.

Words, their counts and classes never pass through the driver. They stay in groups by hash.
Texts are kept in parts that list their words once; each pass, the parts tell the groups which
classes stand beside their words, and the groups answer with the words' new classes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracehound.llm.word_hashes import WordHashes, scramble
from tracehound.llm.words import text_parts
from tracehound.session import stored, work_path
from tracehound.sources.tables import read_table

#: Classes, groups of endings (a power of two), and passes of the exchange.
CLASSES, ENDINGS, PASSES = 64, 512, 12
#: Words with at least one in so many tokens get their first class by themselves, others by
#: their ending. There cannot be more such words than this, whatever the size of the corpus.
UNIT_SHARE = 2048
#: Added to every count; each class also keeps this much for words never seen.
SMOOTHING = 0.1
#: Bytes of text for each group of word counts, and words after which a part is closed.
GROUP_BYTES, PART_WORDS = 64 << 20, 3_000_000

WORDS = np.dtype([("word", "<u8"), ("count", "<i8")])
TOLD = "group int, part long, words binary, own binary, cells binary, counts binary, steps binary"
SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def read_words(hashes: WordHashes, texts: list[bytes]) -> np.ndarray:
    """A number for each lower-case word; its lowest bits tell the word's ending."""
    hashes.read([t.lower() for t in texts])
    ending = np.zeros(len(hashes.start), dtype=np.uint64)
    for back in (1, 2, 3):
        at = hashes.end - back
        ending = ending * np.uint64(257) + np.where(at >= hashes.start, hashes.data[at], 0).astype(np.uint64)
    low = np.uint64(ENDINGS - 1)
    return (hashes.words & ~low) | (scramble(ending * np.uint64(0x9E3779B97F4A7C15)) & low)


def squeezed(values: np.ndarray) -> bytes:
    """Numbers on their way to another task: all first bytes, then all second ones, compressed."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize)
    return zstandard.compress(planes.T.tobytes(), 1)


def opened(data: bytes, kind: str) -> np.ndarray:
    planes, size = np.frombuffer(zstandard.decompress(data), dtype=np.uint8), np.dtype(kind).itemsize
    return np.frombuffer(planes.reshape(size, len(planes) // size).T.tobytes(), dtype=kind)


def by_group(words: np.ndarray, groups: int) -> Iterator[tuple[int, slice]]:
    """The groups of a part's words, which are in the order of their groups."""
    group = scramble(words) % np.uint64(groups)
    cuts = np.r_[0, np.flatnonzero(np.diff(group)) + 1, len(words)].tolist()
    return ((int(group[a]), slice(a, b)) for a, b in zip(cuts, cuts[1:]) if a < b)


def encoded(documents: DataFrame, groups: int) -> DataFrame:
    """``part, doc_ids, words, line``: texts as the numbers of their words in the part's list.

    Numbers start at 1; 0 stands before the first text and at the end of each.
    """
    def join(part: int, held: list) -> pa.RecordBatch:
        ids, sizes, words = zip(*held)
        sizes = np.concatenate(sizes)
        words, number = np.unique(np.concatenate(words), return_inverse=True)
        order = np.argsort(scramble(words) % np.uint64(groups), kind="stable")
        place = np.empty(len(words), dtype=np.int32)
        place[order] = np.arange(1, len(words) + 1)
        line = with_ends(place[number], sizes)
        return pa.RecordBatch.from_arrays([
            pa.array([part], pa.int64()), pa.array([pa.concat_arrays(ids).to_pylist()], pa.list_(pa.int64())),
            pa.array([words[order].tobytes()], pa.binary()), pa.array([squeezed(line)], pa.binary())],
            names=["part", "doc_ids", "words", "line"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, part, held, n = WordHashes(), TaskContext.get().partitionId() << 32, [], 0
        for some, texts in text_parts(batches):
            words = read_words(hashes, texts)
            if held and n + len(words) > PART_WORDS:
                yield join(part, held)
                part, held, n = part + 1, [], 0
            held.append((some.column("doc_id"), hashes.count, words))
            n += len(words)
        if held:
            yield join(part, held)

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(encode, "part long, doc_ids array<long>, words binary, line binary"))


def add_up(words: np.ndarray) -> np.ndarray:
    """One record for each word, in order, with the sum of its counts."""
    words = words[np.argsort(words["word"], kind="stable")]
    start = np.flatnonzero(np.r_[True, words["word"][1:] != words["word"][:-1]][:len(words)])
    total = words[start]
    if len(words):
        total["count"] = np.add.reduceat(words["count"], start)
    return total


def records(rows: pa.Table, column: str, kind: np.dtype) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *(np.frombuffer(x.as_py(), dtype=kind) for x in rows.column(column))])


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield {name: batch.column(name)[row].as_py() for name in batch.schema.names}


def word_counts(parts: DataFrame, groups: int) -> DataFrame:
    """``group, words, tokens``: the counts of all words, sorted within each group."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            found = np.frombuffer(row["words"], dtype="<u8")
            words = np.empty(len(found), dtype=WORDS)
            words["word"], words["count"] = found, np.bincount(opened(row["line"], "<i4"), minlength=len(found) + 1)[1:]
            rows = [(g, words[at].tobytes()) for g, at in by_group(found, groups)]
            yield pa.RecordBatch.from_arrays([pa.array([g for g, _ in rows], pa.int32()),
                                              pa.array([w for _, w in rows], pa.binary())], names=["group", "words"])

    def merge(rows: pa.Table) -> pa.Table:
        words = add_up(records(rows, "words", WORDS))
        return pa.table({"group": pa.array([rows.column("group")[0].as_py()], pa.int32()), "words": [words.tobytes()],
                         "tokens": [int(words["count"].sum())]})

    return (parts.select("words", "line").mapInArrow(count, "group int, words binary").groupBy("group")
            .applyInArrow(merge, "group int, words binary, tokens long"))


def frequent(counts: DataFrame, least: float) -> np.ndarray:
    """The words that occur at least ``least`` times, in order."""
    def pick(batches):
        for batch in batches:
            for row in batch.column("words"):
                words = np.frombuffer(row.as_py(), dtype=WORDS)
                yield pa.RecordBatch.from_arrays([pa.array([words[words["count"] >= least].tobytes()], pa.binary())], names=["words"])

    found = counts.select("words").mapInArrow(pick, "words binary").toArrow()
    return np.sort(records(found, "words", WORDS), order="word")


class Units:
    """What the exchange starts with: 0 is a text's end, then come the endings, then frequent words."""

    def __init__(self, words: np.ndarray):
        self.words = words["word"]
        self.size = 1 + ENDINGS + len(words)

    def of(self, words: np.ndarray) -> np.ndarray:
        unit = 1 + (words & np.uint64(ENDINGS - 1)).astype(np.int64)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            unit = np.where(self.words[at] == words, 1 + ENDINGS + at, unit)
        return unit


def with_ends(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The words' values in a row, with a 0 before the first text and after each."""
    line = np.zeros(len(values) + len(sizes) + 1, dtype=values.dtype)
    line[np.arange(len(values)) + np.repeat(np.arange(len(sizes)), sizes) + 1] = values
    return line


def unit_pairs(parts: DataFrame, units: Units) -> np.ndarray:
    """How often each unit follows each other one. Tasks add up their texts before they send."""
    shared = parts.sparkSession.sparkContext.broadcast(units)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        u = shared.value
        pairs = np.zeros(u.size**2, dtype=np.int64)
        for row in rows_of(batches):
            line = np.r_[0, u.of(np.frombuffer(row["words"], dtype="<u8"))][opened(row["line"], "<i4")]
            pairs += np.bincount(line[:-1] * u.size + line[1:], minlength=len(pairs))
        for row in range(0, u.size, 64):
            some = pairs[row * u.size:(row + 64) * u.size]
            seen = np.flatnonzero(some)
            yield pa.RecordBatch.from_arrays([pa.array([row], pa.int32()), pa.array([seen.astype(np.int32).tobytes()]),
                                              pa.array([some[seen].tobytes()])], names=["row", "seen", "counts"])

    def merge(rows: pa.Table) -> pa.Table:
        total = np.zeros(64 * shared.value.size, dtype=np.int64)
        for seen, counts in zip(rows.column("seen"), rows.column("counts")):
            total[np.frombuffer(seen.as_py(), dtype=np.int32)] += np.frombuffer(counts.as_py(), dtype=np.int64)
        return pa.table({"row": pa.array([rows.column("row")[0].as_py()], pa.int32()), "counts": [total.tobytes()]})

    found = (parts.select("words", "line").mapInArrow(count, "row int, seen binary, counts binary").groupBy("row")
             .applyInArrow(merge, "row int, counts binary"))
    pairs = np.zeros((units.size + 63) // 64 * 64 * units.size, dtype=np.int64)
    for r in found.toLocalIterator():
        pairs[r.row * units.size:(r.row + 64) * units.size] = np.frombuffer(r.counts, dtype=np.int64)
    return pairs[:units.size**2].reshape(units.size, units.size)


def exchange(pairs: np.ndarray, classes: int = CLASSES, passes: int = PASSES) -> np.ndarray:
    """The class of each unit. Unit 0, a text's end, keeps a class of its own.

    Starts with the units dealt out by frequency and moves each in turn to the class that
    raises the likelihood of the class bigrams most, until a pass moves none.
    """
    def f(x):
        return x * np.log(np.maximum(x, 1))

    n = len(pairs)
    pairs = pairs.astype(np.float64)
    left, right = pairs.sum(axis=1), pairs.sum(axis=0)
    own = np.diag(pairs)
    order = np.argsort(-right[1:], kind="stable") + 1
    order = order[right[order] > 0]
    member = np.ones(n, dtype=np.int64)
    member[0] = 0
    member[order] = 1 + np.arange(len(order)) % (classes - 1)
    one_hot = np.eye(classes)[member]
    after, before = pairs @ one_hot, pairs.T @ one_hot  # unit to class, and class to unit
    table = one_hot.T @ after
    out, into = one_hot.T @ left, one_hot.T @ right
    every = np.arange(classes)

    for _ in range(passes):
        moved = 0
        for u in order.tolist():
            old = member[u]
            a, b = after[u].copy(), before[u].copy()
            a[old] -= own[u]
            b[old] -= own[u]
            table[old] -= a
            table[:, old] -= b
            table[old, old] -= own[u]
            out[old] -= left[u]
            into[old] -= right[u]
            rows, columns = f(table + a) - f(table), f(table + b[:, None]) - f(table)
            cross = f(table[every, every] + a + b + own[u]) - f(table[every, every])
            gain = (rows.sum(axis=1) - rows[every, every] + columns.sum(axis=0) - columns[every, every] + cross
                    - f(out + left[u]) + f(out) - f(into + right[u]) + f(into))
            new = 1 + int(np.argmax(gain[1:]))
            new = new if gain[new] > gain[old] + 1e-6 else old
            table[new] += a
            table[:, new] += b
            table[new, new] += own[u]
            out[new] += left[u]
            into[new] += right[u]
            if new != old:
                moved += 1
                member[u] = new
                after[:, old] -= pairs[:, u]
                after[:, new] += pairs[:, u]
                before[:, old] -= pairs[u]
                before[:, new] += pairs[u]
        if not moved:
            break
    return member


def growth(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def likelihood(table: np.ndarray) -> float:
    """The part of the corpus' log likelihood that depends on the classes."""
    return float(growth(table).sum() - growth(table.sum(axis=0)).sum() - growth(table.sum(axis=1)).sum())


def best_classes(word: np.ndarray, side: np.ndarray, count: np.ndarray, own: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The class where each word raises the likelihood most, if all others stay in theirs.

    A record says that the word (an index of ``own``, ascending) has ``count`` neighbours on a
    ``side``: the class that follows it or, plus CLASSES, the class before it. ``table`` counts
    the steps between classes. Words without records keep their class.
    """
    beside = np.concatenate([table.T, table]).astype(np.float64)
    out, into = table.sum(axis=1).astype(np.float64), table.sum(axis=0).astype(np.float64)
    best = own.copy()
    start = np.flatnonzero(np.diff(word, prepend=-1))
    ends = np.append(start[1:], len(word))
    for at in range(0, len(start), 2048):
        first, end = start[at:at + 2048], ends[at:at + 2048]
        some = slice(first[0], end[-1])
        old, rows = own[word[first]].astype(np.int64), np.arange(len(first))
        kind, which = np.unique(side[some] + (count[some] << 7), return_inverse=True)
        now, more = beside[kind & 127], (kind >> 7)[:, None]
        gain = np.add.reduceat((growth(now + more) - growth(now))[which], first - first[0], axis=0)
        n = np.add.reduceat(np.where(side[some] < CLASSES, count[some], 0), first - first[0])
        gain -= growth(out + n[:, None]) - growth(out) + growth(into + n[:, None]) - growth(into)
        # What the word's own class would lose without it.
        now = beside[side[some], own[word[some]]]
        gain[rows, old] = (np.add.reduceat(growth(now) - growth(now - count[some]), first - first[0])
                           - growth(out[old]) + growth(out[old] - n) - growth(into[old]) + growth(into[old] - n))
        # Words look at the classes from different ones on, so that equal chances spread them.
        classes = 1 + (np.arange(CLASSES - 1) + word[first][:, None]) % (CLASSES - 1)
        new = classes[rows, np.argmax(np.take_along_axis(gain, classes, axis=1), axis=1)]
        best[word[first]] = np.where(gain[rows, new] > gain[rows, old] + 1e-6, new, old)
    return best


def told(row: dict, own: np.ndarray, groups: int, turn: int) -> pa.RecordBatch:
    """What a part tells the groups of its words, whose classes are ``own``.

    Words take turns: neighbours that all move at once would miss each other.
    """
    words, line = np.frombuffer(row["words"], dtype="<u8"), opened(row["line"], "<i4")
    member = np.r_[0, own].astype(np.int64)[line]
    steps = np.bincount(member[:-1] * CLASSES + member[1:], minlength=CLASSES**2)
    here = np.flatnonzero(np.r_[False, in_turn(words, turn)][line])
    number = (line[here].astype(np.int64) - 1) * 2 * CLASSES
    cells = np.sort(np.concatenate([number + member[here + 1], number + CLASSES + member[here - 1]]))
    first = np.flatnonzero(np.diff(cells, prepend=-1))
    counts, cells = np.diff(first, append=len(cells)), cells[first]
    rows = []
    for group, at in by_group(words, groups):
        a, b = np.searchsorted(cells, [at.start * 2 * CLASSES, at.stop * 2 * CLASSES])
        rows.append((group, row["part"], words[at].tobytes(), squeezed(own[at].astype(np.uint8)),
                     squeezed(np.diff(cells[a:b], prepend=at.start * 2 * CLASSES).astype("<u4")),
                     squeezed(counts[a:b].astype("<u4")), None))
    rows.append((-1, row["part"], None, None, None, None, steps.tobytes()))
    kinds = [pa.int32(), pa.int64(), *[pa.binary()] * 5]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                      names=["group", "part", "words", "own", "cells", "counts", "steps"])


def in_turn(words: np.ndarray, turn: int) -> np.ndarray:
    return (words >> np.uint64(40)) % np.uint64(2) == turn % 2


def class_steps(rows: DataFrame) -> np.ndarray:
    """How often each class follows each other one."""
    def add(batches):
        total = np.zeros(CLASSES**2, dtype=np.int64)
        for row in rows_of(batches):
            total += np.frombuffer(row["steps"], dtype=np.int64)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["step", "n"])

    return summed(rows.where("`group` < 0").select("steps").mapInArrow(add, "step long, n long"), CLASSES**2).reshape(CLASSES, CLASSES)


def summed(rows: DataFrame, size: int) -> np.ndarray:
    """The sums of ``n`` for each ``step`` below ``size``."""
    total = np.zeros(size, dtype=np.int64)
    for r in rows.groupBy("step").agg(F.sum("n").alias("n")).collect():
        total[r.step] = r.n
    return total


def exchange_words(parts: DataFrame, units: Units, member: np.ndarray, groups: int) -> tuple[DataFrame, np.ndarray]:
    """Moves every word of ``parts`` by itself, from the class of its unit on.

    Returns what the parts told last (with ``group, words, own``) and the steps between
    classes. Ends when a pass no longer raises the likelihood; such a pass is not kept.
    """
    shared = parts.sparkSession.sparkContext.broadcast((units, member))
    # Dealt once: every pass brings the words' classes to where the parts are.
    texts = (parts.select("part", "words", "line")
             .repartition(int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions")), "part").persist(StorageLevel.DISK_ONLY))

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        u, of = shared.value
        for row in rows_of(batches):
            yield told(row, of[u.of(np.frombuffer(row["words"], dtype="<u8"))], groups, 0)

    def choose(table: np.ndarray):
        def run(rows: pa.Table) -> pa.Table:
            rows = rows.to_pylist()
            sizes = [len(r["words"]) // 8 for r in rows]
            _, first, word = np.unique(np.concatenate([np.frombuffer(r["words"], dtype="<u8") for r in rows]),
                                       return_index=True, return_inverse=True)
            own = np.concatenate([opened(r["own"], "u1") for r in rows])[first]
            cells, at = [], 0
            for r, size in zip(rows, sizes):
                cell = np.cumsum(opened(r["cells"], "<u4"), dtype=np.int64)
                cells.append(word[at:at + size][cell // (2 * CLASSES)] * 2 * CLASSES + cell % (2 * CLASSES))
                at += size
            cells, counts = np.concatenate(cells), np.concatenate([opened(r["counts"], "<u4") for r in rows]).astype(np.int64)
            order = np.argsort(cells, kind="stable")
            cells, counts = cells[order], counts[order]
            start = np.flatnonzero(np.diff(cells, prepend=-1))
            cells, counts = cells[start], np.add.reduceat(counts, start) if len(start) else counts
            new = best_classes(cells // (2 * CLASSES), cells % (2 * CLASSES), counts, own, table)[word]
            return pa.table({"part": pa.array([r["part"] for r in rows], pa.int64()), "group": pa.array([r["group"] for r in rows], pa.int32()),
                             "own": pa.array([squeezed(x) for x in np.split(new, np.cumsum(sizes)[:-1])], pa.binary())})
        return run

    def go_on(turn: int):
        def run(part: pa.Table, answers: pa.Table) -> pa.Table:
            return pa.Table.from_batches([told(part.to_pylist()[0], in_order(answers, "own", "u1"), groups, turn)])
        return run

    spark = parts.sparkSession

    def kept(rows: DataFrame) -> tuple[str, DataFrame]:
        path = work_path(spark, "class-neighbours")
        rows.write.parquet(path)
        return path, spark.read.schema(TOLD).parquet(path)

    def drop(path: str) -> None:
        """Removes a folder that ``kept`` made, and lets Spark clear the shuffles of past passes."""
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        spark.sparkContext._jvm.System.gc()

    path, now = kept(texts.mapInArrow(begin, TOLD))
    table = class_steps(now)
    for turn in range(1, PASSES + 1):
        answers = now.where("`group` >= 0").drop("steps").groupBy("group").applyInArrow(choose(table), "part long, group int, own binary")
        next_path, then = kept(texts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(go_on(turn), TOLD))
        steps = class_steps(then)
        if likelihood(steps) <= likelihood(table):
            drop(next_path)
            break
        drop(path)
        path, now, table = next_path, then, steps
    texts.unpersist()
    return now.where("`group` >= 0").select("group", "words", "own"), table


def in_order(answers: pa.Table, column: str, kind: str) -> np.ndarray:
    """What the groups answered for all words of a part, in the order of its list."""
    rows = sorted(answers.select(["group", column]).to_pylist(), key=lambda r: r["group"])
    return np.concatenate([np.empty(0, kind), *(opened(r[column], kind) for r in rows)])


class ClassModel:
    """The steps between classes, their sizes, and the class of unknown words by their ending."""

    def __init__(self, table: np.ndarray, endings: np.ndarray, ends: int, tokens: int):
        distinct = endings.sum(axis=0)
        distinct[0] += ends > 0  # the end of a text is a token too
        size = table.sum(axis=0)
        share = (size + SMOOTHING) / (size + SMOOTHING).sum()
        self.step = np.log10((table + share) / (table.sum(axis=1, keepdims=True) + 1))
        self.room = np.log10(size + SMOOTHING * (distinct + 1))
        self.ends, self.tokens = ends, tokens
        self.all_room = float(np.log10(tokens + SMOOTHING * (distinct.sum() + 1)))
        usual = 1 + np.argmax(distinct[1:])
        self.unknown = np.where(endings.any(axis=1), np.argmax(endings, axis=1), usual).astype(np.uint8)


def classes_by_ending(counts: DataFrame) -> np.ndarray:
    """How many different words with each ending each class holds."""
    def count(batches):
        total = np.zeros(ENDINGS * CLASSES, dtype=np.int64)
        for row in rows_of(batches):
            ending = np.frombuffer(row["words"], dtype=WORDS)["word"] & np.uint64(ENDINGS - 1)
            total += np.bincount(ending.astype(np.int64) * CLASSES + np.frombuffer(row["own"], dtype="u1"), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["step", "n"])

    return summed(counts.select("words", "own").mapInArrow(count, "step long, n long"), ENDINGS * CLASSES).reshape(ENDINGS, CLASSES)


def train_class_model(documents: DataFrame, groups: int) -> tuple[ClassModel, DataFrame]:
    """The model of ``documents`` (``doc_id, text``), and the stored counts and classes of all words."""
    parts = stored(encoded(documents, groups), "training-texts")
    ends = parts.agg(F.sum(F.size("doc_ids"))).first()[0] or 0
    counts = stored(word_counts(parts, groups), "word-counts")
    tokens = (counts.agg(F.sum("tokens")).first()[0] or 0) + ends
    units = Units(frequent(counts, tokens / UNIT_SHARE))
    last, table = exchange_words(parts, units, exchange(unit_pairs(parts, units)), groups)

    def classed(known: pa.Table, rows: pa.Table) -> pa.Table:
        """Both sides hold the same words."""
        _, first = np.unique(np.concatenate([np.frombuffer(w.as_py(), dtype="<u8") for w in rows.column("words")]), return_index=True)
        own = np.concatenate([opened(x.as_py(), "u1") for x in rows.column("own")])[first]
        return pa.table({"group": known.column("group"), "words": known.column("words"), "own": pa.array([own.tobytes()], pa.binary())})

    counts = stored(counts.select("group", "words").groupBy("group").cogroup(last.groupBy("group"))
                    .applyInArrow(classed, "group int, words binary, own binary"), "word-classes")
    return ClassModel(table, classes_by_ending(counts), ends, tokens), counts


def score_texts(documents: DataFrame, model: ClassModel, counts: DataFrame, groups: int) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` of every whole text.

    Scores are log10 probabilities: ``base_score`` by word frequency alone, ``score`` by the
    class model. Every row is scored by itself, also where ids repeat or are missing; null and
    empty texts consist of their end.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    parts = stored(encoded(documents, groups), "texts-to-score")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            words = np.frombuffer(row["words"], dtype="<u8")
            rows = [(g, words[at].tobytes()) for g, at in by_group(words, groups)]
            yield pa.RecordBatch.from_arrays([pa.array([g for g, _ in rows], pa.int32()), pa.array([row["part"]] * len(rows), pa.int64()),
                                              pa.array([w for _, w in rows], pa.binary())], names=["group", "part", "words"])

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        words, m = records(known, "words", WORDS), shared.value
        own = np.concatenate([np.empty(0, "u1"), *(np.frombuffer(x.as_py(), dtype="u1") for x in known.column("own"))])
        found = []
        for row in asked.to_pylist():
            wanted = np.frombuffer(row["words"], dtype="<u8")
            count, member = np.zeros(len(wanted), dtype="<i8"), m.unknown[(wanted & np.uint64(ENDINGS - 1)).astype(np.int64)]
            if len(words):
                at = np.minimum(np.searchsorted(words["word"], wanted), len(words) - 1)
                here = words["word"][at] == wanted
                count, member = np.where(here, words["count"][at], count), np.where(here, own[at], member)
            found.append((row["part"], row["group"], squeezed(count), squeezed(member)))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 4, (pa.int64(), pa.int32(), pa.binary(), pa.binary()))],
                        names=["part", "group", "counts", "own"])

    def score(part: pa.Table, answers: pa.Table) -> pa.Table:
        m, line = shared.value, opened(part.column("line")[0].as_py(), "<i4")
        count = np.r_[m.ends, in_order(answers, "counts", "<i8")]
        member = np.r_[0, in_order(answers, "own", "u1")].astype(np.int64)[line]
        text, line = np.cumsum(line[:-1] == 0) - 1, line[1:]
        size = np.bincount(text)
        logs = np.bincount(text, np.log10(count + SMOOTHING)[line])
        steps = np.bincount(text, m.step[member[:-1], member[1:]] - m.room[member[1:]])
        return pa.table({"doc_id": part.column("doc_ids").combine_chunks().flatten(), "n_tokens": size,
                         "n_known": np.bincount(text, (count > 0)[line]).astype(np.int64),
                         "base_score": logs - size * m.all_room, "score": logs + steps})

    answers = (parts.select("part", "words").mapInArrow(ask, "group int, part long, words binary").groupBy("group")
               .cogroup(counts.groupBy("group")).applyInArrow(answer, "part long, group int, counts binary, own binary"))
    return (parts.select("part", "doc_ids", "line").groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(score, SCORES))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents under a model that never saw the held-out tenth of them."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = int(size // GROUP_BYTES) + 1
    model, counts = train_class_model(documents.where(~held_out), groups)
    return score_texts(documents, model, counts, groups).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
