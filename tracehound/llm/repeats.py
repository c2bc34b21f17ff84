"""Remove passages that repeat earlier text, found by difference-cover anchors.

A passage is a window of consecutive words. Hashing every window of the corpus would move more
data than the texts themselves. Instead, short anchors are hashed only at word positions that
lie in a difference cover: whatever the positions of two equal windows, some anchor inside
them starts at a covered position in both. Anchors that occur twice mark the places where
windows can repeat; only windows around those are hashed in full and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracehound.llm.word_hashes import WordHashes, scramble
from tracehound.llm.words import text_parts
from tracehound.session import stored
from tracehound.sources.tables import read_table

#: Words in a window. Every difference modulo PERIOD is one of two numbers in COVER, so two
#: equal windows share an anchor of ANCHOR words that starts less than PERIOD words inside.
WINDOW, PERIOD, COVER = 20, 13, (0, 1, 3, 9)
ANCHOR = WINDOW - PERIOD + 1
#: Bytes of text for each group in which hashes meet.
GROUP_BYTES = 32 << 20

#: Where a hash occurs: a document (its id and, as ids may repeat, a key) and a word.
ANCHORS = np.dtype([("doc", "<i8"), ("key", "<i8"), ("place", "<i4"), ("hash", "<u4")])
WINDOWS = np.dtype([("doc", "<i8"), ("key", "<i8"), ("place", "<i4"), ("hash", "<u8"), ("check", "<u2")])
PLACED = np.dtype([("doc", "<i8"), ("key", "<i8"), ("place", "<i4")])
SPOTS = "group int, known boolean, spots binary"
PLACES = "doc_id long, key long, places array<int>"


def packed(spots: np.ndarray) -> bytes:
    """Spots on their way to another task, a third to half the size: by column, places as steps."""
    columns = [np.diff(spots[n], prepend=spots[n].dtype.type(0)) if n in ("doc", "place") else spots[n]
               for n in spots.dtype.names]
    planes = [np.ascontiguousarray(c).view(np.uint8).reshape(len(spots), -1).T.tobytes() for c in columns]
    return zstandard.compress(b"".join(planes), 1)


def unpacked(data: bytes, kind: np.dtype) -> np.ndarray:
    data = np.frombuffer(zstandard.decompress(data), dtype=np.uint8)
    spots, at = np.empty(len(data) // kind.itemsize, dtype=kind), 0
    for name in kind.names:
        size = kind[name].itemsize * len(spots)
        column = np.ascontiguousarray(data[at:at + size].reshape(-1, len(spots)).T).view(kind[name]).ravel()
        spots[name] = np.cumsum(column, dtype=kind[name]) if name in ("doc", "place") else column
        at += size
    return spots


def compare(spots: np.ndarray, earlier: bool) -> tuple[np.ndarray, np.ndarray]:
    """Which spots repeat another (with ``earlier``: an earlier one), and the first of each hash.

    Equal rows of the input are one document listed twice: they do not repeat each other.
    """
    hashes = [n for n in spots.dtype.names if n in ("hash", "check")]
    order = np.lexsort([spots[n] for n in ("place", "key", "doc", *hashes)])
    ordered = spots[order]
    new = np.ones(len(spots), dtype=bool)
    new[1:] = np.any([ordered[n][1:] != ordered[n][:-1] for n in hashes], axis=0)
    head = np.flatnonzero(new)
    apart = np.any([ordered[n] != ordered[n][head][np.cumsum(new) - 1] for n in ("doc", "key", "place")], axis=0)
    if not earlier and len(spots):
        apart = np.logical_or.reduceat(apart, head)[np.cumsum(new) - 1]
    repeated, first = np.zeros(len(spots), dtype=bool), np.zeros(len(spots), dtype=bool)
    repeated[order], first[order] = apart, new
    return repeated, first


def spread(spots: np.ndarray, groups: int, earlier: bool) -> pa.RecordBatch:
    """Rows that take the spots of one part of the input to the groups of their hashes.

    What repeats within the part is known already; of each hash only the first spot travels
    on. A passage that a third of all documents share thus reaches its group once for a part.
    """
    repeated, first = compare(spots, earlier)
    known, open_ = spots[repeated], spots[first]
    group = scramble(open_["hash"].astype(np.uint64)) % np.uint64(groups)
    order = np.argsort(group, kind="stable")
    cuts = np.flatnonzero(np.diff(group[order])) + 1
    parts = [x for x in np.split(open_[order], cuts) if len(x)]
    names = [int(g) for g in group[order][np.r_[0, cuts]]] if parts else []
    own = [int(known["doc"][0]) % groups] if len(known) else []
    return pa.RecordBatch.from_arrays([
        pa.array(own + names, pa.int32()), pa.array([True] * len(own) + [False] * len(names)),
        pa.array([packed(x) for x in ([known] if own else []) + parts], pa.binary())], names=["group", "known", "spots"])


def runs(spots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spots in order of their documents, and where each document's begin."""
    spots = spots[np.lexsort([spots["place"], spots["key"], spots["doc"]])]
    return spots, np.flatnonzero(np.r_[True, (np.diff(spots["doc"]) != 0) | (np.diff(spots["key"]) != 0)][:len(spots)])


def meet(spots: DataFrame, kind: np.dtype, groups: int, earlier: bool) -> DataFrame:
    """``doc_id, key, places``: the repeated places, one row for each document that has any.

    Finds go back by groups of documents, not one by one: a document's places come from many
    groups of hashes, and a row for each of these would outnumber the documents by far.
    """
    def join(table: pa.Table) -> pa.Table:
        rows = table.select(["known", "spots"]).to_pylist()
        known, open_ = (np.concatenate([np.empty(0, kind), *(unpacked(r["spots"], kind) for r in rows if r["known"] == k)]) for k in (True, False))
        found = np.concatenate([x[[*PLACED.names]].astype(PLACED) for x in (known, open_[compare(open_, earlier)[0]])])
        home = scramble(found["doc"].astype(np.uint64) * np.uint64(31) + found["key"].astype(np.uint64)) % np.uint64(groups)
        order = np.lexsort([found["place"], found["key"], found["doc"], home])
        found, home = found[order], home[order]
        parts = np.split(found, np.flatnonzero(np.diff(home)) + 1) if len(found) else []
        return pa.table({"home": pa.array(np.unique(home).astype(np.int32)), "found": pa.array([packed(x) for x in parts], pa.binary())})

    def gather(table: pa.Table) -> pa.Table:
        found, start = runs(np.concatenate([unpacked(x.as_py(), PLACED) for x in table.column("found")]))
        places = pa.ListArray.from_arrays(np.r_[start, len(found)].astype(np.int32), np.ascontiguousarray(found["place"]))
        return pa.table({"doc_id": np.ascontiguousarray(found["doc"][start]), "key": np.ascontiguousarray(found["key"][start]),
                         "places": places})

    return (spots.groupBy("group").applyInArrow(join, "home int, found binary")
            .groupBy("home").applyInArrow(gather, PLACES))


def anchors_of(groups: int):
    """Spots of the anchors at covered positions."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, covered = WordHashes(), np.isin(np.arange(PERIOD), COVER)
        for part, texts in text_parts(batches):
            hashes.read(texts)
            fits = hashes.at + ANCHOR <= hashes.count[hashes.text]
            word = np.flatnonzero(covered[hashes.at % PERIOD] & fits & (hashes.count[hashes.text] >= WINDOW))
            yield spread(spots_at(part, hashes, word, ANCHORS, hashes.window(word, ANCHOR)), groups, earlier=False)
    return run


def windows_of(groups: int):
    """Spots of the windows around repeated anchors, whose places each document brings along."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for part, texts in text_parts(batches):
            hashes.read(texts)
            lists = part.column("places")
            anchor = lists.flatten().to_numpy().astype(np.int64)
            text = np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy())
            first = np.cumsum(hashes.count) - hashes.count
            low = np.maximum(anchor - (WINDOW - ANCHOR), 0)
            high = np.minimum(anchor, hashes.count[text] - WINDOW) + 1
            # Stretches of possible starts, merged by counting how many are open at each word.
            edge = np.zeros(len(hashes.words) + 1, dtype=np.int64)
            np.add.at(edge, (first[text] + low)[low < high], 1)
            np.add.at(edge, (first[text] + high)[low < high], -1)
            word = np.flatnonzero(np.cumsum(edge)[:-1] > 0)
            spots = spots_at(part, hashes, word, WINDOWS, hashes.window(word, WINDOW))
            spots["check"] = hashes.check(word, WINDOW).astype(WINDOWS["check"])
            yield spread(spots, groups, earlier=True)
    return run


def spots_at(part: pa.RecordBatch, hashes: WordHashes, word: np.ndarray, kind: np.dtype, found: np.ndarray) -> np.ndarray:
    spots = np.empty(len(word), dtype=kind)
    text = hashes.text[word]
    spots["doc"] = part.column("doc_id").to_numpy()[text]
    spots["key"] = part.column("key").to_numpy()[text]
    spots["place"], spots["hash"] = hashes.at[word], found.astype(kind["hash"])
    return spots


def without_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: every text without the passages seen before.

    A word goes if some window that covers it also starts earlier: in a document with a smaller
    ``doc_id`` (null last), or further up in the same one. Windows are judged on the texts as
    they come in. ``kept`` joins the other words by single spaces. Documents that share an id
    are ordered by their texts' hashes; rows with equal id and text are one document listed
    twice and get the same result. Each row without an id is a document of its own, in the
    order of the table. Null and empty texts have no words.
    """
    key = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()).otherwise(F.xxhash64("text"))
    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc_id"), key.alias("key"), "text")
    size, unnamed = documents.agg(F.sum(F.octet_length("text")), F.count_if(F.col("doc_id").isNull())).first()
    if unnamed:  # row numbers must be the same each time the texts are read
        rows = stored(rows, "numbered-texts")
    groups = int((size or 0) // GROUP_BYTES) + 1
    anchors = meet(rows.mapInArrow(anchors_of(groups), SPOTS), ANCHORS, groups, earlier=False)
    # Both joins deal the same columns of the texts by the same keys, so one shuffle serves both.
    near = rows.join(anchors, ["doc_id", "key"])
    repeated = meet(near.mapInArrow(windows_of(groups), SPOTS), WINDOWS, groups, earlier=True)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_parts(batches):
            counts, removed, kept = [], [], []
            for text, places in zip(texts, part.column("places")):
                words = text.split()
                counts.append(len(words))
                if places.is_valid:
                    edge = np.zeros(len(words) + 1, dtype=np.int64)
                    start = np.unique(places.values.to_numpy())
                    edge[start] += 1
                    edge[start + WINDOW] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edge)[:-1] == 0).tolist()]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(kept, pa.binary()).cast(pa.string())],
                                             names=["doc_id", "n_words", "n_removed", "kept"])

    return (rows.join(repeated, ["doc_id", "key"], "left")
            .select(F.when(F.col("doc_id") < 2**63 - 1, F.col("doc_id")).alias("id"), "text", "places")
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left."""
    return without_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
