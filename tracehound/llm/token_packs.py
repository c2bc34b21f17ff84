"""Token ids as compressed packs of documents with one shared dictionary.

A folder of packs holds three Parquet datasets. ``dictionary`` is a zstandard dictionary
trained on the corpus' own id arrays, which makes short documents compress well one by one.
``packs`` has a row for some hundred documents in id order: every document's ids (unsigned
32-bit, little-endian) as a frame of its own, the frames' offsets, and the dictionary's hash.
``parts`` counts the ids in each part of the sorted corpus. A reader finds a document by the
packs' id range and decompresses its frame alone.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tracehound.llm.words import hashed_sample, text_or_empty, text_parts
from tracehound.session import work_path
from tracehound.sources.tables import read_table

#: Documents and compressed bytes after which a pack is closed.
PACK_DOCUMENTS, PACK_BYTES = 256, 4 << 20
#: The dictionary's size, and about how many documents it is trained on.
DICTIONARY_BYTES, TRAINED_ON = 64 << 10, 1000
#: Word encodings that a process remembers, and bytes of text that it encodes at a time.
REMEMBERED, ENCODED_BYTES = 300_000, 2 << 20

PACK_FIELDS = ("part int, pack int, first_id long, last_id long, start long, n_ids long, doc_ids array<long>, "
               "offsets array<long>, frames binary, dictionary_hash string")


#: Where a text may always be cut: at a single space between two visible characters.
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")

#: Pieces, as cut at spaces and before line breaks, that are empty or have a blank at an end.
BLANK_END = r"^$|[\t-\r\x1c-\x1f\x85\p{Z}]$|^\n[\t-\r\x1c-\x1f\x85\p{Z}]|^[\t\v-\r\x1c-\x1f\x85\p{Z}]"
#: The letter that stands for a space in a byte-level vocabulary.
SPACE_LETTER = "\u0120"


class WordEncoder:
    """Encodes texts as a byte-level tokenizer does, remembering the ids of words seen before.

    Such a tokenizer splits a text into words, each with the space before it, and encodes them
    one by one. Pieces that begin at a lone space or line break therefore have ids of their
    own, and so do letters and the commas and full stops that follow them.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}  # pieces without the space before them
        vocabulary = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(vocabulary.values()) + 1, dtype=bool)  # ids that begin with a space
        self.spaced[[i for token, i in vocabulary.items() if token.startswith(SPACE_LETTER)]] = True

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as unsigned 32-bit integers, little-endian.

        Texts are cut and their pieces numbered by Arrow, so Python meets each distinct piece
        once; the pieces' ids are then laid out in the order of the texts.
        """
        cut = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " \n"), " ")
        cut = cut.combine_chunks() if isinstance(cut, pa.ChunkedArray) else cut
        ends = cut.offsets.to_numpy()
        numbered = cut.flatten().dictionary_encode()
        piece, names = numbered.indices.to_numpy(), numbered.dictionary
        inner = np.ones(len(piece), bool)
        inner[ends[:-1]] = False
        blank = pc.match_substring_regex(names, BLANK_END).to_numpy(zero_copy_only=False)
        plain = (np.bincount(piece[inner], minlength=len(names)) > 0) & ~blank
        # Runs of blanks: these texts are cut at lone spaces only.
        odd = np.unique(np.searchsorted(ends, np.flatnonzero(blank[piece] & inner), side="right") - 1)
        split = {i: LONE_SPACE.split(texts[i]) for i in odd.tolist()}
        words = names.filter(pa.array(plain)).to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = set(words).union(*(pieces[1:] for pieces in split.values())).difference(self.known)
        self._learn(new)
        known = self.known
        firsts = names.take(pa.array(piece[ends[:-1]])).to_pylist()
        firsts = self._encode_each([split[i][0] if i in split else first for i, first in enumerate(firsts)])
        table = [*map(known.__getitem__, words), b"", *firsts]
        number = np.full(len(names), len(words))
        number[plain] = np.arange(len(words))
        piece = number[piece]
        piece[ends[:-1]] = len(words) + 1 + np.arange(len(texts))
        made = self._laid_out(table, piece, ends)
        for i, (_, *pieces) in split.items():
            made[i] = b"".join([firsts[i], *map(known.__getitem__, pieces)])
        for p in new:
            if len(p) > 40:
                del known[p]
        return made

    @staticmethod
    def _laid_out(table: list[bytes], piece: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """The ids of the pieces, whose ids are listed in ``table``, joined for each text."""
        ids, size = np.frombuffer(b"".join(table), "<u4"), np.fromiter(map(len, table), np.int64, len(table)) // 4
        start, many = (np.cumsum(size) - size)[piece], size[piece]
        before = np.append(0, np.cumsum(many))
        joined = ids[np.repeat(start - before[:-1], many) + np.arange(before[-1])].tobytes()
        cuts = (4 * before[ends]).tolist()
        return [joined[a:b] for a, b in zip(cuts, cuts[1:])]

    def _learn(self, new: set[str]) -> None:
        known = self.known
        stems = {p: p.rstrip(",.") for p in new}
        words = [w for w in {w for w in stems.values() if w.isalpha()} if w not in known]
        known.update(zip(words, self._encode_words(words)))
        other = [p for p, w in stems.items() if not w.isalpha()]
        known.update(zip(other, self._encode_each([p if p[0] == "\n" else f" {p}" for p in other])))
        ends = {p: p[len(w):] for p, w in stems.items() if w != p and w.isalpha()}
        tails = list(set(ends.values()))
        tail_ids = dict(zip(tails, self._encode_each(tails)))
        known.update((p, known[stems[p]] + tail_ids[end]) for p, end in ends.items())

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of words of letters with a space before each, encoded many at a time."""
        lines = [" " + " ".join(words[i:i + 100]) for i in range(0, len(words), 100)]
        ids = np.frombuffer(b"".join(self._encode_each(lines)), "<u4")
        starts = (4 * np.flatnonzero(self.spaced[ids])).tolist()
        joined = ids.tobytes()
        return [joined[a:b] for a, b in zip(starts, [*starts[1:], len(joined)])]


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> WordEncoder:
    """The process' encoder: a worker's later tasks go on with the words it has met."""
    return WordEncoder(definition)


def trained_dictionary(documents: DataFrame, definition: str) -> bytes:
    """A zstandard dictionary for the id arrays of short documents of this corpus, trained in one task."""
    texts = hashed_sample(documents, "doc_id", TRAINED_ON).where("length(text) BETWEEN 1 AND 20000").limit(2 * TRAINED_ON)
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = encoder_of(shared.value)
        samples = [ids for _, some in text_parts(batches, ENCODED_BYTES) for ids in encoder.encode([t.decode() for t in some])]
        try:
            content = zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
        except (zstandard.ZstdError, ValueError):  # too few samples to learn from: they are the dictionary
            content = b"".join(samples)[-DICTIONARY_BYTES:].ljust(8, b"\0")
        yield pa.RecordBatch.from_pydict({"content": pa.array([content], pa.binary())})

    trained = texts.select("text").coalesce(1).mapInArrow(train, "content binary").first()
    return bytes(trained.content) if trained else bytes(8)  # an empty table may start no task


def dictionary_of(content: bytes) -> zstandard.ZstdCompressionDict:
    return zstandard.ZstdCompressionDict(content)


def write_token_packs(documents: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every whole text, append ``end_id`` to each, and write packs in ``doc_id`` order.

    Null texts count as empty and hold the end id only. Documents without an id come last;
    documents that share an id stand side by side, in the order of their texts' hashes. An
    empty table writes empty packs. ``path`` must not exist yet.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    content = trained_dictionary(rows, definition)
    digest = hashlib.sha256(content).hexdigest()
    spark.createDataFrame([(digest, content)], "dictionary_hash string, content binary").coalesce(1).write.parquet(f"{path}/dictionary")
    shared = spark.sparkContext.broadcast((definition, content))
    end = int(end_id).to_bytes(4, "little")

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = encoder_of(shared.value[0])
        squeeze = zstandard.ZstdCompressor(level=3, dict_data=dictionary_of(shared.value[1]), write_content_size=True)
        part, packs, start = TaskContext.get().partitionId(), 0, 0
        held: list[tuple[int | None, int, bytes]] = []  # id, number of token ids, frame

        def closed() -> pa.RecordBatch:
            names, sizes, frames = zip(*held)
            known = [n for n in names if n is not None]
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "pack": pa.array([packs], pa.int32()),
                "first_id": pa.array([min(known, default=None)], pa.int64()),
                "last_id": pa.array([max(known, default=None)], pa.int64()),
                "start": pa.array([start], pa.int64()), "n_ids": pa.array([sum(sizes)], pa.int64()),
                "doc_ids": pa.array([names], pa.list_(pa.int64())),
                "offsets": pa.array([np.cumsum([0, *map(len, frames)])], pa.list_(pa.int64())),
                "frames": pa.array([b"".join(frames)], pa.binary()), "dictionary_hash": pa.array([digest])})

        for batch in batches:
            for some, texts in text_parts([batch], ENCODED_BYTES):
                made = encoder.encode([t.decode() for t in texts])
                for name, ids in zip(some.column("doc_id").to_pylist(), made):
                    held.append((name, len(ids) // 4 + 1, squeeze.compress(ids + end)))
                    if len(held) == PACK_DOCUMENTS or sum(len(f) for *_, f in held) >= PACK_BYTES:
                        yield closed()
                        packs, start = packs + 1, start + sum(n for _, n, _ in held)
                        held.clear()
        if held:
            yield closed()

    (rows.repartitionByRange(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
     .sortWithinPartitions(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
     .mapInArrow(pack, PACK_FIELDS).write.parquet(f"{path}/packs"))
    (spark.read.parquet(f"{path}/packs").groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
     .coalesce(1).write.parquet(f"{path}/parts"))


def read_token_packs(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``doc_id, start, ids`` of every document, or of ``doc_ids`` only.

    ``start`` counts the ids of all documents before; ``ids`` are unsigned 32-bit integers,
    little-endian. For single documents only the packs that may hold them are read, and only
    their frames are decompressed.
    """
    dictionary = spark.read.parquet(f"{path}/dictionary").first()
    shared = spark.sparkContext.broadcast(bytes(dictionary.content))
    wanted = None if doc_ids is None else set(doc_ids)
    packs = spark.read.parquet(f"{path}/packs")
    if wanted is not None:
        packs = packs.where(F.array_max(F.filter(F.array(*map(F.lit, sorted(wanted))), lambda i: i <= F.col("last_id")))
                            >= F.col("first_id"))
    # One row for each part of the corpus, at most as many as the writer had tasks.
    parts = spark.read.parquet(f"{path}/parts").select("part", F.coalesce(F.sum("n_ids").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    placed = packs.join(F.broadcast(parts), "part").select(
        (F.col("before") + F.col("start")).alias("start"), "doc_ids", "offsets", "frames", "dictionary_hash")

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor(dict_data=dictionary_of(shared.value))
        for batch in batches:
            for row in range(batch.num_rows):
                start, names, offsets, frames, digest = (c[row].as_py() for c in batch.columns)
                if digest != dictionary.dictionary_hash:
                    raise ValueError(f"pack needs dictionary {digest}, not {dictionary.dictionary_hash}")
                found = []
                for name, a, b in zip(names, offsets, offsets[1:]):
                    if wanted is None or name in wanted:
                        found.append((name, start, expand.decompress(frames[a:b])))
                        start += len(found[-1][2]) // 4
                    else:
                        start += zstandard.frame_content_size(frames[a:b]) // 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found) if found else ([], [], []), (pa.int64(), pa.int64(), pa.binary()))],
                    names=["doc_id", "start", "ids"])

    return placed.mapInArrow(unpack, "doc_id long, start long, ids binary")


def encode_documents(documents: DataFrame, tokenizer_file: str | None = None, path: str | None = None) -> DataFrame:
    """Write the documents as token packs and read back where each lies and what it holds.

    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR
    names, ``path`` to a new folder below the session's checkpoint folder.
    """
    spark = documents.sparkSession
    path = path or work_path(spark, "token-packs")
    write_token_packs(documents, path, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2)
    return read_token_packs(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in the token packs of the whole corpus."""
    return encode_documents(read_table(spark, tables_dir, "documents"))
