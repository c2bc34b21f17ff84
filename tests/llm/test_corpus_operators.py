"""Each corpus operator against a brute-force version, on small made-up documents."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tracehound.llm import (
    class_lm, decontamination, exact_dedup, mixing, personal_data, repeats, sharding, simhash, token_packs, toxicity)
from tracehound.llm.components import connected_components
from tracehound.llm.words import text_parts
from tracehound.session import stored, work_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, `group` int"


def made_up_texts() -> list[str | None]:
    """Invented words: random texts, copies, shared passages, blanks, one long text."""
    rng = random.Random(7)
    words = [a + b for a in "ba ke li mo nu ra so ti".split() for b in "den fos gar hil jun kel".split()]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = text(30)
    texts = [text(rng.randrange(1, 80)) for _ in range(60)]
    texts += [f"{text(9)} {shared}\n{text(5)}" for _ in range(12)]
    texts += [texts[3], texts[3] + " ", texts[4].upper(), None, "", " \t\n", "É " + text(6000), "a  b\n\nc", "+1 (555) 010-9999"]
    return texts


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "xx", [None, "a", "b", "c"][i % 4 if i % 3 else 1], None, "clash", 1) for i, t in enumerate(made_up_texts())]
    rows += [(None, "no id here", None, None, 1, None, None), rows[5]]  # no id; a repeated row
    return stored(spark.createDataFrame(rows, SCHEMA).repartition(3), "made-up-documents")


@pytest.fixture(scope="module")
def texts():
    return {**dict(enumerate(made_up_texts())), None: "no id here"}


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(40)] + [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)]
    root = {}
    find = lambda x: x if root.setdefault(x, x) == x else find(root[x])
    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert all(got.get(n, n) == find(n) for n in root)


def test_near_duplicates(documents, texts, nothing):
    def plain(text):
        words = (text or "").encode().lower().split()
        grams = [b" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: plain(t) for i, t in texts.items()}
    component = {i: i for i in prints}
    for _ in prints:  # until labels no longer spread
        component = {i: min((component[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4 and component[j] is not None),
                            default=None) for i in prints}
    rows = simhash.near_duplicates(documents).collect()
    assert len(rows) == len(texts) + 1
    assert all((r.fingerprint % 2**64, r.component_id) == (prints[r.doc_id], component[r.doc_id]) for r in rows)
    kept = simhash.without_near_duplicates(documents)
    assert kept.columns == documents.columns and kept.count() == len(set(component.values()))
    assert simhash.near_duplicates(nothing).count() == 0


def test_near_duplicates_keep_different_texts_whose_ids_clash_or_lack(spark):
    rng = random.Random(8)  # invented words
    text = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(50)) for _ in range(12)]
    rows = [(None, t) for t in text[:8]] + [(None, text[0]), (1, text[8]), (2, text[8]), (2, text[9]), (2, text[10]), (3, text[11])]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in kept) == sorted(text) and (1, text[8]) in kept


def test_trie_join_finds_what_comparing_all_pairs_finds():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 40, dtype=np.uint64)
    values = np.unique(np.concatenate([centres ^ np.uint64(1 << b) ^ np.uint64(1 << c) for b, c in rng.integers(0, 60, (30, 2)).tolist()]))
    want = simhash.Links(len(values))
    near = np.bitwise_count(values[:, None] ^ values) <= 4
    want.add(*np.nonzero(near))
    assert (simhash.join_tries(values, np.zeros(len(values), int), 4) == want.root).all()


def test_links_over_all_pairs_of_bit_ranges(spark, monkeypatch):
    rng = np.random.default_rng(9)
    centres = rng.integers(0, 2**64, 60, dtype=np.uint64)
    flips = [sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False)) for _ in range(400)]
    values = np.unique(np.concatenate([centres[rng.integers(0, 60, 400)] ^ np.array(flips, dtype=np.uint64), [np.uint64(0)]]))
    want = simhash.Links(len(values))
    want.add(*np.nonzero(np.bitwise_count(values[:, None] ^ values) <= 4))
    prints = stored(spark.createDataFrame([(v,) for v in values.view(np.int64).tolist()], "fingerprint long"), "made-up-fingerprints")
    for group in (50_000, 3):  # whole groups, and groups joined slice by slice
        monkeypatch.setattr(simhash, "GROUP", group)
        got = dict(simhash.with_components(prints).select("fingerprint", "component").collect())
        names = [got[v] for v in values.view(np.int64).tolist()]
        assert len(set(zip(names, want.root.tolist()))) == len(set(names)) == len(set(want.root.tolist()))


def test_language_model(documents, texts, nothing):
    model, counts = class_lm.train_class_model(documents, 2)
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in texts.items()}
    c = Counter(w for t in tokens.values() for w in t) + Counter(tokens[5])
    total = sum(c.values())
    rows = class_lm.score_texts(documents, model, counts, 2).collect()
    assert len(rows) == len(texts) + 1 and model.tokens == total
    for r in rows:
        base = sum(math.log10((c[w] + 0.1) / (total + 0.1 * (len(c) + 1))) for w in tokens[r.doc_id])
        assert r.n_tokens == r.n_known == len(tokens[r.doc_id]) and math.isclose(r.base_score, base, rel_tol=1e-9)
        assert r.score < 0
    model, counts = class_lm.train_class_model(nothing, 1)
    assert class_lm.score_texts(nothing, model, counts, 1).count() == 0


def test_rare_words_that_end_alike_get_different_classes(spark):
    # Invented words: half of them only follow "ka", the others only "lo".
    rng = random.Random(5)
    rows = [(i, " ".join(f"ka ka a{rng.randrange(500)}end lo b{rng.randrange(500)}end" for _ in range(40))) for i in range(50)]
    _, counts = class_lm.train_class_model(spark.createDataFrame(rows, "doc_id long, text string"), 1)
    own = {w: c for r in counts.collect() for w, c in zip(np.frombuffer(r.words, class_lm.WORDS)["word"].tolist(), r.own)}
    words = " ".join({w for _, t in rows for w in t.split() if w.endswith("end")}).encode()
    assert len({own[w] for w in class_lm.read_words(class_lm.WordHashes(), [words]).tolist()}) > 1


def test_words_move_to_the_class_that_their_neighbours_expect():
    table = np.zeros((class_lm.CLASSES,) * 2, dtype=np.int64)
    table[range(5, class_lm.CLASSES), range(5, class_lm.CLASSES)] = 1000  # no class is empty
    table[1, 3] = table[3, 1] = table[2, 4] = table[4, 2] = 1000
    word, side, count = np.array([0, 0, 1, 1]), np.array([1, class_lm.CLASSES + 1, 2, class_lm.CLASSES + 2]), np.array([2, 2, 2, 2])
    table[1, 4] = table[4, 1] = 2  # word 0 is in class 4 so far, word 1 already where it belongs
    assert class_lm.best_classes(word, side, count, np.array([4, 4]), table).tolist() == [3, 4]


def test_texts_without_ids_are_scored_one_by_one(spark):
    documents = spark.createDataFrame([(None, "ba ke"), (None, "ba ke"), (None, "li"), (4, "mo"), (4, "nu ra so")], "doc_id long, text string")
    model, counts = class_lm.train_class_model(documents, 1)
    rows = class_lm.score_texts(documents, model, counts, 1).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in rows) == [(0, 2), (0, 3), (0, 3), (4, 2), (4, 4)]


def test_exchange_separates_words_that_alternate():
    pairs = np.zeros((9, 9))
    pairs[1:5, 5:] = pairs[5:, 1:5] = 10  # two sets of words that only follow each other
    member = class_lm.exchange(pairs, classes=3)
    assert len(set(member[1:5])) == len(set(member[5:])) == 1 and member[1] != member[5]


def test_sharding(documents, texts, nothing):
    rows = sharding.assign_shards(documents.select("doc_id", "lang"), shards=7).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == len(texts) + 1 and max(sizes.values()) - min(sizes.values()) <= 1
    assert {s: sorted(r.slot for r in rows if r.shard == s) for s in sizes} == {s: list(range(n)) for s, n in sizes.items()}
    assert sorted(map(str, rows)) == sorted(map(str, sharding.assign_shards(documents.select("doc_id", "lang"), shards=7).collect()))
    assert sharding.assign_shards(nothing.select("doc_id")).count() == 0


def test_one_key_holding_most_rows_keeps_shards_even(spark):
    rows = spark.range(3000).selectExpr("if(id % 3 = 0, id, 7) AS doc_id", "id AS size")
    sizes = [r["count"] for r in sharding.assign_shards(rows).groupBy("shard").count().collect()]
    assert len(sizes) == 16 and max(sizes) - min(sizes) <= 1


def test_exact_duplicates(documents, texts, nothing):
    strip = lambda t: "".join((t or "").split(" ")).translate({ord(c): None for c in "\t\n\x0b\x0c\r"})
    rows = exact_dedup.exact_duplicates(documents).collect()
    groups = {}
    for r in rows:
        groups.setdefault(strip(texts[r.doc_id]), []).append(r)
    assert len(rows) == len(texts) + 1
    for same in groups.values():
        best = min(same, key=lambda r: (-len(texts[r.doc_id] or ""), r.doc_id is None, r.doc_id or 0))
        assert {(r.keep_id, r.group_size) for r in same} == {(best.doc_id, len(same))} and sum(r.kept for r in same) == 1
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_mixing(documents, texts, nothing):
    rows = stored(documents.selectExpr("monotonically_increasing_id() AS row", "doc_id", "source",
                                       r"CAST(regexp_count(text, '[^\\x20\\x09-\\x0D]+') AS long) AS size").fillna(0, ["size"]), "mix-test")
    uses, targets = mixing.schedule(rows)
    size, source = {r.row: r["size"] for r in rows.collect()}, {r.row: r.source for r in rows.collect()}
    taken, by_source = Counter(), Counter()
    for u in uses.collect():
        taken[u.row] += u.words
        by_source[source[u.row]] += u.words
    goals = {t.source: t for t in targets.collect()}
    assert all(taken[r] <= 3 * size[r] for r in taken)
    # Blocks of so small a mix are single words, and golden-ratio points stray by a few of them.
    assert all(abs(by_source[s] - t.target) <= 4 for s, t in goals.items())
    assert math.isclose(sum(t.target for t in goals.values()), sum(size.values()))
    assert all(t.target <= 3 * t.source_size for t in goals.values())
    mixed = mixing.mixed_documents(documents)
    assert mixed.columns == documents.columns
    assert sum(len(r.text.split()) for r in mixed.select("text").collect()) == sum(by_source.values())
    assert mixing.mixed_documents(nothing).count() == 0


def test_the_schedule_decides_what_the_mix_takes(spark, monkeypatch):
    rows = stored(spark.range(300).selectExpr("id AS row", "id AS doc_id", "concat('s', id % 3) AS source", "40L AS size"), "mix-slots")
    taken = lambda: {r.source: r.words for r in mixing.schedule(rows)[0].join(rows, "row").groupBy("source").agg(
        F.sum("words").alias("words")).collect()}
    assert {s: round(n / 2000) for s, n in taken().items()} == {"s0": 1, "s1": 2, "s2": 3}
    mixed = mixing.mixed_documents(rows.selectExpr("doc_id", "source", "repeat('word ', 40) AS text")).collect()
    for at in range(0, len(mixed) - 60, 60):  # every stretch of the mix holds the sources by weight
        assert abs(sum(r.source == "s2" for r in mixed[at:at + 60]) - 30) <= 6
    monkeypatch.setattr(mixing, "golden_point", lambda i: F.lit(0.1))
    assert taken() == {"s0": 12000}


def test_token_packs(spark, documents, texts, nothing):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, path = Tokenizer.from_file(file), work_path(spark, "packs")
    token_packs.write_token_packs(documents, path, file, 2)
    start = 0
    rows = sorted(token_packs.read_token_packs(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted([*range(len(texts) - 1), 5]) + [None]
    for r in rows:
        ids = tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    some = token_packs.read_token_packs(spark, path, [7, 20]).collect()
    assert {(r.doc_id, r.start) for r in some} == {(r.doc_id, r.start) for r in rows if r.doc_id in (7, 20)}
    assert token_packs.encode_documents(nothing).count() == 0


def test_the_session_process_encodes_nothing(spark, documents, monkeypatch):
    monkeypatch.setattr(token_packs, "WordEncoder", None)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        assert len(token_packs.trained_dictionary(documents, f.read())) >= 8


def test_texts_come_in_parts_of_the_given_size():
    batch = pa.RecordBatch.from_pydict({"text": ["abc", None, "defg", "h" * 20, "i"]})
    assert [texts for _, texts in text_parts([batch], 8)] == [[b"abc", b"", b"defg"], [b"h" * 20], [b"i"]]


def test_word_encoder_equals_the_tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = token_packs.WordEncoder(f.read())
    rng, bits = random.Random(4), ["a", "É", "日", "1", "½", " ", "  ", "\n", "\t", "'s", ".", "-", "<|endoftext|>", " The", "\x85", "😀"]
    made = ["".join(rng.choice(bits) for _ in range(rng.randrange(12))) for _ in range(5000)]
    want = [np.array(encoder.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in made]
    assert encoder.encode(made) == want


def test_personal_data(spark, nothing):
    # Made-up contacts: the second mention lacks the plus sign, the third number fails its check digit.
    rows = [(i, f"call +1 (555) 010-{i:04} or mail user{i}@example.com from 10.0.0.{i}") for i in range(200)]
    rows += [(900, "paid by 4111 1111 1111 1111 and 4111 1111 1111 1112"), (901, None), (902, "in 2024 we met 3 times")]
    found = {r.doc_id: r for r in personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"]).collect()}
    for i, text in rows[:200]:
        assert [text[s.start:s.end] for s in found[i].base] == [f"+1 (555) 010-{i:04}", f"user{i}@example.com", f"10.0.0.{i}"]
    assert [(s.start, s.kind, s.end) for s in found[900].base] == [(8, 2, 27)]
    assert not found[901].base and not found[902].base and not found[902].added
    assert personal_data.personal_data(nothing, ["doc_id"]).count() == 0


def test_similar_words_get_the_same_label():
    words = np.zeros(3, dtype=personal_data.WORDS)
    words["start"], words["end"], words["same"], words["label"] = [0, 100, 200], [9, 109, 209], [5, 5, 6], [4, 0, 0]
    even, alike = np.zeros((personal_data.SHAPES, 5)), np.where(np.eye(5), 3.0, -3.0)
    chance = personal_data.beliefs(words, np.zeros(3, int), (even, np.zeros((5, 5)), alike))
    assert chance[1].argmax() == 4 and chance[1, 4] > 0.9 and np.allclose(chance[2], 0.2)


def test_repeats(documents, texts, nothing):
    seen, want = set(), {}
    for i in sorted(texts, key=lambda i: (i is None, i or 0)):
        words = (texts[i] or "").encode().split()
        gone = np.zeros(len(words), bool)
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            gone[k:k + 20] |= window in seen
            seen.add(window)
        want[i] = (len(words), gone.sum(), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    rows = repeats.without_repeats(documents).collect()
    assert len(rows) == len(texts) + 1 and sum(r.n_removed > 0 for r in rows) >= 12
    assert all((r.n_words, r.n_removed, r.kept) == want[r.doc_id] for r in rows)
    assert repeats.without_repeats(nothing).count() == 0


def test_repeats_among_texts_without_ids(spark):
    text = " ".join(f"w{i}" for i in range(30))  # invented words
    rows = repeats.without_repeats(spark.createDataFrame([(None, text)] * 3 + [(None, "other")], "doc_id long, text string")).collect()
    assert sorted((r.n_words, r.n_removed) for r in rows) == [(1, 0), (30, 0), (30, 30), (30, 30)]


@pytest.mark.parametrize("block_bytes", [8 << 20, 300])
def test_benchmark_copies(spark, documents, texts, nothing, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    items = [(1, " ".join(texts[60].split()[9:25])), (2, texts[8]), (2, "baden"), (3, None), (4, "!?"), (None, texts[9][:60])]
    plain = lambda t: [w.decode() for w in decontamination.plain_words((t or "").encode())]
    rows = decontamination.benchmark_copies(documents, spark.createDataFrame(items, "item_id long, text string"), ["doc_id"]).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        words, hit, names = plain(texts[r.doc_id]), set(), set()
        for name, item in items:
            item = plain(item)
            n = min(len(item), 10)
            windows = {tuple(item[k:k + n]) for k in range(len(item) - n + 1)} if n else set()
            at = [k for k in range(len(words) - n + 1) if n and tuple(words[k:k + n]) in windows]
            hit.update(j for k in at for j in range(k, k + n))
            names |= {"" if name is None else str(name)} if at else set()
        assert (r.n_words, r.n_hit, r["items"]) == (len(words), len(hit), sorted(names))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert decontamination.without_benchmark_copies(documents, benchmark).columns == documents.columns
    assert decontamination.benchmark_copies(nothing, benchmark, ["doc_id"]).count() == 0


def test_toxicity_on_held_out_texts(spark, documents, nothing):
    # Made-up insults mark the toxic texts; a third of the texts have labels.
    rng, plain = random.Random(2), [f"w{i}" for i in range(300)]
    rows = [(i, " ".join([*rng.choices(plain, k=40), *(["zork", "blarg"] if i % 5 == 0 else [])])) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(0, 2000, 3)] + [(1, None)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs.where(toxicity.id_remainder(4) != 2), toxicity.learnable(labels))
    held_out = [r for r in toxicity.with_toxicity(docs, model, ["doc_id"]).collect() if zlib.crc32(str(r.doc_id).encode()) % 4 == 2]
    assert sum((r.score >= 0.3) == (r.doc_id % 5 == 0) for r in held_out) >= 0.98 * len(held_out)
    assert toxicity.without_toxic(documents, labels.where("false")).count() == documents.count()
    assert toxicity.without_toxic(nothing, labels).columns == nothing.columns
    # A column named like a label is an ordinary one.
    clash = docs.withColumn("toxic", F.lit("no"))
    kept = {r.doc_id for r in toxicity.without_toxic(clash, labels).collect()}
    assert sum((i in kept) == (i % 5 != 0) for i in range(2000)) >= 0.98 * 2000
