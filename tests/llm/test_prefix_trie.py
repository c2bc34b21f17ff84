"""The prefix trie against one built turn by turn."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

from tracehound.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(rows):
    own = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            own[conv].append(((-1 << 63) if turn is None else turn, role or "", text or ""))
    own = {c: [t[1:] for t in sorted(turns, key=lambda t: t[0])] for c, turns in own.items()}
    built = {}
    for c in own:
        h = zlib.crc32(str(c).encode()) % 4
        built[c] = own.get(c - c % 20, [])[:h] + own[c][h:]
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in built.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len((node[-1][1] if node else "").encode().split())
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest()) for n, m in members.items())


def found(spark, rows):
    result = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA))
    assert result.columns == COLUMNS
    return sorted(tuple(r) for r in result.collect())


def test_odd_and_deep_conversations(spark, monkeypatch):
    """Made-up chats: one of 90 turns, so that sums cross several bands, and shared first turns."""
    monkeypatch.setattr(prefix_trie, "HEIGHT", 4)
    monkeypatch.setattr(prefix_trie, "LIST_PART", 5)
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", f"turn {t} of {c // 7 if t < 3 else c}", 0)
            for c in range(45) for t in range(c % 6 + 1)]
    rows += [(60, t, "user", f"long talk {t // 2}", 0) for t in range(90)]
    rows += [(61, t, "user", f"long talk {t // 2}", 0) for t in range(85)]
    rows += [(100, None, None, "no turn  number", 0), (100, 1, "user", None, 0), (100, 2, "user", "", 0), (100, 2, "user", "", 0),
             (103, 5, "user", "alone", 0), (None, 1, "user", "no conversation", 0), (7, 3, "user", "x" * 100_000, 0)]
    assert found(spark, rows) == brute_force(rows)


def test_conversation_left_without_turns(spark):
    # 3's own turns are all replaced by those of a conversation that doesn't exist.
    short = next(c for c in range(1, 20) if zlib.crc32(str(c).encode()) % 4 == 3)
    rows = [(short, 0, "user", "hello", 0)]
    assert found(spark, rows) == brute_force(rows) == [
        (short, 0, None, 1, 0, 1, 0, hashlib.sha256(str(short).encode()).hexdigest())]


def test_no_conversations(spark):
    assert found(spark, []) == []


def test_tables(spark, data_dir):
    conversations = spark.read.parquet(f"{data_dir}/odd/conversations.parquet").select("conv_id", "turn", "role", "text")
    result = sorted(tuple(r) for r in prefix_trie.conversation_prefixes(spark, f"{data_dir}/odd").collect())
    assert len(result) == len(brute_force([tuple(r) for r in conversations.collect()]))
