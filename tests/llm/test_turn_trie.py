"""The trie of forked conversations against plain dictionaries, on made-up turns with odd ones among them."""

import hashlib
import random
from collections import defaultdict

import pytest

from orderflow.llm import turn_trie

TURNS = "conv_id bigint, turn bigint, role string, text string, depth int"


def brute_trie(turns, forks):
    """Rows of the trie as tuples; ``turns`` holds (conv_id, turn, role, text), ``forks`` conv_id -> (base, head)."""
    stored = defaultdict(list)
    for conv, turn, role, text in turns:
        stored[conv].append((turn is not None, turn or 0, role or "", text or ""))
    stored = {c: [t[2:] for t in sorted(ts)] for c, ts in stored.items() if c is not None}
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(set(stored) | set(forks)):
        base, head = forks.get(conv, (None, 0))
        whole = tuple(stored.get(base, [])[:head] + stored.get(conv, [])[head:])
        ends[whole].append(conv)
        for depth in range(len(whole) + 1):
            members[whole[:depth]].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node],
                   leaves[node], saved[node], hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest())
                  for node, convs in members.items())


def made_up(seed, conversations=60):
    draw, turns = random.Random(seed), []
    for conv in range(conversations):
        same = draw.random() < 0.4
        for turn in range(draw.randint(1, 7)):
            text = "hello" if same else draw.choice(["yes", "no", "why é", "", None])
            turns.append((conv * 3, draw.choice([turn, turn, None]), draw.choice(["user", "bot", None]) if not same else "user", text))
    return turns


@pytest.mark.parametrize("small_groups", [False, True])
def test_trie_equals_brute_force(spark, monkeypatch, small_groups):
    if small_groups:  # groups of two depths and two ids give the same trie
        monkeypatch.setattr(turn_trie, "RUN_OF_DEPTHS", 2)
        monkeypatch.setattr(turn_trie, "RUN_OF_IDS", 2)
    turns = made_up(1) + [(7000, t, "user", f"long {t}") for t in range(50)] + [(7001, 3, "", ""), (None, 1, "user", "x")]
    draw = random.Random(2)
    forks = {c: (draw.choice([0, 3, 7000, 99999, c]), draw.choice([0, 1, 2, 5, 60])) for c in range(0, 150, 3)}
    forks |= {7001: (7000, 3), 8000: (0, 2), 8001: (99999, 2)}
    rows = [(*t, 1) for t in turns]
    frame = spark.createDataFrame(rows, TURNS).repartition(5)
    found = turn_trie.build_trie(frame, spark.createDataFrame(
        [(c, b, h) for c, (b, h) in forks.items()], "conv_id bigint, base_id bigint, head int"))
    key = lambda r: tuple((x is not None, x) for x in r)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(brute_trie(turns, forks), key=key)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], TURNS)
    assert turn_trie.build_trie(turns, spark.createDataFrame([], "conv_id bigint, base_id bigint, head int")).count() == 0


@pytest.mark.parametrize("turn, before, clash", [(5, 8, False), (6, 8, True), (5, 9, True)])
def test_unequal_prefixes_with_one_fingerprint_are_an_error(spark, turn, before, clash):
    rows = spark.createDataFrame([(1, 1, 3, 4, 5, 7, 8, 8, 10), (2, 1, 3, 4, turn, 7, before, 8, 10)],
                                 "conv_id int, depth int, a int, b int, turn_1 int, turn_2 int, before_a int, before_b int, bytes int")
    if clash:
        with pytest.raises(Exception, match="share a fingerprint"):
            turn_trie.group_prefixes(rows).collect()
    else:
        assert [r["n_convs"] for r in turn_trie.group_prefixes(rows).collect()] == [2]
