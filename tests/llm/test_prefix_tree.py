"""The tree of shared openings against one that lists every opening of every conversation."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from fieldvalue.llm import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, node string, path int"
COLUMNS = ("conv_id", "parent_conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def made_up_turns(seed: int, conversations: int, kinds: int) -> list[tuple]:
    """Made-up chats of few different turns, so that many start alike; with nulls and a very long text."""
    draw, rows = random.Random(seed), []
    for conv in range(conversations):
        for turn in range(draw.choice([1, 2, 3, 5, 9])):
            text = draw.choice([None, "", "é", "long " * 20_000, *map(str, range(kinds))])
            rows.append((conv, turn or None, draw.choice([None, "user"]), text, "x", 1))
    return rows


def expected(rows: list[tuple], ids: list[int] = ()) -> list[tuple]:
    told = defaultdict(list, {i: [] for i in ids})
    for conv, turn, role, text, *_ in sorted(rows, key=lambda r: (r[0], r[1] or 0)):
        told[conv].append((role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(told):
        ends[tuple(told[conv])].append(str(conv))
        for depth in range(len(told[conv]) + 1):
            members[tuple(told[conv][:depth])].append(conv)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        out.append((convs[0], members[node[:-1]][0] if node else None, len(node), len(convs), len(children), len(leaves), saved,
                    hashlib.sha256(",".join(ends[node]).encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("shard_turns", [200_000, 12])
def test_equals_all_openings(spark, shard_turns):
    rows = made_up_turns(1, 60, 2)
    ids = spark.createDataFrame([(100,), (101,), (3,), (3,)], "conv_id long")
    tree = prefix_tree.prefix_tree(spark.createDataFrame(rows, SCHEMA), ids, shard_turns)
    assert sorted(map(tuple, tree.select(*COLUMNS).collect()), key=repr) == expected(rows, [100, 101])


def test_copies_share_all_their_nodes(spark):
    rows = [(conv, turn, "user", f"turn {turn}", "x", 1) for conv in range(300) for turn in range(4)]
    tree = prefix_tree.prefix_tree(spark.createDataFrame(rows, SCHEMA), shard_turns=3)
    assert sorted(map(tuple, tree.select(*COLUMNS).collect()), key=repr) == expected(rows)


def test_equal_and_repeated_turns_keep_a_fixed_order(spark):
    rows = [(1, 0, "b", "x", "", 0), (1, 0, "a", "y", "", 0), (1, 0, "a", "y", "", 0), (2, 0, "a", "y", "", 0), (None, 0, "a", "y", "", 0)]
    trees = [prefix_tree.prefix_tree(spark.createDataFrame(r, SCHEMA)).select(*COLUMNS).collect() for r in (rows, rows[::-1])]
    assert sorted(map(tuple, trees[0]), key=repr) == sorted(map(tuple, trees[1]), key=repr)
    assert max(r.depth for r in trees[0]) == 3


def test_no_conversations_and_none_with_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_tree.prefix_tree(none).collect() == []
    root, = prefix_tree.prefix_tree(none, spark.createDataFrame([(7,), (5,)], "conv_id long")).select(*COLUMNS).collect()
    assert tuple(root) == (5, None, 0, 2, 0, 1, 0, hashlib.sha256(b"5,7").hexdigest())


@pytest.mark.parametrize("seed", range(5))
def test_finds_every_closing_parenthesis(seed):
    draw, depth, opens = random.Random(seed), 0, []
    for _ in range(3_000):
        opens.append(depth == 0 or draw.random() < (0.5, 0.9, 0.2, 0.6, 0.51)[seed])
        depth += 1 if opens[-1] else -1
    opens += [False] * depth
    stack, close = [], {}
    for i, is_open in enumerate(opens):
        if is_open:
            stack.append(i)
        else:
            close[stack.pop()] = i
    at = np.flatnonzero(opens)
    assert prefix_tree.Parentheses(np.array(opens)).find_close(at).tolist() == [close[i] for i in at]
