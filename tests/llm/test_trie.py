"""The trie of conversations against one built node by node. All turns are made up."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from listenlab.llm import trie

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth string, node int"


def nodes_by_hand(rows):
    convs = [(i, tuple((r or "", t or "") for r, t in turns or [])) for i, turns in rows if i is not None]
    members = defaultdict(list)
    for i, turns in convs:
        for d in range(len(turns) + 1):
            members[turns[:d]].append(i)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def below(path):
        leaves, saved = 0 if children[path] else 1, (len(members[path]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        for child in children[path]:
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    out = []
    for path, ids in members.items():
        ends = ",".join(str(i) for i, turns in sorted(convs) if turns == path)
        out.append((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), len(children[path]), *below(path), hashlib.sha256(ends.encode()).hexdigest()))
    return out


def found(spark, rows):
    return [tuple(r) for r in trie.prefix_trie(spark.createDataFrame([(i, t, "own", 1) for i, t in rows], SCHEMA)).collect()]


@pytest.mark.parametrize("longest", [0, 1, 2, 5, 8, 21])
def test_nodes_match_a_trie_built_by_hand(spark, longest, monkeypatch):
    monkeypatch.setattr(trie, "IDS_PER_CHUNK", 16)  # so that ends of one node come in several pieces
    draw = random.Random(longest)
    turns = [("user", "hi  there\x0b you"), ("user", ""), ("assistant", "yes"), (None, None), ("a", "bc"), ("ab", "c")]
    rows = [(i * 3, [draw.choice(turns[: draw.choice([1, 1, 2, 6])]) for _ in range(draw.randint(0, longest))]) for i in range(150)]
    rows += [(1000 + i, [turns[0]] * longest) for i in range(70)] + [(5, None), (3, [turns[2]]), (None, [turns[1]])]
    key = lambda r: (r[1], r[0], r[3], r[7])
    assert sorted(found(spark, rows), key=key) == sorted(nodes_by_hand(rows), key=key)


def test_tables_without_conversations_or_turns(spark):
    assert found(spark, []) == []
    assert found(spark, [(7, []), (4, None)]) == nodes_by_hand([(7, []), (4, None)])


def test_turns_in_order(spark):
    rows = [(1, 2, "b", "y"), (1, None, None, None), (1, 0, "a", "x"), (1, 2, "b", "y"), (None, 1, "a", "lost")]
    lists = trie.turn_lists(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [(r.conv_id, [tuple(t) for t in r.turns]) for r in lists] == [(1, [("", ""), ("a", "x"), ("b", "y"), ("b", "y")])]
