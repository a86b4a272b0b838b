import hashlib
import random
from collections import defaultdict

import pytest

from postlens.llm import prefix_trie as module
from postlens.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(conversations):
    """Nodes from a mapping of conversation ids to their turns."""
    members = defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(set)
    for node in members:
        if node:
            children[node[:-1]].add(node)

    def below(node):
        leaves, saved = (0 if children[node] else 1), (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        for child in children[node]:
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    rows = set()
    for node, ids in members.items():
        ends = ",".join(str(c) for c in ids if len(conversations[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        rows.add((ids[0], len(node), parent, len(ids), len(children[node]), *below(node), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.fixture(scope="module")
def conversations():
    """Made-up turns: few different ones, so that many conversations begin alike."""
    draw = random.Random(11)
    said = [("user", "a"), ("user", ""), ("", "user"), ("assistant", "é😀"), ("assistant", "long " * 50)]
    found = {c: [draw.choice(said[: draw.choice((1, 2, 5))]) for _ in range(draw.randrange(7))] for c in range(300)}
    return found | {c: said[:3] for c in range(300, 500)} | {500: said * 30, 501: said * 30 + said[:1]}


def rows_of(conversations):
    return [(c, i or None, role or None, text or None, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("cells", [module.CELLS, 64])
def test_nodes_equal_a_plain_trie(spark, conversations, monkeypatch, cells):
    """A full sketch proves nothing, so with few cells all prefixes are grouped, with the same result."""
    monkeypatch.setattr(module, "CELLS", cells)
    monkeypatch.setattr(module, "HOT_SHARE", 50)
    rows = rows_of(conversations)
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c, "y") for c in conversations], "conv_id long, turn string")
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), ids).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain_trie(conversations)


def test_repeated_turns_and_odd_rows(spark):
    rows = [(1, None, "u", "x", ""), (1, 5, None, None, ""), (1, 5, None, None, ""), (None, 1, "u", "x", ""), (7, 2, "u", "x", "")]
    found = {tuple(r) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == plain_trie({1: [("u", "x"), ("", ""), ("", "")], 7: [("u", "x")]})
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
    assert len(prefix_trie(spark.createDataFrame(rows[-1:], SCHEMA)).collect()) == 2
