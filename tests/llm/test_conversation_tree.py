import hashlib
import random

from starmart.llm.conversation_tree import conversation_tree

TURNS = "conv_id long, turn long, role string, text string"


def _expected(conversations):
    """The tree by walking every prefix; ``conversations`` maps ids to lists of (role, text)."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(map(str, sorted(i for i in ids if len(conversations[i]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        sha = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(ids), len(node), parent, len(ids), len(children), len(leaves), saved, sha))
    return sorted(rows, key=str)


def test_tree_equals_a_walk_over_all_prefixes(spark):
    # Made-up turns: few different ones, so that conversations share openings and repeat each other.
    rng = random.Random(6)
    chats = {i - 30: [(r, rng.choice(["hé", "yes", ""])) for r in ("user", "bot") * 3][: rng.randrange(7)] for i in range(120)}
    rows = [(i, t, r or None, x or None) for i, turns in chats.items() for t, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 0, "user", "lost")], TURNS).repartition(4)
    ids = spark.createDataFrame([(i,) for i in [*chats, 5, None]], "conv_id long")
    assert sorted(map(tuple, conversation_tree(table, ids).collect()), key=str) == _expected(chats)


def test_order_of_turns_repeated_rows_and_long_conversations(spark):
    rows = [(1, 1, "bot", "b"), (1, None, "user", "a"), (2, 0, "user", "a"), (2, 1, "bot", "b"), (2, 1, "bot", "b")]
    rows += [(3, i, "user", "x" * (i % 7)) for i in range(3000)]
    table = spark.createDataFrame([(*r, "extra") for r in rows], TURNS + ", depth string")
    found = {(r.conv_id, r.depth): r for r in conversation_tree(table).collect()}
    assert len(found) == 1 + 3 + 3000
    assert (found[1, 2].n_convs, found[1, 2].n_children, found[2, 3].parent_conv_id) == (2, 1, 1)
    assert (found[1, 0].n_leaves, found[1, 0].saved_tokens, found[3, 1].n_leaves) == (2, 2, 1)


def test_no_turns(spark):
    table = spark.createDataFrame([], TURNS)
    assert conversation_tree(table).collect() == []
    ids = spark.createDataFrame([(4,), (3,)], "conv_id long")
    sha = hashlib.sha256(b"3,4").hexdigest()
    assert [tuple(r) for r in conversation_tree(table, ids).collect()] == [(3, 0, None, 2, 0, 1, 0, sha)]
