"""The conversation trie against plain dictionaries of prefixes."""

import collections
import hashlib
import random

from chainmart.llm.conversation_trie import conversation_trie


def every_prefix(conversations):
    """Expected nodes from {conv_id: [(role, text), ...]}."""
    members = collections.defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = collections.Counter(p[:-1] for p in members if p)
    leaves, saved = collections.Counter(), collections.Counter()
    for prefix, convs in members.items():
        for depth in range(len(prefix) + 1):
            leaves[prefix[:depth]] += not children[prefix]
            saved[prefix[:depth]] += (len(convs) - 1) * len(prefix[-1][1].split()) if prefix else 0
    found = []
    for prefix, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(prefix))
        found.append((min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs), children[prefix],
                      leaves[prefix], saved[prefix], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=lambda r: (r[1], r[0]))


def check(spark, conversations):
    rows = [(c, i, role, text, True) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rows += [(c, None, None, None, False) for c in conversations]
    random.Random(2).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, has_turn boolean")
    found = conversation_trie(turns).collect()
    assert sorted((tuple(r) for r in found), key=lambda r: (r[1], r[0])) == every_prefix(conversations)


def test_nodes_equal_all_prefixes(spark):
    # Made up: few different turns, so that conversations share beginnings of all lengths; some are empty, many are equal.
    draw = random.Random(4)
    turn = [("user", "hello there"), ("user", ""), ("", "user"), ("assistant", "a b  c\td"), ("us", "erhello there")]
    conversations = {c * 3000 - 9000: [draw.choice(turn[:1 + draw.randrange(5)]) for _ in range(draw.randrange(9))] for c in range(150)}
    conversations |= {c: [turn[0]] * 2 for c in range(100000, 100040)}
    check(spark, conversations)


def test_deep_branches(spark):
    # Made up: a chain that conversations leave at every depth, and one conversation alone at the top.
    conversations = {c: [("user", f"turn {i}") for i in range(c)] + [("user", "end")] for c in range(40)}
    check(spark, conversations | {99: [("assistant", "alone")]})


def test_null_ids_and_no_rows(spark):
    turns = spark.createDataFrame([(None, 1, None, None), (5, None, "", ""), (5, None, "", "")], "conv_id long, turn long, role string, text string")
    found = sorted(conversation_trie(turns).collect(), key=lambda r: r.depth)
    assert [(r.conv_id, r.depth, r.n_convs, r.n_children) for r in found] == [(5, 0, 2, 1), (5, 1, 2, 1), (5, 2, 1, 0)]
    assert found[2].ends_sha256 == hashlib.sha256(b"5").hexdigest()
    assert not conversation_trie(turns.limit(0)).head()
