"""The tree of conversation beginnings against listing every beginning. All turns are made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from tablelearn.llm.conversation_tree import conversation_tree

SCHEMA = "conv_id long, turn long, role string, text string"


def every_beginning(conversations):
    """The rows of `conversation_tree`, out of lists of (role, text) turns by conversation."""
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    for beginning in members:
        if beginning:
            children[beginning[:-1]] += 1
    for beginning, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", beginning[-1][1])) if beginning else 0
        for d in range(len(beginning) + 1):
            saved[beginning[:d]] += (len(convs) - 1) * words
            leaves[beginning[:d]] += not children[beginning]
    ends = lambda b: ",".join(str(c) for c in sorted(members[b]) if len(conversations[c]) == len(b))
    return sorted((len(b), min(c), min(members[b[:-1]]) if b else None, len(c), children[b], leaves[b], saved[b], hashlib.sha256(ends(b).encode()).hexdigest())
                  for b, c in members.items())


def tree(spark, rows, ids=None, **settings):
    ids = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    found = conversation_tree(spark.createDataFrame(rows, SCHEMA), ids, **settings).select(
        "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256").collect()
    return sorted(tuple(r) for r in found)


def rows_of(conversations):
    return [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("block", [1, 3, 4])
def test_equals_listing_every_beginning(spark, block):
    rng = random.Random(block)
    conversations = {}
    for c in range(250):  # continued copies of one another, up to 40 turns
        turns = list(conversations[rng.randrange(c)]) if c and rng.random() < 0.8 else []
        turns = turns[:rng.randrange(len(turns) + 1)] if rng.random() < 0.7 else turns
        conversations[c] = turns + [(rng.choice("ua"), " ".join("xy"[:rng.randrange(3)])) for _ in range(rng.randrange(6))]
    conversations |= {1000 + i: conversations[max(conversations, key=lambda c: len(conversations[c]))] for i in range(60)}
    assert tree(spark, rows_of(conversations), conversations, block=block) == every_beginning(conversations)


def test_one_very_long_conversation(spark):
    long = [("u", f"turn {i}") for i in range(3000)]
    conversations = {1: long, 2: long[:1777], 3: long[:1777] + [("a", "other")]}
    got = tree(spark, rows_of(conversations))
    assert len(got) == 3002
    assert got[0][:7] == (0, 1, None, 3, 1, 2, 2 * 2 * 1777)
    assert got[-1][:7] == (3000, 1, 1, 1, 0, 1, 0)


def test_order_nulls_and_repeated_turns(spark):
    rows = [(5, 2, "a", "last"), (5, None, None, None), (5, 1, "u", "first"), (6, 7, "", ""), (6, 8, "u", "first"), (6, 8, "u", "first"), (None, 0, "u", "nobody's")]
    conversations = {5: [("", ""), ("u", "first"), ("a", "last")], 6: [("", ""), ("u", "first"), ("u", "first")]}
    assert tree(spark, rows) == every_beginning(conversations)


def test_roles_and_texts_are_told_apart(spark):
    conversations = {1: [("ab", "c")], 2: [("a", "bc")], 3: [("1:a", "x")], 4: [("", "1:ax")]}
    assert tree(spark, rows_of(conversations)) == every_beginning(conversations)


def test_silent_and_no_conversations(spark):
    assert tree(spark, [], [4, 2]) == every_beginning({2: [], 4: []})
    assert tree(spark, [(1, 0, "u", "x")], [1, 2, 2, None]) == every_beginning({1: [("u", "x")], 2: []})
    assert tree(spark, []) == []
