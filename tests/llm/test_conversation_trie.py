"""The trie of conversations against one built turn by turn, on chats made up for the tests."""

from __future__ import annotations

import hashlib
import random

from supportlens.llm.jobs import shared_conversation_starts


def _brute(conversations: dict[int, list[tuple[str, str]]]) -> dict:
    members: dict = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    children: dict = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        words = len(node[-1][1].split()) if node else 0
        leaves[node] = sum(leaves[c] for c in below) if below else 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in below)
    out = {}
    for node, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out[min(own), len(node)] = (parent, len(own), len(children.get(node, [])), leaves[node], saved[node], digest)
    return out


def _frame(spark, conversations):
    rows = [(c, 10 * k - 5, role, text, "extra", 7) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    schema = "conv_id bigint, turn bigint, role string, text string, top string, depth int"
    return spark.createDataFrame(rows, schema), spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")


def _check(spark, conversations):
    got = shared_conversation_starts(*_frame(spark, conversations)).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in got} == _brute(conversations)
    assert len({(r[0], r[1]) for r in got}) == len(got)


def test_trie_equals_a_plain_one(spark):
    rng = random.Random(7)
    said = [("user", "hello there"), ("agent", "hello there"), ("user", ""), ("", "two\twords "), ("user", "a b c d e")]
    chats = {c: [said[min(int(rng.expovariate(1.2)), 4)] for _ in range(rng.choice([0, 1, 2, 3, 5, 8, 9, 17]))] for c in range(3, 300)}
    # Copies, and one long conversation whose beginning others share.
    chats |= {c: chats[3 + c % 5] for c in range(100_000, 100_040)}
    long = [("user", f"turn {k} of many") for k in range(70)]
    chats |= {500: long, 2: long[:64], 1000: long[:65] + [("agent", "other end")], 1001: long}
    _check(spark, chats)


def test_small_tries(spark):
    _check(spark, {4: [("a", "x y")]})
    _check(spark, {4: [], 9: []})
    assert shared_conversation_starts(*_frame(spark, {})).collect() == []


def test_nulls_repeated_rows_and_ties(spark):
    rows = [(1, None, None, "first words"), (1, 1, "u", None), (2, 0, "", "first words"), (2, 0, "u", ""), (None, 0, "u", "lost"), (3, 5, "u", "x"), (3, 5, "u", "x")]
    got = {(r[0], r[1]): (r[3], r[4]) for r in shared_conversation_starts(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()}
    # The tied turns of 2 come in an order of their own; the repeated turn of 3 counts twice.
    assert got[1, 0] == (3, len([k for k in got if k[1] == 1])) and got[3, 1] == (1, 1) and got[3, 2] == (1, 0)
    again = shared_conversation_starts(spark.createDataFrame(rows[::-1], "conv_id int, turn int, role string, text string"))
    assert {(r[0], r[1]): (r[3], r[4]) for r in again.collect()} == got
