"""The trie against one built from all beginnings in Python. The turns are made up for the tests."""

import hashlib
import random

import pytest

from trama.llm import prefix_trie as T

COLUMNS = "conv_id long, turn long, role string, text string, head string"


def expected(convs):
    """convs: conv_id -> turns (role, text)."""
    nodes = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    children = {n: [m for m in nodes if len(m) == len(n) + 1 and m[:len(n)] == n] for n in nodes}

    def below(n):
        return [n] + [x for m in children[n] for x in below(m)]

    out = []
    for n, members in nodes.items():
        under = below(n)
        ends = ",".join(str(c) for c in sorted(members) if len(convs[c]) == len(n))
        out.append((min(members), len(n), min(nodes[n[:-1]]) if n else None, len(members), len(children[n]), sum(not children[m] for m in under),
                    sum((len(nodes[m]) - 1) * len(m[-1][1].split()) for m in under if m), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def found(df):
    return sorted([tuple(r) for r in df.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256").collect()], key=repr)


def rows(convs):
    return [(c, t, role, text, "clash") for c, turns in convs.items() for t, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("limit", [2000, 3])
def test_nodes_equal_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr(T, "LIMIT", limit)
    draw = random.Random(7)
    convs = {c: [("user", "hello there"), ("assistant", "hi")][:draw.randrange(3)] + [(draw.choice("ab"), "x " * draw.randrange(3)) for _ in range(draw.randrange(1, 5))]
             for c in range(-20, 60)}
    convs |= {c: [("user", "same"), ("assistant", "so"), ("user", "on")] for c in range(100, 115)}  # equal ones
    convs |= {200 + k: [("user", "long")] * 6 + [("user", str(k))] * (k > 0) for k in range(9)}  # one ends where others go on
    assert found(T.trie(T.sequences(spark.createDataFrame(rows(convs), COLUMNS)))) == expected(convs)


def test_turnless_conversations_belong_to_the_root(spark, monkeypatch):
    monkeypatch.setattr(T, "LIMIT", 1)
    turns = "turns array<struct<key:string,words:long>>"
    some = [{"key": "a" * 32, "words": 3}]
    got = found(T.trie(spark.createDataFrame([(1, []), (2, []), (5, some), (4, some)], f"conv_id long, {turns}")))
    assert [r[:7] for r in got] == [(1, 0, None, 4, 1, 1, 3), (4, 1, 1, 2, 0, 1, 3)]
    assert got[0][7] == hashlib.sha256(b"1,2").hexdigest() and got[1][7] == hashlib.sha256(b"4,5").hexdigest()
    assert found(T.trie(spark.createDataFrame([(3, [])], f"conv_id long, {turns}"))) == [(3, 0, None, 1, 0, 1, 0, hashlib.sha256(b"3").hexdigest())]
    assert found(T.trie(spark.createDataFrame([], f"conv_id long, {turns}"))) == []


def test_null_values_and_repeated_turns(spark):
    data = [(1, None, None, None, ""), (1, 2, "a", "b c", ""), (1, 2, "a", "b c", ""), (2, 0, "", "", ""), (None, 1, "a", "b", "")]
    got = {r.conv_id: [(t.words) for t in r.turns] for r in T.sequences(spark.createDataFrame(data, COLUMNS)).collect()}
    assert got == {1: [0, 2, 2], 2: [0]}
    assert len(found(T.trie(T.sequences(spark.createDataFrame(data, COLUMNS))))) == 4  # the root, the empty turn, and two more
