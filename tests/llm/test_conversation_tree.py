"""The tree of conversation prefixes against one built from Python dictionaries."""

from collections import defaultdict
from hashlib import sha256

import numpy as np

from karatflow.llm import conversation_tree as tree


def plain(turns, ids):
    spoken = defaultdict(list)
    for conv, turn, role, text in turns:
        spoken[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    paths = {c: tuple(t[1:] for t in sorted(spoken[c])) for c in {*ids, *spoken}}
    members, children = defaultdict(set), defaultdict(set)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].add(c)
            if d:
                children[path[: d - 1]].add(path[:d])
    leaves, saved = defaultdict(int), defaultdict(int)
    for path, own in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(own) - 1) * len(path[-1][1]) if path else 0
    ends = lambda path: ",".join(str(c) for c in sorted(members[path]) if paths[c] == path)
    return sorted((min(own), len(path), min(members[path[:-1]]) if path else None, len(own), len(children[path]), leaves[path], saved[path],
                   sha256(ends(path).encode()).hexdigest()) for path, own in members.items())


def test_trees_of_made_up_conversations(spark):
    rng = np.random.default_rng(3)
    # Made-up turns: few texts, so that openings are shared; repeated turns are equal, so their order doesn't matter.
    turns = [(c, t, ("user", "assistant")[t % 2], "abc"[: rng.integers(0, 3)]) for c in range(300) for t in range(rng.integers(1, 9))]
    turns += [(500, t, "user", "long") for t in range(40)] + [(501, t, "user", "long") for t in range(30)]
    turns += [(502, None, None, None), (502, 1, "user", "é"), (502, 1, "user", "é"), (503, 5, "", "")]
    table = spark.createDataFrame([(*t, 1, "x") for t in turns], "conv_id bigint, turn bigint, role string, text string, node int, depth string")
    ids = spark.createDataFrame([(c,) for c in (900, 901, 3, None)], "conv_id bigint")
    want = plain(turns, [900, 901, 3])
    for rows_a_batch in (10000, 7):  # small batches cut conversations anywhere
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_a_batch)
        try:
            assert sorted(map(tuple, tree.conversation_tree(table, ids).collect())) == want
        finally:
            spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert tree.conversation_tree(table.limit(0)).count() == 0
    lost = table.selectExpr("cast(null as bigint) as conv_id", "turn", "role", "text")
    assert tree.conversation_tree(lost).count() == 0


def test_slots_are_minimal_and_verified():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (5000, 2)).astype(np.uint64)
    table = tree.SlotTable(np.concatenate([keys, keys[:100]]))
    assert sorted(table.slots(keys).tolist()) == list(range(5000))
    assert set(table.slots(keys ^ np.uint64(1)).tolist()) == {-1}
    assert len(tree.SlotTable(keys[:0]).slots(keys[:3])) == 3
