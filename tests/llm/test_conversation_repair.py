"""Repaired conversations against a search of all edits. All chat turns here are made up."""

import hashlib
import itertools
import re

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import conversation_repair
from ledgerline.llm.conversation_repair import STACKS, conversation_digests, parse, repair, repaired_conversations

TURNS = "conv_id long, turn long, role string, text string"


def all_repairs(initials, faults):
    """Every (cost, edits) with at most three inserted turns that gives a well-formed conversation."""
    def options(initial, fault):
        extra = fault == "t"
        return [(3, "D", "")] + ([] if fault in "bd" else [(extra, "K", initial), (2 + extra, "R", "u"), (2 + extra, "R", "a")])

    inserted = [("I" * n, "".join(roles)) for n in range(4) for roles in itertools.product("ua", repeat=n)]
    for edits in itertools.product(*map(options, initials, faults)):
        for gaps in itertools.product(inserted, repeat=len(edits) + 1):
            if sum(len(g[0]) for g in gaps) > 3:
                continue
            roles = gaps[0][1] + "".join(e[2] + g[1] for e, g in zip(edits, gaps[1:]))
            if re.fullmatch("(s?(ua)+)?", roles):
                cost = sum(e[0] for e in edits) + 2 * sum(len(g[0]) for g in gaps)
                yield cost, gaps[0][0] + "".join(e[1] + g[0] for e, g in zip(edits, gaps[1:])), roles


def readings(initials, faults):
    return [(start, r) for start in STACKS for r in parse(initials, faults, start)]


@pytest.mark.parametrize("length", [0, 1, 2])
def test_repair_is_the_cheapest_of_all_edits(length):
    for initials in map("".join, itertools.product("sua-", repeat=length)):
        for faults in map("".join, itertools.product("-bt", repeat=length)):
            got = repair([readings(initials, faults)])
            assert (got.cost, got.edits, got.roles.replace("-", "")) == min(all_repairs(initials, faults))


def test_blocks_join_to_the_repair_of_the_whole():
    for initials in map("".join, itertools.product("sua", repeat=6)):
        faults = "-t-b--"
        whole = repair([readings(initials, faults)])
        for cut in (1, 3, 4):
            assert repair([readings(initials[:cut], faults[:cut]), readings(initials[cut:], faults[cut:])])[:3] == whole[:3]


def test_turns_and_reports(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "BLOCK_BITS", 1)  # conversations of several blocks
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello"), (1, 3, "user", "Hi?"), (1, 5, "user", "And now?"),
        (2, None, "user", " \n"), (2, None, None, None), (None, 1, "assistant", "Yes."),
    ]
    turns = spark.createDataFrame(rows, TURNS).withColumn("id", F.lit("clash")).withColumn("place", F.lit(0)).withColumn("fault", F.lit(0))
    report, repaired = repaired_conversations(turns)
    got = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert got == {1: (1, 0, 1, 1, 1, 6, "KKKDKI"), 2: (0, 2, 0, 0, 1, 6, "DD"), None: (0, 0, 0, 0, 0, 2, "IK")}
    texts = sorted((r.conv_id or 0, r.turn, r.role, r.text) for r in repaired.collect())
    assert texts == [
        (0, 0, "user", ""), (0, 1, "assistant", "Yes."), (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"),
        (1, 2, "assistant", "Hello"), (1, 3, "user", "And now?"), (1, 4, "assistant", ""),
    ]
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repaired).collect()}
    assert digests[None] == hashlib.sha256(b"user:\nassistant:Yes.").hexdigest() and set(digests) == {1, None}
    report, repaired = repaired_conversations(turns.limit(0))
    assert report.collect() == [] == repaired.collect()
