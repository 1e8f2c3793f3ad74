"""Conversation repair against a search for the cheapest edits. All turns are made up."""

import hashlib
import heapq
import random

import pytest

from linkrank.llm import turns
from linkrank.llm.turns import CUT_OFF, DELETE, INSERT, REROLE, Repair, cheapest_edits

AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}


def search(conversation):
    """Cost and letters of the first of the cheapest edits, by trying them in order."""
    todo, seen = [(0, "", 0, "")], set()
    while todo:
        cost, letters, at, last = heapq.heappop(todo)
        if at == len(conversation) and last in ("", "a"):
            return cost, letters
        if (at, last) in seen:
            continue
        seen.add((at, last))
        following = AFTER[last]
        for role in following.replace("s", ""):
            heapq.heappush(todo, (cost + INSERT, letters + "I", at, role))
        if at < len(conversation):
            role, fault = conversation[at]
            heapq.heappush(todo, (cost + DELETE, letters + "D", at + 1, last))
            if fault in ("fine", "truncated"):
                stay = cost + CUT_OFF * (fault == "truncated")
                if role and role in following:
                    heapq.heappush(todo, (stay, letters + "K", at + 1, role))
                for other in following.replace("s", ""):
                    heapq.heappush(todo, (stay + REROLE, letters + "R", at + 1, other))


def test_cheapest_edits_of_random_conversations():
    chance = random.Random(6)
    for _ in range(1500):
        runs = [(chance.choice(["s", "u", "a", "u", "a", " ", ""]), chance.choice(turns.FAULTS),
                 chance.choice([1, 1, 2, 3, 9])) for _ in range(chance.randint(0, 7))]
        plain = [(role, fault) for role, fault, count in runs for _ in range(count)]
        assert cheapest_edits(tuple(runs)) == search(plain)


def test_a_long_run_is_edited_whole():
    cost, letters = cheapest_edits((("u", "fine", 100_001),))
    assert (cost, len(letters)) == (3 * 50_001, 100_002) and set(letters) == set("KRI")


@pytest.fixture(scope="module")
def repair(spark):
    rows = [
        (1, None, "system", "Be kind."), (1, 0, "user", "Hi?"), (1, 3, "assistant", "Hello.\n"),
        (2, 0, "user", "Hi?"), (2, 0, "user", "Hi?"), (2, 1, "assistant", "cut of"),
        (3, 5, "user", None), (3, 6, None, "Who am I?"),
        (4, None, None, None), (None, 0, "user", "lost")]
    return Repair(spark.createDataFrame(
        [(*row, "clash") for row in rows], "conv_id long, turn long, role string, text string, "
        "content string").repartition(3))


def test_faults_gaps_and_edits(repair):
    assert sorted(map(tuple, repair.summaries.collect())) == [
        (1, 2, 0, 0, 0, 0, 0, "KKK"), (2, 0, 0, 1, 1, 1, 7, "KDK"),
        (3, 0, 1, 0, 0, 1, 8, "DD"), (4, 0, 1, 0, 0, 0, 4, "D")]


def test_repaired_turns_and_digests(repair):
    assert sorted(map(tuple, repair.repaired().collect())) == [
        (1, 0, "K", "system", "Be kind."), (1, 1, "K", "user", "Hi?"), (1, 2, "K", "assistant", "Hello.\n"),
        (2, 0, "K", "user", "Hi?"), (2, 1, "K", "assistant", "cut of")]
    assert dict(map(tuple, repair.digests().collect())) == {
        1: hashlib.sha256(b"system:Be kind.\nuser:Hi?\nassistant:Hello.\n").hexdigest(),
        2: hashlib.sha256(b"user:Hi?\nassistant:cut of").hexdigest()}


def test_no_conversations(spark):
    empty = Repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert empty.summaries.isEmpty() and empty.digests().isEmpty()
