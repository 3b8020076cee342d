import hashlib
import heapq
import random
import re

import pytest

from roostline.llm import conversations
from roostline.llm.conversations import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string"
BLANK = re.compile(r"[^\x20\x09-\x0D]")


def cheapest(rows, faults):
    """Search over (position, state) in the order of cost and then of the edits' letters; returns cost, edits and transcript."""
    heap, seen = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, last, done = heapq.heappop(heap)
        if at == len(rows) and last in ("", "a"):
            return cost, audit, "\n".join(done)
        if (at, last) in seen:
            continue
        seen.add((at, last))
        wanted = "a" if last == "u" else "u"
        name = {"u": "user", "a": "assistant"}[wanted]
        heapq.heappush(heap, (cost + 3, audit + "I", at, wanted, (*done, f"{name}:")))
        if at < len(rows):
            role, text = rows[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, last, done))
            if faults[at] not in ("blank", "duplicate"):
                extra = 3 if faults[at] == "truncated" else 0
                if role[:1] == wanted or (role[:1] == "s" and last == ""):
                    heapq.heappush(heap, (cost + extra, audit + "K", at + 1, role[0], (*done, f"{role}:{text}")))
                heapq.heappush(heap, (cost + extra + 3, audit + "R", at + 1, wanted, (*done, f"{name}:{text}")))


def expected(turns):
    rows = [(role or "", text or "") for _, role, text in sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))]
    faults = []
    for i, (role, text) in enumerate(rows):
        shown = BLANK.findall(text)
        faults.append("blank" if not shown else "duplicate" if (role, text) in rows[:i] else None if shown[-1] in ".!?" else "truncated")
    numbers = {t[0] for t in turns if t[0] is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, transcript = cheapest(rows, faults)
    counts = [faults.count(fault) for fault in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256(transcript.encode()).hexdigest())


def made_up_chats():
    """Made-up conversations, most of them badly formed."""
    pick = random.Random(11)
    texts = ["Yes.", "No!", "Why?", "cut of", "", " \n", None, "Fine. \t", "1.\n2", "é…"]
    chats = {}
    for conv_id in [None, *range(150)]:
        length = pick.choice([1, 2, 5, 9, 40])
        roles = ["system", *["user", "assistant"] * 20] if pick.random() < 0.7 else [pick.choice(["user", "tool", None, "", "system"]) for _ in range(41)]
        turns = [(pick.choice([i, i, i, None, 3]), roles[i], pick.choice(texts) if pick.random() < 0.5 else f"Turn {i}.") for i in range(length)]
        chats[conv_id] = turns
    return chats


@pytest.mark.parametrize("chunk_bits", [conversations.CHUNK_BITS, 2])
def test_equals_search_of_all_repairs(spark, monkeypatch, chunk_bits):
    monkeypatch.setattr(conversations, "CHUNK_BITS", chunk_bits)
    chats = made_up_chats()
    rows = [(conv_id, *turn, "x") for conv_id, turns in chats.items() for turn in turns]
    got = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert len(got) == len(chats)
    assert {r.conv_id: tuple(r)[1:] for r in got} == {conv_id: expected(turns) for conv_id, turns in chats.items()}


def test_no_conversations(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
