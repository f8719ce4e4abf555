"""Conversation repair against a search of all edits. All turns are made up for the test."""

from __future__ import annotations

import heapq
import random
import re
from collections import defaultdict
from hashlib import sha256

from tokendesk.llm import repair

TURNS = "conv_id long, turn long, role string, text string, cost string, audit string"
SPACE = " \t\n\x0b\x0c\r"


def cheapest_edits(turns: list[tuple[str, str, str]]) -> tuple[int, str, str]:
    """The first whole repair of ``(role, text, fault)`` in order of cost and initials, by uniform-cost search."""
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, lines = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, "\n".join(lines)
        state = at, (roles[-1:] if len(roles) < 2 else "+" + roles[-1])
        if state in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add(state)
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 5, audit + "I", at, roles + role[0], (*lines, f"{role}:")))
        if at == len(turns):
            continue
        role, text, fault = turns[at]
        heapq.heappush(heap, (cost + 2, audit + "D", at + 1, roles, lines))
        if fault not in ("blank", "duplicate"):
            extra = 5 * (fault == "truncated")
            heapq.heappush(heap, (cost + extra, audit + "K", at + 1, roles + (role[:1] or "?"), (*lines, f"{role}:{text}")))
            for new in ("user", "assistant"):
                heapq.heappush(heap, (cost + extra + 1, audit + "R", at + 1, roles + new[0], (*lines, f"{new}:{text}")))


def searched(rows: list[tuple]) -> dict:
    conversations, found = defaultdict(list), {}
    for conv_id, turn, role, text, *_ in rows:
        conversations[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    for conv_id, own in conversations.items():
        own.sort()
        seen, turns = set(), []
        for _, _, role, text in own:
            end = text.rstrip(SPACE)[-1:]
            turns.append((role, text, "blank" if not end else "duplicate" if (role, text) in seen else "none" if end in ".!?" else "truncated"))
            seen.add((role, text))
        numbers = {turn for known, turn, *_ in own if known}
        faults = [fault for *_, fault in turns]
        illegal = sum((a[0][:1] + b[0][:1]) not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
        cost, audit, lines = cheapest_edits(turns)
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        found[conv_id] = (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, sha256(lines.encode()).hexdigest())
    return found


def repaired(spark, rows: list[tuple], partitions: int = 3) -> dict:
    found = repair.repair(spark.createDataFrame(rows, TURNS).repartition(partitions))
    digests = {row["conv_id"]: row["sha256"] for row in repair.transcript_digests(found.turns).collect()}
    nothing = sha256(b"").hexdigest()
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    return {row["conv_id"]: (*(row[name] for name in names), digests.get(row["conv_id"], nothing)) for row in found.conversations.collect()}


def made_up(seed: int, conversations: int, most: int) -> list[tuple]:
    rng = random.Random(seed)
    texts = ["Yes.", "No!", "Why?", "well", "", " \t", "so. \n", "A longer answer.", "é", None]
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None]
    return [
        (n, rng.choice([at, at, at, at + 3, None]), rng.choice(roles), rng.choice([f"Turn {at}.", *texts]), None, None)
        for n in range(conversations) for at in range(rng.randint(1, most))
    ]


def test_edits_equal_a_search_of_all_edits(spark, monkeypatch):
    """Many short conversations, and long ones in pieces of four turns."""
    rows = made_up(1, 250, 9)
    assert repaired(spark, rows) == searched(rows)
    monkeypatch.setattr(repair, "PIECE_BITS", 2)
    rows = made_up(2, 12, 60)
    assert repaired(spark, rows) == searched(rows)


def test_grammar_writes_out_the_sequences():
    rng = random.Random(3)
    sequences = [bytes(rng.choice([3, 6, 6, 7]) for _ in range(rng.randint(1, 40))) for _ in range(200)] + [bytes([6] * 100)]
    rules, shortened = repair.grammar(sequences)

    def written(symbol: int) -> bytes:
        return bytes([symbol]) if symbol < repair.KINDS else b"".join(map(written, rules[symbol - repair.KINDS]))

    assert rules and [b"".join(map(written, symbols)) for symbols in shortened] == sequences


def test_odd_rows(spark):
    rows = [(None, 1, "user", "Hi.", None, None), (None, 2, "assistant", "Hello.", None, None), (1, None, None, None, None, None)]
    rows += [(2, 5, "system", "Be brief.", None, None)] * 2
    assert repaired(spark, rows) == searched(rows)
    empty = repair.repair(spark.createDataFrame([], TURNS))
    assert empty.conversations.count() == empty.turns.count() == repair.transcript_digests(empty.turns).count() == 0
