"""Conversation repair against all possible edits, and in small chunks against one whole."""

import hashlib
import itertools
import random
import re

import pytest

from trajlake.llm import conversation_repair as C

COLUMNS = "conv_id long, turn long, role string, text string, at string, chunk string, fault string"
INSERTS = ["", "u", "a", "ua", "au"]


def cheapest_of_all(codes):
    """Cost, edits and role initials of the best repair, found by trying every one."""
    choices = []
    for code in codes:
        stay = [] if code == "-" else [("K", 5 * code.isupper(), code.lower()), *(("R", 1 + 5 * code.isupper(), r) for r in "ua")]
        choices.append([(i, *edit) for i in INSERTS for edit in [("D", 2, ""), *stay]])
    found = []
    for edits in itertools.product(*choices):
        for tail in INSERTS:
            roles = "".join(i + r for i, _, _, r in edits) + tail
            if re.fullmatch("(s?(ua)+)?", roles):
                audit = "".join("I" * len(i) + e for i, e, _, _ in edits) + "I" * len(tail)
                found.append((sum(c for _, _, c, _ in edits) + 5 * audit.count("I"), audit, roles))
    return min(found)


def test_trace_equals_the_best_of_all_edits():
    for n in range(4):
        for codes in itertools.product("-suaxUA", repeat=n):
            made = C.trace("".join(codes), C.AT_END, True, [C.NOTHING])[0]
            cost, audit, _ = cheapest_of_all(codes)
            assert (made["cost"], made["edits"]) == (cost, audit), codes


def made_up_turns(count, seed):
    """Made-up turns with every fault: blanks, repeats, cut-off texts, odd roles, nulls and missing numbers."""
    draw = random.Random(seed)
    rows = []
    for conv in (1, 2, 3, None):
        for turn in range(count if conv == 1 else draw.randint(1, 9)):
            role = draw.choices(["user", "assistant", "system", "tool", None], [8, 8, 1, 1, 1])[0]
            text = draw.choices([f"Line {turn}.", "Same again.", f"cut off {turn}", " \n", None], [12, 2, 2, 1, 1])[0]
            if draw.random() < 0.9:
                rows.append((conv, turn if draw.random() < 0.97 else None, role, text, "x", "x", "x"))
    return rows


def by_reading_through(rows):
    """The report and the digest from one pass over each conversation's rows."""
    out = {}
    for conv in {r[0] for r in rows}:
        mine = [(t, r or " ", x or " ") for c, t, r, x, *_ in rows if c == conv]
        mine.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
        seen, codes, faults = set(), "", []
        for _, role, text in mine:
            body = text.strip(" \t\n\v\f\r")
            fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
            seen.add((role, text))
            initial = role[0] if role[0] in "sua" else "x"
            codes += "-" if fault in ("blank", "duplicate") else initial.upper() if fault else initial
            faults.append(fault)
        made = C.trace(codes, C.AT_END, True, [C.NOTHING])[0]
        turns, lines = iter(mine), []
        for edit, role in zip(made["edits"], made["roles"]):
            _, own, text = next(turns) if edit != "I" else (None, None, "")
            if edit != "D":
                lines.append(f"{ {'u': 'user', 'a': 'assistant'}.get(role, own) }:{text}")
        numbers = [t for t, _, _ in mine if t is not None]
        roles = [r[0] for _, r, _ in mine]
        out[conv] = (
            max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
            made["cost"], made["edits"], hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None,
        )
    return out


@pytest.mark.parametrize("bits, seed", [(14, 1), (3, 2)])
def test_equals_a_reading_of_each_conversation(spark, monkeypatch, bits, seed):
    monkeypatch.setattr(C, "CHUNK_BITS", bits)
    rows = made_up_turns(400, seed)
    report, repaired = C.repair_conversations(spark.createDataFrame(rows, COLUMNS))
    digests = {r.conv_id: r.sha256 for r in C.conversation_digests(repaired).collect()}
    got = {r.conv_id: (*tuple(r)[1:], digests.get(r.conv_id)) for r in report.collect()}
    assert got == by_reading_through(rows)


def test_costs_that_never_converge_pass_from_chunk_to_chunk(spark, monkeypatch):
    monkeypatch.setattr(C, "CHUNK_BITS", 2)
    rows = [(1, 0, "user", "Hello?")] + [(1, t, "assistant", f"cut {t}") for t in range(1, 30)] + [(1, 30, "assistant", "Yes.")]
    report, _ = C.repair_conversations(spark.createDataFrame([(*r, "x", "x", "x") for r in rows], COLUMNS))
    assert [(r.cost, r.audit) for r in report.collect()] == [(58, "K" + "D" * 29 + "K")]


def test_an_empty_table(spark):
    report, repaired = C.repair_conversations(spark.createDataFrame([], COLUMNS))
    assert report.collect() == [] and C.conversation_digests(repaired).collect() == []
