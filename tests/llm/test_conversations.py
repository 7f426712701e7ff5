"""Repairs of conversations against a search over all of them, on made-up turns."""

import hashlib
import itertools
import random
import re

import pytest

from carepulse.llm.conversations import repair_conversations, repair_report

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place int, audit string"  # the last two clash
SPACE = " \t\n\r\x0b\x0c"


def table(spark, turns):
    return spark.createDataFrame([(*t, 1, "x") for t in turns], SCHEMA).repartition(3)


def faults(turns):
    """First fault of each turn: b, d, t or -."""
    seen, found = set(), []
    for role, text in turns:
        end = text.strip(SPACE)
        found.append("b" if not end else "d" if (role, text) in seen else "-" if end[-1] in ".!?" else "t")
        seen.add((role, text))
    return found


def cheapest(turns):
    """Shortest path over places and the role initials so far, with every legal prefix tried."""
    kinds = faults(turns)
    legal = re.compile(r"(s?(ua)+)?")
    begins = re.compile(r"s?(ua)*u?")
    best = {("", 0): (0, "", ())}
    n = len(turns)

    def better(store, key, value):
        if key not in store or value[:2] < store[key][:2]:
            store[key] = value
            return True
        return False

    for at in range(n + 1):
        here = {k: v for k, v in best.items() if k[1] == at}
        queue = list(here)
        while queue:  # inserts
            key = queue.pop()
            cost, audit, out = best[key]
            for role in ("user", "assistant"):
                initials = shortened(key[0] + role[0])
                if len(audit) < 3 * n + 3 and begins.fullmatch(initials) and better(best, (initials, at), (cost + 3, audit + "I", (*out, f"{role}:"))):
                    queue.append((initials, at))
        if at == n:
            break
        role, text = turns[at]
        for (initials, _), (cost, audit, out) in [(k, v) for k, v in best.items() if k[1] == at]:
            better(best, (initials, at + 1), (cost + 4, audit + "D", out))
            if kinds[at] in "bd":
                continue
            for edit, new, price in (("K", role, 0), ("R", "user", 3), ("R", "assistant", 3)):
                grown = shortened(initials + (new[:1] or "?"))
                if begins.fullmatch(grown):
                    better(best, (grown, at + 1), (cost + price + 3 * (kinds[at] == "t"), audit + edit, (*out, f"{new}:{text}")))
    cost, audit, out = min(v for (initials, at), v in best.items() if at == n and legal.fullmatch(initials))
    return cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()


def shortened(initials):
    """Longer conversations continue as those with one pair do."""
    return re.sub(r"^s?(ua)+(?=ua)", "", initials) if len(initials) > 4 else initials


def expected(turns):
    by = {}
    for conv, turn, role, text, *_ in turns:
        role, text = (" " if x is None else x for x in (role, text))
        digest = hashlib.md5(f"{len(role)} {role}{text}".encode()).hexdigest()
        by.setdefault(conv, []).append(((turn is not None, turn or 0), role, digest, text, turn))
    out = {}
    for conv, rows in by.items():
        rows.sort()
        said = [(r[1], r[3]) for r in rows]
        numbers = {r[4] for r in rows} - {None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        kinds = faults(said)
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(said))
        out[conv] = (gaps, *(kinds.count(k) for k in "bdt"), illegal, *cheapest(said))
    return out


def random_turns(rng, conv, n):
    roles = ["system", "user", "assistant", "tool", None, ""]
    texts = ["Yes.", "No", " ", "", None, "Why?\n", "été!", "a b"]
    return [(conv, rng.choice([None, k, k, k, k + 3]), rng.choice(roles[: rng.choice([3, 3, 6])]), rng.choice(texts) if k % 3 else f"line {k}.") for k in range(n)]


@pytest.mark.parametrize("segment", [3, 256])
def test_repairs_are_the_cheapest(spark, segment):
    rng = random.Random(segment)
    turns = [t for conv in range(120) for t in random_turns(rng, conv, rng.randint(1, 12))]
    turns += random_turns(rng, None, 5) + [(500, k, "user" if k % 2 == 0 else "assistant", f"turn {k}." * 99) for k in range(40)]
    turns += [(501, 7, "user", "the same again.")] * 30
    want = expected(turns)
    docs = table(spark, turns)
    report = {r.conv_id: tuple(r)[1:] for r in repair_report(docs, docs).collect()} if segment == 256 else None
    repairs = {r.conv: tuple(r)[1:] for r in repair_conversations(docs, segment=segment)[0].collect()}
    assert repairs == {"" if k is None else str(k): v[:-1] for k, v in want.items()}
    assert report is None or report == want


def test_conversations_without_turns(spark):
    docs = table(spark, [(1, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 1, "assistant", "Hello.")])
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(docs.where("conv_id = 2"), docs).collect()}
    assert got[1] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest()) and got[2][5:7] == (0, "KK")
    assert repair_report(docs.where("conv_id = 3"), docs.where("conv_id = 3")).count() == 0
