"""Conversation repair against a search of all edits, and fingerprints of texts."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from pyspark.sql import functions as F

from jobmarket.llm.dialogues import conversation_digests, edited_turns, repair, repair_conversations
from jobmarket.llm.fuzzyprints import edits, fingerprint, fingerprint_of, likeness, likeness_of

TURNS = "conv_id long, turn int, role string, text string, at string"
SOUND = re.compile("(s?(ua)+)?")


def cheapest(turns: str) -> tuple[int, str, str]:
    """All ways to edit a few turns, with up to two insertions in every gap."""
    gaps = [(2 * n, "I" * n, "".join(r)) for n in range(3) for r in product("ua", repeat=n)]
    choices = [gaps]
    for role, fault in zip(turns[::2], turns[1::2]):
        late = fault == "t"
        stay = [] if fault == "x" else [(late, "K", role), (2 + late, "R", "u"), (2 + late, "R", "a")]
        choices += [[(3, "D", ""), *stay], gaps]
    found = ((sum(e[0] for e in way), "".join(e[1] for e in way), "".join(e[2] for e in way)) for way in product(*choices))
    return min(f for f in found if SOUND.fullmatch(f[2]))


def test_repair_is_the_cheapest_of_all():
    turns = [r + f for r in "sua-" for f in ".tx"]
    for spans in [[], *product(turns, repeat=1), *product(turns, repeat=2), ("a.", "s.", "u."), ("u.", "ut", "-.")]:
        cost, audit, steps = repair(list(spans))
        assert (cost, audit) == cheapest("".join(spans))[:2]
        assert "".join(a for _, a in steps) == audit


def test_parts_and_whole_agree():
    turns = "u.a.uta.s.uxa.a.u.-.atu."
    whole = repair([turns])
    for cut in range(0, len(turns), 2):
        assert repair([turns[:cut], turns[cut:]])[:2] == whole[:2]
    assert edited_turns("s.u.", 0, "KKI") == [(0, 0, None), (1, 0, None), (1, 1, "assistant")]


def test_conversations_are_repaired(spark):
    # Made-up chat turns with faults.
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
        (2, None, "system", "Be kind."), (2, 3, "user", "Why?"), (2, 3, "user", "Why?"), (2, 5, "assistant", "Because"),
        (3, 0, None, "Who."), (3, 1, "user", None), (None, 1, "user", " \n"), (4, 0, "assistant", "x." * 100_000)]
    rows += [(5, i, "user" if i % 2 == 0 else "assistant", f"{i}.") for i in range(3000)]
    fixed, report = repair_conversations(spark.createDataFrame([(*r, "x") for r in rows], TURNS))
    got = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KK"), 2: (1, 0, 1, 1, 1, 4, "KKDK"), 3: (0, 1, 0, 0, 1, 6, "DD"), None: (0, 1, 0, 0, 0, 3, "D"),
        4: (0, 0, 0, 0, 0, 2, "IK"), 5: (0, 0, 0, 0, 0, 0, "K" * 3000)}
    assert [tuple(r) for r in fixed.where("conv_id = 4").orderBy("at", "place").select("role", F.length("text")).collect()] == [
        ("user", 0), ("assistant", 200_000)]
    digests = {r.conv_id: r.sha256 for r in conversation_digests(fixed).collect()}
    assert digests[2] == hashlib.sha256(b"system:Be kind.\nuser:Why?\nassistant:Because").hexdigest()
    assert digests[5] == hashlib.sha256("\n".join(f"{r}:{t}" for c, _, r, t in rows if c == 5).encode()).hexdigest()
    assert set(digests) == {1, 2, 4, 5}
    fixed, report = repair_conversations(spark.createDataFrame([], TURNS))
    assert fixed.count() == report.count() == 0


def test_fingerprints_tell_edited_from_other_texts(spark):
    rng = random.Random(3)
    text = lambda n: " ".join(f"w{rng.randrange(10**5)}" for _ in range(n))
    for n in (40, 300, 5000):
        a, b = text(n), text(n)
        edited = a[: len(a) // 2] + "new words" + a[len(a) // 2 :]
        assert likeness(fingerprint(a), fingerprint(edited)) > 0.7 and likeness(fingerprint(a), fingerprint(b)) < 0.2
    rows = [(1, None), (2, ""), (3, "a" * 1_000_000), (4, "short"), (5, "short")]
    found = {r.doc_id: r for r in spark.createDataFrame(rows, "doc_id long, text string").select(
        "doc_id", fingerprint_of("text").alias("f"), likeness_of(fingerprint_of("text"), F.lit(fingerprint("short"))).alias("s")).collect()}
    assert found[1].f == found[2].f and found[4].f == found[5].f and found[4].s == 1 and found[1].s == 0
    assert likeness(None, found[1].f) == 0 and likeness(found[1].f, found[2].f) == 1


def test_signature_edits_match_the_plain_table():
    rng = random.Random(4)
    for _ in range(300):
        a, b = ([rng.choice("abcd") for _ in range(rng.randrange(70))] for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        assert edits(a, b) == row[-1]
