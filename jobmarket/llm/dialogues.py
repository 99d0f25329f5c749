"""Repair of conversations whose turns do not alternate as they should.

A sound conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn.  Turns may be kept, given another role,
deleted or inserted, at a price; the cheapest repair wins.

The repair is parsed bottom-up over spans of turns.  A nonterminal stands for
two positions in the pattern above, and derives a span if repairing its turns
leads from one position to the other.  Every rule splits a nonterminal in two
at some position between (``[p,q] -> [p,m] [m,q]``), so the grammar is in
Chomsky normal form.  A cell holds the least (cost, audit) of a span and
nonterminal, and is closed under insertions before and behind the span.  As
any split of a span reaches every derivation, one split a span is enough:
spans double in length until one covers the conversation.

Long conversations are parsed in parts, side by side, and only the parts'
cells are brought together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.llm.storage import stored
from jobmarket.llm.words import SPACE_CHARS

KEEP, REROLE, DELETE, INSERT = (0, "K"), (2, "R"), (3, "D"), (2, "I")
UNFINISHED = 1
# Positions in the pattern: at the start, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ALLOWED = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
COMPLETE = (START, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}
PART = 1024

Cells = dict[tuple[int, int], tuple[int, str]]


def combine(left: Cells, right: Cells) -> Cells:
    """Cells of two adjacent spans taken together."""
    out: Cells = {}
    for (p, m), (cost, audit) in left.items():
        for (n, q), (more, rest) in right.items():
            if m == n:
                found = (cost + more, audit + rest)
                if (p, q) not in out or found < out[p, q]:
                    out[p, q] = found
    return out


def insertions() -> Cells:
    """Cells of the empty span: any number of inserted turns."""
    cells: Cells = {(p, p): (0, "") for p in range(4)}
    step = cells | {(p, q): INSERT for (p, role), q in ALLOWED.items() if role != "s"}
    while (wider := combine(cells, step)) != cells:
        cells = wider
    return cells


EMPTY = insertions()


@lru_cache(1 << 12)
def parse(turns: str) -> Cells:
    """Cells of a span.  Each turn is two characters: its role's initial (``-`` for any that the
    pattern lacks), and ``x`` if it must go, ``t`` if it is unfinished or else ``.``."""
    if len(turns) > 2:
        half = 2 << (len(turns) // 2 - 1).bit_length() - 1
        return combine(parse(turns[:half]), parse(turns[half:]))
    if not turns:
        return EMPTY
    role, fault = turns
    cells: Cells = {(p, p): DELETE for p in range(4)}
    if fault != "x":
        extra = UNFINISHED if fault == "t" else 0
        rerole = {(p, q): (REROLE[0] + extra, REROLE[1]) for (p, to), q in ALLOWED.items() if to != "s"}
        cells |= rerole | {(p, q): (KEEP[0] + extra, KEEP[1]) for (p, own), q in ALLOWED.items() if own == role}
    return combine(combine(EMPTY, cells), EMPTY)


def repair(parts: list[str]) -> tuple[int, str, list[tuple[int, str]]]:
    """Cost and audit of the cheapest repair of a conversation, and for each of its parts the
    position that it starts from and its share of the audit."""
    reached = {START: (0, "", [])}
    for part in parts:
        onward = {}
        for (p, q), (cost, audit) in parse(part).items():
            if p in reached:
                before, so_far, steps = reached[p]
                found = (before + cost, so_far + audit, [*steps, (p, audit)])
                if q not in onward or found[:2] < onward[q][:2]:
                    onward[q] = found
        reached = onward
    return min(reached[q] for q in COMPLETE if q in reached)


def edited_turns(turns: str, start: int, audit: str) -> list[tuple[int, int, str | None]]:
    """``(turn number, place, new role)`` for every turn that a part's repair leaves.  Inserted turns
    have the number of the turn before them, from -1 on, and places from 1 on; kept roles are None."""
    out, at, place, position = [], -1, 0, start
    for edit in audit:
        at, place = (at, place + 1) if edit == "I" else (at + 1, 0)
        if edit == "K":
            position = ALLOWED[position, turns[2 * at]]
            out.append((at, place, None))
        elif edit != "D":
            position = ASSISTANT if position == USER else USER
            out.append((at, place, ROLES[position]))
    return out


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Turns in order, numbered by ``at``, with the role's initial and the first ``fault`` that applies."""
    named = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    # Equal turns are counted, not carried along, and only the earliest has not been seen before.
    equal = named.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
    early = equal.groupBy("conv_id", "role", "text").agg(F.min(F.struct(F.col("turn").isNotNull(), "turn")).alias("first"))
    e = early.select(*[F.col(c).alias("_" + c) for c in ("conv_id", "role", "text")], F.col("first.turn").alias("_turn"))
    new = equal.join(e, F.col("conv_id").eqNullSafe(F.col("_conv_id")) & F.col("turn").eqNullSafe(F.col("_turn"))
                     & (F.col("role") == F.col("_role")) & (F.col("text") == F.col("_text")), "left")
    each = new.select("conv_id", "turn", "role", "text", F.col("_role").isNotNull().alias("new"),
                      F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy"))
    end = F.right(F.rtrim("text", F.lit(SPACE_CHARS)), F.lit(1))
    fault = F.when(end == "", "blank").when(~F.col("new") | (F.col("copy") > 1), "duplicate").when(~end.isin(*".!?"), "truncated")
    order = ["conv_id", "turn", "role", "text"]
    return each.withColumn("fault", fault).repartitionByRange(*order).sortWithinPartitions(*order, "copy").select(
        F.monotonically_increasing_id().alias("at"), *order, "fault")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired turns, and a report with one row per conversation.

    ``turns(conv_id, turn, role, text)`` are taken by ``turn``, nulls first,
    and within one by role and text; other columns are ignored.  A null role
    or text counts as a space.  Turns with a blank text go, and so do those
    whose role and text an earlier turn has, repeated rows included.

    Repaired turns are ``conv_id, at, place, role, text``, ordered within a
    conversation by ``at`` and ``place``; inserted ones have an empty text.
    The report has ``conv_id``, the missing turn numbers (``gaps``), how many
    turns are ``blank``, ``duplicate`` or ``truncated`` (the first that
    applies), how many neighbours have roles in an ``illegal`` order, and the
    repair's ``cost`` and ``audit``: the initials of its edits (keep, rerole,
    delete, insert).
    """
    rows = stored(numbered_turns(turns), "turns")
    initial = F.left("role", F.lit(1))
    symbol = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("-"),
                      F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", "t").otherwise("."))
    parts = rows.groupBy("conv_id", F.expr(f"at div {PART}").alias("part")).agg(
        F.sort_array(F.collect_list(F.struct("at", symbol.alias("symbol")))).alias("turns")).select(
        "conv_id", F.col("turns")[0]["at"].alias("at"), F.array_join("turns.symbol", "").alias("turns"))

    @F.pandas_udf("cost long, audit string, illegal long, parts array<struct<start: int, audit: string>>")
    def repaired(conversations: pd.Series) -> pd.DataFrame:
        out = []
        for spans in conversations:
            cost, audit, steps = repair(list(spans))
            roles = "".join(spans)[::2]
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in pairwise(roles))
            out.append((cost, audit, illegal, [{"start": p, "audit": a} for p, a in steps]))
        return pd.DataFrame(out, columns=["cost", "audit", "illegal", "parts"])

    whole = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("at", "turns"))).alias("spans"))
    plans = stored(whole.select("conv_id", "spans", repaired("spans.turns").alias("r")), "repairs")

    @F.pandas_udf("array<struct<number: long, place: int, role: string>>")
    def edited(spans: pd.Series, starts: pd.Series, audits: pd.Series) -> pd.Series:
        return pd.Series([[{"number": n, "place": p, "role": r} for n, p, r in edited_turns(*step)] for step in zip(spans, starts, audits)])

    shares = plans.select("conv_id", F.explode(F.arrays_zip("spans", "r.parts")).alias("s")).select(
        "conv_id", F.col("s.spans.at").alias("first"), F.explode(edited("s.spans.turns", "s.parts.start", "s.parts.audit")).alias("e"))
    left = shares.select("conv_id", (F.col("first") + F.col("e.number")).alias("at"), "e.place", F.col("e.role").alias("new_role"))
    kept = rows.select(F.col("at").alias("own"), "role", "text")
    fixed = left.join(kept, F.when(F.col("place") == 0, F.col("at")) == F.col("own"), "left").select(
        "conv_id", "at", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    counted = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    results = plans.select(F.col("conv_id").alias("_conv_id"), "r.illegal", "r.cost", "r.audit")
    report = counted.join(results, F.col("conv_id").eqNullSafe(F.col("_conv_id"))).drop("_conv_id")
    return fixed, report


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's ``role:text`` turns, joined by newlines in the order
    of ``at`` and ``place``.  A conversation is read turn by turn, however long it is."""

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, digest = None, None
        for batch in batches:
            done = []
            for key, role, text in zip(batch["key"], batch["role"], batch["text"]):
                if digest is None or key != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = key, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode("utf-8", "replace"))
            yield pd.DataFrame(done, columns=["key", "sha256"])
        if digest is not None:
            yield pd.DataFrame([(current, digest.hexdigest())], columns=["key", "sha256"])

    # Ids travel as text, so that any type and null survive pandas.
    keyed = turns.select(F.to_json(F.struct("conv_id")).alias("key"), "at", "place", "role", "text")
    hashed = keyed.repartition("key").sortWithinPartitions("key", "at", "place").select("key", "role", "text").mapInPandas(
        digests, "key string, sha256 string")
    schema = turns.select("conv_id").schema
    return hashed.select(F.from_json("key", schema)["conv_id"].alias("conv_id"), "sha256")
