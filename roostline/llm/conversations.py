"""Repair of conversation structure at the least cost, by tables of whole blocks of turns.

A well-formed conversation is an optional system turn and then pairs of a user
and an assistant turn, or nothing. Turns can be kept, given another role,
deleted or inserted, each at a price. What it costs to repair the rest of a
conversation depends on the last turn kept before it, so it is a vector of four
costs. Up to a constant only few such vectors occur. For every one of them and
every block of four turns, a table holds the vector before the block, so a
conversation is worked off from its end with one lookup per block. To read the
edits from the start, each block is expanded backward again from its end vector;
among equally cheap edits the first in alphabetical order is taken.

A turn is reduced to one letter before a conversation's turns are brought
together, in strings of a bounded length first, so that even one very long
conversation moves no texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import product
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roostline.llm.scratch import stored

SPACES = r"[\x20\x09-\x0D]"
#: What a turn does to the structure, by the initial of its role: s(ystem), u(ser), a(ssistant) or another (x).
#: Capitals mark truncated turns; blank and repeated turns, which must go, have a letter of their own beside their role.
FINE, TRUNCATED, REMOVED = "suax", "SUAX", "1234"
KINDS = FINE + TRUNCATED + "1"  # the roles of turns that must go make no difference to the costs
BLOCK = 4
CHUNK_BITS = 12
#: After nothing, a system, a user or an assistant turn: which turn may follow, and to which state it leads.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
INSERTED = (2, 2, 3, 2)
ACCEPTED = (0, 3)
ROLES = "?sua"  # the role of the turn that leads to each state
UNREACHED = 1 << 20
LEGAL = {"su", "ua", "au"}
_EVERY = FINE + TRUNCATED + REMOVED
CODES = str.maketrans({kind: chr(KINDS.index("1" if kind in REMOVED else kind)) for kind in _EVERY})
INITIALS = str.maketrans(_EVERY, FINE * 3)
AUDIT = str.maketrans("UAkdua", "IIKDRR")
PLANS = pa.schema(
    [
        ("conversation", pa.struct([(name, pa.int64()) for name in ("conv_id", "gaps", "blank", "duplicate", "truncated")])),
        ("illegal", pa.int64()),
        ("cost", pa.int64()),
        ("audit", pa.string()),
        ("pieces", pa.list_(pa.struct([("first", pa.int64()), ("edits", pa.list_(pa.string()))]))),
    ]
)


@dataclass(frozen=True)
class RepairCosts:
    """Prices of the edits; ``truncated`` is added for every truncated turn that stays."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


class Repairs:
    """Cost vectors, and how single turns and whole blocks of turns change them."""

    def __init__(self, costs: RepairCosts):
        self.costs = costs
        self.vectors: list[tuple[int, ...]] = []
        self.known: dict[tuple[int, ...], int] = {}
        self.end, self.end_cost = self._named(self._with_inserts([0 if state in ACCEPTED else UNREACHED for state in range(4)]))
        steps = []
        for vector in self.vectors:  # grows while new vectors turn up
            steps.append([self._named(self._before(kind, vector)) for kind in KINDS])
        one = np.array(steps, dtype=np.int64)
        self.before, self.added = one[:, :, 0].tolist(), one[:, :, 1].tolist()
        self.block_before, self.block_added = self._blocks(one)
        self.edits: dict[tuple[int, int, int], tuple[str, int]] = {}

    def _named(self, vector: list[int]) -> tuple[int, int]:
        """The number of a vector less its least cost, and that cost."""
        least = min(vector)
        normal = tuple(cost - least for cost in vector)
        if normal not in self.known:
            self.known[normal] = len(self.vectors)
            self.vectors.append(normal)
        return self.known[normal], least

    def _with_inserts(self, costs: list[int]) -> list[int]:
        for _ in range(3):  # from any state, two inserted turns lead to every state that can be reached
            costs = [min(cost, self.costs.insert + costs[INSERTED[state]]) for state, cost in enumerate(costs)]
        return costs

    def choices(self, kind: str, state: int) -> Iterator[tuple[str, int, int]]:
        """(edit, price, next state) for one turn, in alphabetical order of the edits D, K and R."""
        yield "D", self.costs.delete, state
        if kind in FINE + TRUNCATED:
            extra = self.costs.truncated if kind in TRUNCATED else 0
            if kind.lower() in NEXT[state]:
                yield "K", extra, NEXT[state][kind.lower()]
            yield "R", self.costs.rerole + extra, INSERTED[state]

    def _before(self, kind: str, after: tuple[int, ...]) -> list[int]:
        """The cost vector before a turn, given that after it."""
        return self._with_inserts([min(price + after[to] for _, price, to in self.choices(kind, state)) for state in range(4)])

    def _blocks(self, one: np.ndarray) -> tuple[list[list[int]], list[list[int]]]:
        """For every vector and block of turns: the vector before the block, and what the least cost grows by."""
        blocks = np.array(list(product(range(len(KINDS)), repeat=BLOCK)))
        vector = np.repeat(np.arange(len(self.vectors))[:, None], len(blocks), axis=1)
        added = np.zeros_like(vector)
        for at in reversed(range(BLOCK)):
            kind = blocks[None, :, at]
            added += one[vector, kind, 1]
            vector = one[vector, kind, 0]
        return vector.tolist(), added.tolist()

    def repair(self, kinds: str) -> tuple[int, list[str]]:
        """The least cost, and for each turn its edit.

        An edit is k(eep), d(elete), or u or a for the new role, after a U or A for
        each user or assistant turn inserted before it. The last entry holds what is
        inserted at the end.
        """
        codes = np.frombuffer(kinds.translate(CODES).encode("latin-1"), dtype=np.uint8).astype(np.int64)
        head = len(codes) % BLOCK
        blocks = codes[head:].reshape(-1, BLOCK) @ len(KINDS) ** np.arange(BLOCK - 1, -1, -1)
        vector, cost, ends = self.end, self.end_cost, []
        for block in blocks[::-1].tolist():
            ends.append(vector)
            cost += self.block_added[vector][block]
            vector = self.block_before[vector][block]
        ends.append(vector)
        for code in codes[:head][::-1].tolist():
            cost += self.added[vector][code]
            vector = self.before[vector][code]
        cost += self.vectors[vector][0]

        edits, state, codes = [], 0, codes.tolist()
        for end, stop in zip(reversed(ends), range(head, len(codes) + 1, BLOCK)):
            block = codes[max(stop - BLOCK, 0) : stop]
            after = [end]
            for code in block[:0:-1]:
                after.append(self.before[after[-1]][code])
            for code, vector in zip(block, reversed(after)):
                edit, state = self.edit(code, state, vector)
                edits.append(edit)
        return cost, [*edits, self._inserted_at_end(state)]

    def edit(self, code: int, state: int, after: int) -> tuple[str, int]:
        """The first in alphabetical order (D, I, K, R) of the cheapest edits of one turn, and the state after it."""
        key = code, state, after
        if key not in self.edits:
            here, added, following = self.vectors[self.before[after][code]], self.added[after][code], self.vectors[after]
            inserted = ""
            while True:
                cheapest = {edit: to for edit, price, to in self.choices(KINDS[code], state) if price + following[to] == here[state] + added}
                if "D" in cheapest or here[state] != self.costs.insert + here[INSERTED[state]]:
                    break
                state = INSERTED[state]
                inserted += ROLES[state].upper()
            edit = min(cheapest)
            to = cheapest[edit]
            self.edits[key] = inserted + (ROLES[to] if edit == "R" else edit.lower()), to
        return self.edits[key]

    def _inserted_at_end(self, state: int) -> str:
        inserted = ""
        while state not in ACCEPTED:
            state = INSERTED[state]
            inserted += ROLES[state].upper()
        return inserted


@cache
def _repairs(costs: RepairCosts) -> Repairs:
    return Repairs(costs)


def examined(turns: DataFrame) -> DataFrame:
    """All turns in order, written once: ``place`` rises along each conversation, ``kind`` is the turn's letter.

    ``fault`` is the first that applies: blank, duplicate (role and text stood
    earlier in the conversation) or truncated (the last character that is no
    space doesn't end a sentence). Turns with equal numbers are put in the order of role
    and text, those without a number come first. Rows are dealt by conversation and
    turn, so a long conversation is spread over many tasks.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    dealt = turns.select("conv_id", F.col("turn").cast("long"), role, text).repartitionByRange("conv_id", "turn")
    placed = dealt.sortWithinPartitions("conv_id", "turn", "role", "text").withColumn("place", F.monotonically_increasing_id())
    ordered = stored(placed.withColumn("digest", F.md5(F.concat_ws(":", F.length("role"), "role", "text").cast("binary"))), "conversations")

    first = ordered.groupBy("conv_id", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    blank, ended = ~F.col("text").rlike(SPACES.replace("[", "[^", 1)), F.col("text").rlike(rf"[.!?]{SPACES}*\z")
    fault = F.when(F.col("blank"), F.lit("blank")).when(F.col("new").isNull(), F.lit("duplicate")).when(~F.col("ended"), F.lit("truncated"))
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin(*FINE), initial).otherwise(F.lit("x"))
    thin = ordered.select("conv_id", "turn", "place", initial.alias("initial"), blank.alias("blank"), ended.alias("ended"))
    found = thin.join(first, "place", "left").withColumn("fault", fault)
    marked = F.when(F.col("fault") == "truncated", F.upper("initial")).when(F.col("fault").isNotNull(), F.translate("initial", FINE, REMOVED))
    kinds = found.select("place", "fault", F.coalesce(marked, "initial").alias("kind"))
    return stored(ordered.drop("digest").join(kinds, "place"), "conversations")


def _planned(costs: RepairCosts):
    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repairs = _repairs(costs)
        for batch in batches:
            rows = []
            for conversation, parts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                kinds = "".join(part["kinds"] for part in parts)
                roles = kinds.translate(INITIALS)
                illegal = sum(pair not in LEGAL for pair in map(add, roles, roles[1:]))
                cost, edits = repairs.repair(kinds)
                edits[-2:] = ["".join(edits[-2:])]  # what is inserted at the end goes with the last turn
                ends = np.cumsum([len(part["kinds"]) for part in parts]).tolist()
                pieces = [{"first": part["first"], "edits": edits[end - len(part["kinds"]) : end]} for part, end in zip(parts, ends)]
                rows.append({"conversation": conversation, "illegal": illegal, "cost": cost, "audit": "".join(edits).translate(AUDIT), "pieces": pieces})
            yield pa.RecordBatch.from_pylist(rows, PLANS)

    return plan


def repair_plans(turns: DataFrame, costs: RepairCosts = RepairCosts()) -> DataFrame:
    """The cheapest repair of each conversation of ``examined`` turns.

    Returns (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit,
    pieces). ``gaps`` counts the turn numbers missing between the first and the
    last, ``illegal`` the neighbours that may not follow each other. ``audit``
    has a letter per edit in order: K(eep), R(erole), D(elete), I(nsert).
    """
    part = F.array_sort(F.collect_list(F.struct("place", "kind")))
    faults = [F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")]
    chunks = turns.groupBy("conv_id", F.shiftright("place", CHUNK_BITS).alias("chunk")).agg(
        F.min("place").alias("first"), F.array_join(F.transform(part, lambda t: t["kind"]), "").alias("kinds"), *faults
    )
    parts = F.array_sort(F.collect_list(F.struct("first", "kinds"))).alias("parts")
    whole = chunks.groupBy("conv_id").agg(parts, *[F.sum(fault).alias(fault) for fault in ("blank", "duplicate", "truncated")])
    span = F.max("turn").cast("decimal(20,0)") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = turns.groupBy(F.col("conv_id").alias("counted")).agg(F.coalesce(span, F.lit(0)).try_cast("long").alias("gaps"))
    whole = whole.join(gaps, F.col("conv_id").eqNullSafe(F.col("counted")))
    facts = F.struct("conv_id", "gaps", "blank", "duplicate", "truncated").alias("conversation")
    packed = whole.select(facts, "parts")
    schema = f"conversation {packed.schema['conversation'].dataType.simpleString()}, illegal long, cost long, audit string, pieces array<struct<first: long, edits: array<string>>>"
    return packed.mapInArrow(_planned(costs), schema).select("conversation.*", "illegal", "cost", "audit", "pieces")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of every conversation after its repair: (conv_id, place, number, role, text), ordered by place and number."""
    pieces = plans.select(F.explode("pieces").alias("piece")).select("piece.first", F.posexplode("piece.edits").alias("at", "edit"))
    edits = pieces.select((F.col("first") + F.col("at")).alias("place"), "edit")
    new_role = F.when(F.lower("letter") == "u", F.lit("user")).when(F.lower("letter") == "a", F.lit("assistant")).otherwise(F.col("role"))
    inserted = F.col("letter").isin("U", "A")
    done = turns.select("conv_id", "place", "role", "text").join(edits, "place")
    done = done.select("conv_id", "place", "role", "text", F.posexplode(F.filter(F.split("edit", ""), lambda c: c != "")).alias("number", "letter"))
    return done.where("letter != 'd'").select("conv_id", "place", "number", new_role.alias("role"), F.when(inserted, F.lit("")).otherwise(F.col("text")).alias("text"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash per conversation, fed turn by turn, so that no conversation is held whole."""
    current, digest = None, None
    for batch in batches:
        done = []
        for conv_id, role, text in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "role", "text"))):
            if digest is None or conv_id != current:
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = conv_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield _digest_batch(done, batch.schema.field("conv_id").type)
    if digest is not None:
        yield _digest_batch([(current, digest.hexdigest())], batch.schema.field("conv_id").type)


def _digest_batch(done: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], id_type), pa.array([d[1] for d in done], pa.string())], ["conv_id", "sha256"])


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation written as lines ``role:text``."""
    rows = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place", "number").select("conv_id", "role", "text")
    return rows.mapInArrow(_digests, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, sha256 string")


def repair_conversations(turns: DataFrame, costs: RepairCosts = RepairCosts()) -> DataFrame:
    """Report the faults and the cheapest repair of each conversation in ``turns`` (conv_id, turn, role, text).

    Returns the columns of ``repair_plans`` without ``pieces``, and
    ``repaired_sha256``, a hash of the repaired transcript. A null role or text
    counts as an empty one, rows without conv_id are one conversation, repeated
    turns are duplicates, and other columns are ignored. A conversation that is
    deleted as a whole has the hash of an empty text.
    """
    turns = examined(turns)
    plans = stored(repair_plans(turns, costs), "conversations")
    digests = transcript_digests(repaired_turns(turns, plans)).withColumnRenamed("conv_id", "digested")
    report = plans.join(digests, plans["conv_id"].eqNullSafe(digests["digested"]), "left")
    sha256 = F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")
    return report.select(*[c for c in plans.columns if c != "pieces"], sha256)
