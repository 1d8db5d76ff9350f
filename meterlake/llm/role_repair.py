"""Repair the order of speakers in conversations by generalised LR parsing.

Allowed orders of roles are a grammar.  Its LR(0) automaton reads a conversation
turn by turn; where a turn does not fit, it may be deleted, given another role, or
preceded by inserted turns, each at a price.  All readings go on side by side on a
graph-structured stack: stacks share their lower parts, and readings whose stacks
are equal become one, the cheapest, then the least in ASCII order of its edits.

Texts stay out of the parser.  It sees a narrow row for each distinct turn, sorted
over the whole cluster, so a very long conversation lies in pieces on many tasks.  A
piece is read once for every stack it may start from; the pieces' results, a few
rows for each conversation, are then chained.  Only turns that stay meet their texts.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.store import stored

#: Role initials of a whole conversation: an optional system turn, then user and assistant in turns, or nothing.
GRAMMAR = (("D", ""), ("D", "T"), ("D", "sT"), ("T", "TP"), ("T", "P"), ("P", "ua"))
TERMINALS = "sua"
#: Roles that edits may give to a turn, by initial.
GIVEN = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, KEEP_TRUNCATED = 3, 4, 3, 3
#: Stands for a conversation's beginning among the stacks that a piece may start from.
BEGINNING = -1
SETTLE_TURNS = 512

#: Price and edits by stack node.
Best = dict[int, tuple[int, str]]
#: Readings that are still open: stack node, price above the cheapest, rank of the edits in ASCII order.
Readings = tuple[tuple[int, int, int], ...]


class RoleStacks:
    """The nodes of the graph-structured stack over a grammar, numbered alike in every task."""

    def __init__(self, grammar: tuple[tuple[str, str], ...] = GRAMMAR) -> None:
        self.grammar = grammar
        self.nodes: list[tuple[frozenset, int | None]] = []
        first = grammar[0][0]
        root = self._node(self._closed({(i, 0) for i, (left, _) in enumerate(grammar) if left == first}), None)
        self.done = self._node(frozenset(), root)
        self.beginning = self._reduced(root)
        #: Every node that a turn can end on.
        self.tops = list(self.beginning)
        for top in self.tops:
            for terminal in TERMINALS:
                self.tops += [after for after in self.shift(top, terminal) if after not in self.tops]

    def _closed(self, items: set[tuple[int, int]]) -> frozenset:
        """The items with all rules that may begin where one of them stands."""
        items, size = set(items), 0
        while len(items) > size:
            size = len(items)
            awaited = {self.grammar[rule][1][dot : dot + 1] for rule, dot in items}
            items |= {(i, 0) for i, (left, _) in enumerate(self.grammar) if left in awaited}
        return frozenset(items)

    def _node(self, state: frozenset, below: int | None) -> int:
        if (state, below) not in self.nodes:
            self.nodes.append((state, below))
        return self.nodes.index((state, below))

    def _push(self, below: int, symbol: str) -> int | None:
        state = self.nodes[below][0]
        moved = {(rule, dot + 1) for rule, dot in state if self.grammar[rule][1][dot : dot + 1] == symbol}
        if moved:
            return self._node(self._closed(moved), below)
        return self.done if below == 0 and symbol == self.grammar[0][0] else None

    def _reduced(self, node: int) -> list[int]:
        """The node and all nodes that reductions make of it, without those that can read nothing more."""
        found = [node]
        for top in found:
            for rule, (left, right) in enumerate(self.grammar):
                if (rule, len(right)) in self.nodes[top][0]:
                    below = top
                    for _ in right:
                        below = self.nodes[below][1]
                    pushed = self._push(below, left)
                    if pushed is not None and pushed not in found:
                        found.append(pushed)
        return [n for n in found if n == self.done or any(self._push(n, t) is not None for t in TERMINALS)]

    @cache
    def shift(self, node: int, terminal: str) -> list[int]:
        """Nodes after reading a terminal on top of ``node``."""
        pushed = self._push(node, terminal) if terminal in TERMINALS and terminal else None
        return [] if pushed is None else self._reduced(pushed)

    @cache
    def inserted(self, node: int) -> Best:
        """Nodes that inserted turns lead to, with their price and edits."""
        found = {node: (0, "")}
        reached = [node]
        for top in reached:
            for terminal in GIVEN:
                for after in self.shift(top, terminal):
                    if after not in found:
                        found[after] = (found[top][0] + INSERT, found[top][1] + "I")
                        reached.append(after)
        return found

    @cache
    def moves(self, node: int, initial: str, fault: str) -> list[tuple[int, int, str]]:
        """Ways past one turn: the node after it, their price and edits, only the best for each node."""
        best: Best = {}

        def offer(after: int, cost: int, edits: str) -> None:
            if after not in best or (cost, edits) < best[after]:
                best[after] = (cost, edits)

        for top, (cost, edits) in self.inserted(node).items():
            offer(top, cost + DELETE, edits + "D")
            if fault in ("blank", "duplicate"):
                continue
            cost += KEEP_TRUNCATED if fault == "truncated" else 0
            for after in self.shift(top, initial):
                offer(after, cost, edits + "K")
            for given in GIVEN:
                for after in self.shift(top, given):
                    offer(after, cost + REROLE, edits + "R")
        return [(after, cost, edits) for after, (cost, edits) in best.items()]

    @cache
    def step(self, readings: Readings, initial: str, fault: str) -> tuple[Readings, int, list[tuple[int, str]]]:
        """All readings after one more turn, the price they share, and the edits of each rank: an old rank and new initials.

        Few combinations of stacks, price differences and ranks ever occur, so long conversations mostly look them up.
        """
        best: dict[int, tuple[int, int, str]] = {}
        for node, cost, rank in readings:
            for after, price, edit in self.moves(node, initial, fault):
                offer = (cost + price, rank, edit)
                if after not in best or offer < best[after]:
                    best[after] = offer
        least = min(cost for cost, _, _ in best.values())
        edits = sorted({(rank, edit) for _, rank, edit in best.values()})
        return tuple((after, cost - least, edits.index((rank, edit))) for after, (cost, rank, edit) in best.items()), least, edits


class Turns(NamedTuple):
    """The distinct turns of a conversation, or of a piece of one, in order."""

    turn: list[int | None]
    row: list[int]
    initial: list[str]
    fault: list[str]
    copies: list[int]


def follow(stacks: RoleStacks, enter: int, turns: Turns) -> Best:
    """The cheapest edits from one stack through all turns to every stack they can lead to.

    Edits that end on the same turn are never one the beginning of the other, so the
    order of two readings never changes later and the worse one can go at once.
    """
    readings: Readings = tuple((node, 0, 0) for node in (stacks.beginning if enter == BEGINNING else [enter]))
    total, audits, settled = 0, [""], []
    for i, (initial, fault, copies) in enumerate(zip(turns.initial, turns.fault, turns.copies, strict=True)):
        readings, price, edits = stacks.step(readings, initial, fault)
        deleted = "D" * (copies - 1)
        total += price + DELETE * (copies - 1)
        audits = [audits[rank] + edit + deleted for rank, edit in edits]
        if i % SETTLE_TURNS == SETTLE_TURNS - 1:
            common = os.path.commonprefix(audits)
            settled.append(common)
            audits = [audit[len(common) :] for audit in audits]
    return {node: (total + cost, "".join(settled) + audits[rank]) for node, cost, rank in readings}


PIECE = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("part", pa.int32()),
        ("rows", pa.list_(pa.int64())),
        ("copies", pa.list_(pa.int64())),
        ("routes", pa.list_(pa.struct([("enter", pa.int32()), ("leave", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))),
        *[(name, pa.int64()) for name in ("first_turn", "last_turn", "n_turns", "blank", "duplicate", "truncated", "illegal")],
        ("ends", pa.string()),
    ]
)
PIECE_DDL = (
    "conv_id long, part int, rows array<long>, copies array<long>, "
    "routes array<struct<enter: int, leave: int, cost: long, audit: string>>, first_turn long, last_turn long, "
    "n_turns long, blank long, duplicate long, truncated long, illegal long, ends string"
)
LEGAL = ("su", "ua", "au")


def _piece(stacks: RoleStacks, conv_id: int | None, part: int, continued: bool, turns: Turns) -> dict:
    enters = [BEGINNING, *(stacks.tops if continued else [])]
    routes = [
        {"enter": enter, "leave": leave, "cost": cost, "audit": audit}
        for enter in enters
        for leave, (cost, audit) in follow(stacks, enter, turns).items()
    ]
    known = [t for t in turns.turn if t is not None]
    faults = Counter(turns.fault)
    for fault, copies in zip(turns.fault, turns.copies, strict=True):
        faults["blank" if fault == "blank" else "duplicate"] += copies - 1
    return {
        "conv_id": conv_id,
        "part": part,
        "rows": turns.row,
        "copies": turns.copies,
        "routes": routes,
        "first_turn": known[0] if known else None,
        "last_turn": known[-1] if known else None,
        "n_turns": len(set(known)),
        **{fault: faults[fault] for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(turns.copies) - len(turns.copies) + sum(a + b not in LEGAL for a, b in zip(turns.initial, turns.initial[1:])),
        "ends": turns.initial[0].ljust(1) + turns.initial[-1].ljust(1),
    }


def _read_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for every conversation that the task's sorted turns touch."""
    stacks, part = RoleStacks(), TaskContext.get().partitionId()
    held, conv_id, continued = None, None, part > 0
    for batch in batches:
        ids, *columns = [batch.column(name).to_pylist() for name in ("conv_id", *Turns._fields)]
        cuts = [i for i in range(1, len(ids)) if ids[i] != ids[i - 1]]
        pieces = []
        for start, end in zip([0, *cuts], [*cuts, len(ids)]):
            if start == end:
                continue
            more = Turns(*(c[start:end] for c in columns))
            if held is not None and ids[start] == conv_id:
                held = Turns(*(a + b for a, b in zip(held, more, strict=True)))
                continue
            if held is not None:
                pieces.append(_piece(stacks, conv_id, part, continued, held))
                continued = False
            held, conv_id = more, ids[start]
        if pieces:
            yield pa.RecordBatch.from_pylist(pieces, schema=PIECE)
    if held is not None:
        yield pa.RecordBatch.from_pylist([_piece(stacks, conv_id, part, continued, held)], schema=PIECE)


PLAN = pa.schema(
    [
        *[(name, pa.int64()) for name in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
        ("edits", pa.list_(pa.struct([("part", pa.int32()), ("audit", pa.string()), ("first", pa.int64()), ("system", pa.bool_())]))),
    ]
)
PLAN_DDL = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "edits array<struct<part: int, audit: string, first: long, system: boolean>>"
)


def _chain(stacks: RoleStacks, pieces: list[dict]) -> tuple[int, list[str]]:
    """The cheapest edits of a whole conversation, a string for each piece."""
    best = {BEGINNING: (0, ())}
    for piece in pieces:
        after = {}
        for route in piece["routes"]:
            if route["enter"] in best:
                cost, audits = best[route["enter"]]
                offer = (cost + route["cost"], (*audits, route["audit"]))
                after[route["leave"]] = min(after.get(route["leave"], offer), offer)
        best = after
    endings = []
    for node, (cost, audits) in best.items():
        if stacks.done in stacks.inserted(node):
            price, edits = stacks.inserted(node)[stacks.done]
            endings.append((cost + price, (*audits[:-1], audits[-1] + edits)))
    cost, audits = min(endings)
    return cost, list(audits)


def _plan_repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    stacks = RoleStacks()
    for batch in batches:
        plans = []
        for conversation in batch.to_pylist():
            pieces = conversation["pieces"]
            cost, audits = _chain(stacks, pieces)
            stay = [len(a) - a.count("D") for a in audits]
            # Pairs of user and assistant: only a system turn makes the number odd.
            edits = [
                {"part": p["part"], "audit": a, "first": sum(stay[:i]), "system": sum(stay) % 2 == 1}
                for i, (p, a) in enumerate(zip(pieces, audits, strict=True))
            ]
            known = [p for p in pieces if p["n_turns"]]
            shared = sum(a["last_turn"] == b["first_turn"] for a, b in zip(known, known[1:]))
            span = known[-1]["last_turn"] - known[0]["first_turn"] + 1 if known else 0
            joints = sum(a["ends"][1] + b["ends"][0] not in LEGAL for a, b in zip(pieces, pieces[1:]))
            total = {name: sum(p[name] for p in pieces) for name in ("blank", "duplicate", "truncated", "illegal", "n_turns")}
            plans.append(
                {
                    "conv_id": conversation["conv_id"],
                    "gaps": span - total.pop("n_turns") + shared,
                    **total,
                    "illegal": total["illegal"] + joints,
                    "cost": cost,
                    "edits": edits,
                }
            )
        yield pa.RecordBatch.from_pylist(plans, schema=PLAN)


PLACED = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("row", pa.int64()), ("given_role", pa.string())])
PLACED_DDL = "conv_id long, position long, row long, given_role string"


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that stay or are inserted, with their place in the repaired conversation."""
    for batch in batches:
        placed = []
        for piece in batch.to_pylist():
            rows = (row for row, n in zip(piece["rows"], piece["copies"], strict=True) for row in [row] * n)
            position = piece["first"]
            for edit in piece["audit"]:
                row = None if edit == "I" else next(rows)
                if edit != "D":
                    given = None if edit == "K" else GIVEN["ua"[(position - piece["system"]) % 2]]
                    placed.append({"conv_id": piece["conv_id"], "position": position, "row": row, "given_role": given})
                    position += 1
        yield pa.RecordBatch.from_pylist(placed, schema=PLACED)


def find_faults(turns: DataFrame) -> DataFrame:
    """Distinct turns with their first fault: blank, duplicate (role and text of an earlier turn), truncated, or none.

    ``row`` names a turn within its conversation; ``copies`` counts equal rows, of which all but the first are faulty.
    """
    text = F.coalesce("text", F.lit(" "))
    role = F.coalesce("role", F.lit(" "))
    fault = (
        F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank").when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated").otherwise("none")
    )
    said = F.xxhash64(role, text)
    distinct = (
        turns.select("conv_id", "turn", F.substring(role, 1, 1).alias("initial"), fault.alias("fault"), said.alias("said"))
        .groupBy("conv_id", "turn", "initial", "fault", "said")
        .agg(F.count("*").alias("copies"))
    )
    again = F.row_number().over(Window.partitionBy("conv_id", "said").orderBy(F.col("turn").asc_nulls_first())) > 1
    return distinct.select(
        "conv_id",
        "turn",
        F.xxhash64("turn", "said").alias("row"),
        "initial",
        F.when(again & (F.col("fault") != "blank"), "duplicate").otherwise(F.col("fault")).alias("fault"),
        "copies",
    )


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with every conversation, and its turns after the cheapest repair.

    Reads ``conv_id`` (an integer), ``turn`` (an integer; nulls come first), ``role``
    and ``text``; other columns are ignored, and a null role or text is one space.
    Turns with equal numbers are ordered by a hash of role and text.  Blank turns and
    those that repeat an earlier role and text are deleted (4); others may be kept
    (0), deleted (4) or made a user's or assistant's (3); turns without words may be
    inserted (3); a truncated turn that stays costs 3 more.

    The first result has a row for each conversation: conv_id, gaps (missing turn
    numbers), blank, duplicate, truncated, illegal (neighbours that may not follow each
    other), cost and audit, the edits' initials K, D, R and I in order.  The second has
    conv_id, position (from 0), role and text of all turns after the repair.  A null
    conv_id is a conversation of its own; an empty table gives empty results.
    """
    ordered = find_faults(turns).orderBy("conv_id", F.col("turn").asc_nulls_first(), "row")
    pieces = stored(ordered.mapInArrow(_read_pieces, PIECE_DDL), "conversation-pieces")
    narrow = F.struct("part", *[c for c in pieces.columns if c not in ("conv_id", "part", "rows", "copies")])
    together = pieces.groupBy("conv_id").agg(F.array_sort(F.collect_list(narrow)).alias("pieces"))
    plans = stored(together.mapInArrow(_plan_repairs, PLAN_DDL), "repair-plans")
    report = plans.withColumn("audit", F.array_join(F.transform("edits", lambda e: e["audit"]), "")).drop("edits")

    chosen = plans.select(F.col("conv_id").alias("of"), F.inline("edits")).withColumnRenamed("part", "of_part")
    placed = (
        pieces.select("conv_id", "part", "rows", "copies")
        .join(chosen, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))
        .mapInArrow(_place, PLACED_DDL)
    )
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    texts = (
        turns.select(F.col("conv_id").alias("of"), F.xxhash64("turn", F.xxhash64(role, text)).alias("row"), role.alias("role"), text.alias("text"))
        .dropDuplicates(["of", "row"])
        .withColumnRenamed("row", "of_row")
    )
    repaired = placed.join(texts, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("row") == F.col("of_row")), "left").select(
        "conv_id", "position", F.coalesce("given_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return report, repaired
