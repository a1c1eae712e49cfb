"""Chat formatting with minimum-cost repair of the turns' roles.

A chat is legal if it has an optional system turn and then user and assistant turns in
alternation, ending with the assistant. Dynamic programming over this automaton chooses for each
turn whether it stays, gets another role or is merged into the turn before it, and where an empty turn is
inserted, at the least total cost.

The cost of passing a stretch of turns is a table over (state before, state after), and tables of
neighbouring stretches combine. So a conversation of any length is repaired in blocks of its
turn numbers: tables first, then the best states at the blocks' borders, then the turns of each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibcart.session import stored

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {"system": SYSTEM, "user": USER, "assistant": ASSISTANT}
NAMES = ["", *ROLES]
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE, INSERT, RELABEL, NAME_UNKNOWN = 1, 2, 3, 1
#: Turn numbers in one block.
BLOCK_TURNS = 1000
NEVER = 1 << 40


def _paths() -> dict[tuple[int, int], tuple[int, ...]]:
    """The fewest empty turns that lead from one state to just before a turn with the other role."""
    paths, ends = {}, [(s, s, ()) for s in range(4)]
    while ends:
        start, state, path = ends.pop(0)
        for role in NEXT[state]:
            if (start, role) not in paths:
                paths[start, role] = path
                ends.append((start, role, (*path, role)))
    return paths


PATHS = _paths()
#: Empty turns that complete a chat from each state.
ENDINGS = {START: (), SYSTEM: (USER, ASSISTANT), USER: (ASSISTANT,), ASSISTANT: ()}


def _moves(role: int) -> list[tuple[int, int, int, bool]]:
    """(state before, state after, cost, merged) for a turn whose given role is ``role`` (START if unknown)."""
    def rename(to: int) -> int:
        return 0 if to == role else NAME_UNKNOWN if role == START else RELABEL

    moves = [(s, to, len(path) * INSERT + rename(to), False) for (s, to), path in PATHS.items()]
    return moves + [(s, s, MERGE + rename(s), True) for s in (SYSTEM, USER, ASSISTANT)]


MOVES = {role: _moves(role) for role in range(4)}


def passing_costs(roles: list[int]) -> list[int]:
    """Least cost from each state to each state over the turns (16 values, row by row)."""
    costs = [0 if a == b else NEVER for a in range(4) for b in range(4)]
    for role in roles:
        new = [NEVER] * 16
        for a, b, cost, _ in MOVES[role]:
            for s in range(0, 16, 4):
                new[s + b] = min(new[s + b], costs[s + a] + cost)
        costs = new
    return costs


def border_states(tables: list[list[int]]) -> list[int]:
    """States between consecutive stretches on a cheapest way from the start to a legal end."""
    best, back = [0, NEVER, NEVER, NEVER], []
    for table in tables:
        step = [min((best[a] + table[4 * a + b], a) for a in range(4)) for b in range(4)]
        back.append([a for _, a in step])
        best = [cost for cost, _ in step]
    states = [min(range(4), key=lambda s: (best[s] + INSERT * len(ENDINGS[s]), s))]
    for before in reversed(back):
        states.append(before[states[-1]])
    return states[::-1]


def repaired(roles: list[int], entry: int, leave: int) -> list[tuple[int, int, bool]]:
    """(state before, state after, merged) for each turn on a cheapest way between two states."""
    best, back = {entry: 0}, []
    for role in roles:
        step: dict[int, tuple[int, bool, int]] = {}
        for a, b, cost, merged in MOVES[role]:
            if a in best:
                step[b] = min(step.get(b, (NEVER, False, 0)), (best[a] + cost, merged, a))
        back.append(step)
        best = {b: cost for b, (cost, _, _) in step.items()}
    way, state = [], leave
    for step in reversed(back):
        _, merged, before = step[state]
        way.append((before, state, merged))
        state = before
    return way[::-1]


def _opened(role: int) -> str:
    return f"<|im_start|>{NAMES[role]}\n"


def piece(before: int, after: int, merged: bool, text: str) -> str:
    """What a turn adds to the rendered chat: it closes the turn before it and stays open itself."""
    if merged:
        return "\n\n" + text
    empty = "".join(_opened(role) + "<|im_end|>\n" for role in PATHS[before, after])
    return ("<|im_end|>\n" if before != START else "") + empty + _opened(after) + text


def ending(state: int) -> str:
    return ("<|im_end|>\n" if state != START else "") + "".join(_opened(role) + "<|im_end|>\n" for role in ENDINGS[state])


def _rows(batches, names: list[str]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(name).to_pylist() for name in names))


def _collected(rows: Iterator[dict], schema: pa.Schema, size: int = 5000):
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


LONG, BOOLEAN, STRING = pa.int64(), pa.bool_(), pa.string()
TABLES = pa.schema([("conv_id", LONG), ("block", LONG), ("costs", pa.list_(LONG))])
BORDERS = pa.schema([("conv_id", LONG), ("block", LONG), ("entry", LONG), ("leave", LONG), ("last", BOOLEAN)])
PIECES = pa.schema([("conv_id", LONG), ("turn", LONG), ("role", STRING), ("merged", BOOLEAN), ("relabeled", BOOLEAN), ("inserted", LONG), ("rendered", STRING)])


def _tables(batches):
    yield from _collected(({"conv_id": conv, "block": block, "costs": passing_costs([x[2] for x in turns])} for (conv, block), turns in
                           groupby(_rows(batches, ["conv_id", "block", "given"]), key=lambda x: x[:2])), TABLES)


def _borders(batches):
    def rows():
        for conv, blocks in groupby(_rows(batches, ["conv_id", "block", "costs"]), key=lambda x: x[0]):
            blocks = list(blocks)
            states = border_states([x[2] for x in blocks])
            for k, (_, block, _) in enumerate(blocks):
                yield {"conv_id": conv, "block": block, "entry": states[k], "leave": states[k + 1], "last": k + 1 == len(blocks)}

    yield from _collected(rows(), BORDERS)


def _pieces(batches):
    def rows():
        names = ["conv_id", "block", "entry", "leave", "last", "given", "turn", "text"]
        for _, turns in groupby(_rows(batches, names), key=lambda x: x[:2]):
            turns = list(turns)
            way = repaired([x[5] for x in turns], *turns[0][2:4])
            for k, ((conv, _, _, leave, last, given, turn, text), (before, after, merged)) in enumerate(zip(turns, way)):
                ends = last and k + 1 == len(turns)
                yield {"conv_id": conv, "turn": turn, "role": NAMES[after], "merged": merged, "relabeled": given != after,
                       "inserted": (0 if merged else len(PATHS[before, after])) + (len(ENDINGS[leave]) if ends else 0),
                       "rendered": piece(before, after, merged, text or "") + (ending(leave) if ends else "")}

    yield from _collected(rows(), PIECES)


def format_chats(turns: DataFrame) -> DataFrame:
    """Repair and render conversations given as ``conv_id, turn, role, text``.

    Returns a row for each input turn: conv_id, turn, role (repaired), merged, relabeled, inserted (empty
    turns before it, or after the last one) and ``rendered``. Joined in turn order, the rendered pieces are the chat.
    Turns with one number follow by role and text, those without a number come last; a null text is
    empty and an unknown or null role may become any. Null is a conversation of its own.
    """
    given = F.lower(F.trim("role"))
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "text",
        F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit((1 << 62))).cast("long").alias("block"),
        F.coalesce(*(F.when(given == name, state) for name, state in ROLES.items()), F.lit(START)).alias("given"))
    order = ["conv_id", "block", F.col("turn").asc_nulls_last(), "given", "text"]
    tables = (rows.repartition("conv_id", "block").sortWithinPartitions(*order).select("conv_id", "block", "given")
              .mapInArrow(_tables, "conv_id long, block long, costs array<long>"))
    borders = stored(tables.repartition("conv_id").sortWithinPartitions("conv_id", "block")
                     .mapInArrow(_borders, "conv_id long, block long, entry long, leave long, last boolean"), "chat-borders")
    borders = borders.withColumnsRenamed({"conv_id": "_conv", "block": "_block"})
    return (rows.join(borders, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("block") == F.col("_block")))
            .repartition("conv_id", "block").sortWithinPartitions(*order)
            .select("conv_id", "block", "entry", "leave", "last", "given", "turn", "text")
            .mapInArrow(_pieces, "conv_id long, turn long, role string, merged boolean, relabeled boolean, inserted long, rendered string"))
