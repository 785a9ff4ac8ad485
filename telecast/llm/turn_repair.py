"""Repairing conversations: an optional system turn, then user and assistant by turns.

Each turn is kept, given another role or deleted, and empty turns may be
inserted. What matters about the turns so far is only the role of the last one,
so a conversation is a walk through four states, and the cheapest walk is the
repair. Walks are found by divide and conquer: costs from the start and costs to
the end meet in the middle, the best state there is fixed, and both halves are
solved alike. So only two rows of four costs are held besides the states found.

Very long conversations are cut into segments. Each segment is first summed up
as its costs from every state to every other, then the states between segments
are chosen, and then every segment is repaired by itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telecast.llm.common import ASCII_SPACES, stored, text_or_empty

KEEP, RENAME, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
ROLES = {"s": "system", "u": "user", "a": "assistant"}
#: The last turn's role, none at the start, and the roles that may follow.
FOLLOWS = {"": ("s", "u"), "s": ("u",), "u": ("a",), "a": ("u",)}
STATES = tuple(FOLLOWS)
NEVER = 1 << 60
#: Segments have up to two to this power of turns.
SEGMENT_BITS = 10

#: For each state after a step: (state before, cost, place in the order of edits).
Step = tuple[tuple[tuple[int, int, int], ...], ...]


def edits_of(initial: str, fault: str | None) -> dict[tuple[str, str], tuple[int, str, str]]:
    """The cheapest edits over one turn by the states before and after: cost, letters and the roles that come out."""
    best: dict[tuple[str, str], tuple[int, str, str]] = {}
    for before in STATES:
        inserted = [(0, "", "", before)]
        for _ in STATES:
            for cost, letters, roles, state in inserted:
                ways = [(cost + DELETE, letters + "D", roles, state)]
                if fault not in ("blank", "duplicate"):
                    extra = TRUNCATED if fault == "truncated" else 0
                    for letter, price, role in (("K", KEEP, initial), ("R", RENAME, "u"), ("R", RENAME, "a")):
                        if role in FOLLOWS[state]:
                            ways.append((cost + price + extra, letters + letter, roles + role, role))
                for *way, after in ways:
                    best[before, after] = min(best.get((before, after), (NEVER, "", "")), tuple(way))
            inserted = [(c + INSERT, w + "I", roles + r, r) for c, w, roles, state in inserted for r in FOLLOWS[state] if r != "s"]
    return best


EDITS = {(i, fault): edits_of(i, fault) for i in ("s", "u", "a", "") for fault in (None, "truncated", "blank")}
_LETTERS = sorted({letters for ways in EDITS.values() for _, letters, _ in ways.values()})
STEPS: dict[tuple[str, str | None], Step] = {
    kind: tuple(tuple((s, ways[a, b][0], _LETTERS.index(ways[a, b][1])) for s, a in enumerate(STATES) if (a, b) in ways) for b in STATES) for kind, ways in EDITS.items()
}
#: Turns to add at the end, by the last role, and what they cost.
ENDING = {"": "", "s": "ua", "u": "a", "a": ""}
END_COSTS = [INSERT * len(ENDING[s]) for s in STATES]


def kind_of(role: str, fault: str | None) -> tuple[str, str | None]:
    return role[:1] if role[:1] in ROLES else "", "blank" if fault == "duplicate" else fault


def only(state: int) -> list[int]:
    return [0 if s == state else NEVER for s in range(len(STATES))]


def forward(start: int, steps: Iterable[Step]) -> list[tuple[int, int]]:
    """Cost of the cheapest walk to each state, and the place of its letters among those of the four walks.

    Letters of different walks over the same turns differ before either ends,
    so their order stays the same whatever follows.
    """
    reached = [(cost, 0) for cost in only(start)]
    for step in steps:
        ways = [min((reached[s][0] + cost, reached[s][1], order) for s, cost, order in into) for into in step]
        places = sorted({way[1:] for way in ways})
        reached = [(way[0], places.index(way[1:])) for way in ways]
    return reached


def backward(ends: list[int], steps: list[Step]) -> list[int]:
    """Cost from each state to the end."""
    for step in reversed(steps):
        costs = [NEVER] * len(STATES)
        for after, into in enumerate(step):
            for before, cost, _ in into:
                costs[before] = min(costs[before], cost + ends[after])
        ends = costs
    return ends


def states_after(steps: list[Step], start: int, ends: list[int]) -> list[int]:
    """The state after each step of the cheapest walk; of equally cheap ones, the one whose letters come first."""
    if not steps:
        return []
    half = (len(steps) + 1) // 2
    left = forward(start, steps[:half])
    right = backward(ends, steps[half:])
    crossing = min(range(len(STATES)), key=lambda s: (left[s][0] + right[s], left[s][1]))
    if len(steps) == 1:
        return [crossing]
    return states_after(steps[:half], start, only(crossing)) + states_after(steps[half:], crossing, ends)


def summed_up(steps: list[Step]) -> list[list[int]]:
    """Costs and places of all walks through a segment: [state before, state after, cost, place]."""
    return [[s, t, cost, place] for s in range(len(STATES)) for t, (cost, place) in enumerate(forward(s, steps)) if cost < NEVER]


def as_step(sums: list[list[int]]) -> Step:
    return tuple(tuple((s, cost, place) for s, after, cost, place in sums if after == t) for t in range(len(STATES)))


def streamed(rows: DataFrame, keys: list[str], schema: str, result: Callable[[Iterator[dict]], Iterable[dict]]) -> DataFrame:
    """Apply `result` to the rows of each key in order. The rows arrive one by one, so a key may have any number."""
    arrow = rows.sparkSession.createDataFrame([], schema).toArrow().schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = []
        each = (row for batch in batches for start in range(0, len(batch), 1_024) for row in batch.slice(start, 1_024).to_pylist())
        for _, group in groupby(each, itemgetter(*keys)):
            for row in result(group):
                done.append({n: row[n] for n in arrow.names})
                if len(done) == 1_024:
                    yield pa.RecordBatch.from_pylist(done, arrow)
                    done = []
        yield pa.RecordBatch.from_pylist(done, arrow)

    order = [k for k in ("conv_id", "segment", "row") if k in rows.columns]
    return rows.repartition(*keys).sortWithinPartitions(*order).mapInArrow(run, schema)


def with_faults(conversations: DataFrame) -> DataFrame:
    """Turns in order with their first fault: blank, duplicate, truncated or none. Written once, since positions must not change."""
    turns = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), text_or_empty("role").alias("role"), text_or_empty("text").alias("text"))
    order = [F.asc_nulls_first("conv_id"), F.asc_nulls_first("turn"), F.col("role")]
    placed = turns.repartitionByRange(*order, F.substring("text", 1, 64)).sortWithinPartitions(*order, "text")
    placed = stored(placed.select("*", F.monotonically_increasing_id().alias("row"), F.sha2("text", 256).alias("digest")), "turns")
    key = ["conv_id", "role", "digest"]
    repeated = placed.groupBy(*[F.col(k).alias(f"same_{k}") for k in key]).agg(F.min("row").alias("first"), F.count("*").alias("copies")).filter("copies > 1")
    same = [F.col(k).eqNullSafe(F.col(f"same_{k}")) for k in key]
    body = F.rtrim(F.col("text"), F.lit(ASCII_SPACES))
    fault = (
        F.when(body == "", "blank")
        .when(F.col("row") > F.col("first"), "duplicate")
        .when(~F.right(body, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    marked = placed.join(repeated, same, "left").select("conv_id", "turn", "role", "text", "row", fault.alias("fault"))
    return stored(marked.withColumn("segment", F.shiftright("row", SEGMENT_BITS)), "faults")


TURN = "conv_id long, segment long, row long, turn long, role string, text string, fault string, edits string, roles string"


def repair_turns(conversations: DataFrame) -> DataFrame:
    """The cheapest edits that make each conversation regular.

    Takes conv_id, turn, role and text; other columns are ignored. Returns one
    row per turn with its first fault, its edits (K keep, R other role, D delete,
    I insert an empty turn) and the initials of the roles that come out, in
    order. `row` gives the order: by turn, nulls first, then role and text.
    Turns to add at the end stand with the last row. Null roles and texts count
    as empty. Rows with a null conv_id are one conversation.
    """
    turns = with_faults(conversations)

    def sum_up(rows: Iterator[dict]) -> Iterable[dict]:
        rows = list(rows)
        yield {**rows[0], "sums": summed_up([STEPS[kind_of(r["role"], r["fault"])] for r in rows])}

    def choose(rows: Iterator[dict]) -> Iterable[dict]:
        rows = list(rows)
        after = states_after([as_step(r["sums"]) for r in rows], 0, END_COSTS)
        for r, state, then in zip(rows, [0, *after], after):
            yield {**r, "before": state, "after": then, "ends": r is rows[-1]}

    def edit(rows: Iterator[dict]) -> Iterable[dict]:
        rows = list(rows)
        kinds = [kind_of(r["role"], r["fault"]) for r in rows]
        state = rows[0]["before"]
        for i, after in enumerate(states_after([STEPS[k] for k in kinds], state, only(rows[0]["after"]))):
            _, letters, roles = EDITS[kinds[i]][STATES[state], STATES[after]]
            if rows[0]["ends"] and i == len(rows) - 1:
                letters, roles = letters + "I" * len(ENDING[STATES[after]]), roles + ENDING[STATES[after]]
            yield {**rows[i], "edits": letters, "roles": roles}
            state = after

    narrow = turns.select("conv_id", "segment", "row", "role", "fault")
    sums = streamed(narrow, ["conv_id", "segment"], "conv_id long, segment long, sums array<array<long>>", sum_up)
    states = stored(streamed(sums, ["conv_id"], "conv_id long, segment long, before int, after int, ends boolean", choose), "states")
    same = turns["conv_id"].eqNullSafe(states["conv_id"]) & (turns["segment"] == states["segment"])
    joined = turns.join(states, same).select(turns["*"], "before", "after", "ends")
    return streamed(joined, ["conv_id", "segment"], TURN, edit)


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation: its faults, what the repair costs, all edits, and a digest of the repaired turns.

    Takes the result of `repair_turns`. `gaps` counts missing turn numbers
    between the first and last, `illegal` neighbouring turns whose roles may not
    follow each other. The digest is over `role:text` of each turn, one a line.
    """

    def report(rows: Iterator[dict]) -> Iterable[dict]:
        counts = {"blank": 0, "duplicate": 0, "truncated": 0, None: 0}
        digest, audit = hashlib.sha256(), []
        lowest = highest = last = None
        distinct = illegal = cost = written = 0
        for r in rows:
            counts[r["fault"]] += 1
            if r["turn"] is not None:
                lowest = r["turn"] if lowest is None else lowest
                distinct += r["turn"] != highest
                highest = r["turn"]
            initial = r["role"][:1]
            illegal += last is not None and last + initial not in ("su", "ua", "au")
            last = initial
            audit.append(r["edits"])
            roles = iter(r["roles"])
            for letter in r["edits"]:
                cost += {"K": KEEP, "R": RENAME, "D": DELETE, "I": INSERT}[letter]
                if letter != "D":
                    role = ROLES[next(roles)]
                    if letter in "KR":
                        cost += TRUNCATED * (r["fault"] == "truncated")
                    turn = f"{r['role'] if letter == 'K' else role}:{'' if letter == 'I' else r['text']}"
                    digest.update(("\n" * (written > 0) + turn).encode("utf-8", "replace"))
                    written += 1
        gaps = 0 if lowest is None else highest - lowest + 1 - distinct
        faults = {name: counts[name] for name in ("blank", "duplicate", "truncated")}
        yield {"conv_id": r["conv_id"], "gaps": min(gaps, (1 << 63) - 1), **faults, "illegal": illegal, "cost": cost, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}

    schema = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    return streamed(repaired, ["conv_id"], schema, report)
