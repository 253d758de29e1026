"""Repair the structure of conversations: roles that alternate, no blank or repeated turns."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm import turn_edits as E
from fleetscope.llm.ordering import in_order
from fleetscope.llm.store import stored

#: A conversation is taken in pieces of at most 2^8 turns, and up to 4,096 pieces are joined at once.
PIECE_BITS, JOINED_PIECES = 8, 4096
BLANKS = " \t\n\x0b\x0c\r"
TURNS = "array<struct<edit:string,turn:bigint,role:string,text:string>>"


def repaired(rows: DataFrame) -> DataFrame:
    """Conversations with the cheapest edits that put their turns in order (see :mod:`turn_edits`).

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are taken by number, nulls
    first, then by role and text; a null role or text is empty. A result row is a
    piece of a conversation, in the order of ``piece``: ``codes`` (a letter per
    original turn, its role and first fault), ``cost`` and ``turns``. Each turn has its edit, K(eep),
    R(erole), D(elete) or I(nsert), and deleted ones are included. A null conv_id is a
    conversation of its own. An empty table gives an empty result.
    """
    pieces = _pieces(rows)
    parts = pieces.groupBy("conv_id").count().where("count > 1").select(F.col("conv_id").alias("split"))
    split = pieces.join(stored(parts, "split-conversations"), F.col("conv_id").eqNullSafe(F.col("split")))
    ends = stored(_ends(split.select("conv_id", "piece", "codes").mapInArrow(_sum_up, _steps_schema(pieces))), "piece-ends")
    ends = ends.withColumnsRenamed({"conv_id": "_conv", "piece": "_piece"})
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("piece") == F.col("_piece"))
    conv = dict(pieces.dtypes)["conv_id"]
    return pieces.join(ends, same, "left").drop("_conv", "_piece").mapInArrow(
        _edit, f"conv_id {conv}, piece long, codes string, cost long, turns {TURNS}"
    )


def _pieces(rows: DataFrame) -> DataFrame:
    """Conversations in pieces: their turns and codes. Later copies of a turn are found by aggregation, not by conversation."""
    empty = F.lit("")
    turns = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", empty).alias("role"),
                        F.coalesce("text", empty).alias("text"))
    ordered = in_order(turns.withColumn("_start", F.left("text", F.lit(32))), ["conv_id", "turn", "role", "_start"], ("text",))
    content = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"), 256)
    contents = ordered.select("conv_id", "_id", content.alias("content"))
    firsts = contents.groupBy(F.col("conv_id").alias("_conv"), F.col("content").alias("_content")).agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n")
    ).where("_n > 1")
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("content") == F.col("_content"))
    repeats = contents.join(firsts, same).where("_id > _first")
    piece = F.shiftright("_id", PIECE_BITS).alias("piece")
    turn = F.struct("_id", "turn", "role", "text")
    marked = ordered.select("conv_id", piece, turn.alias("entry"), F.lit(None).cast("long").alias("repeat")).unionByName(
        repeats.select("conv_id", piece, F.col("_id").alias("repeat")), allowMissingColumns=True
    )
    found = marked.groupBy("conv_id", "piece").agg(
        F.array_sort(F.collect_list("entry")).alias("turns"), F.collect_list("repeat").alias("repeats")
    )
    codes = F.array_join(F.transform("turns", lambda t: _code(t, F.array_contains("repeats", t["_id"]))), "")
    return stored(found.select("conv_id", "piece", codes.alias("codes"), "turns"), "conversation-pieces")


def _code(turn: Column, repeated: Column) -> Column:
    """The letter for a turn's role and its first fault."""
    initial, text = F.left(turn["role"], F.lit(1)), F.rtrim(turn["text"], F.lit(BLANKS))
    kind = F.when(initial == "s", 0).when(initial == "u", 4).when(initial == "a", 8).otherwise(12)
    fault = F.when(text == "", 1).when(repeated, 2).when(~F.right(text, F.lit(1)).isin(".", "!", "?"), 3).otherwise(0)
    return F.char(F.lit(65) + kind + fault)


@lru_cache(4_000)
def _summed_codes(codes: str) -> E.Step:
    return E.summed_up([E.TURN_STEPS[c] for c in codes])


def _steps_schema(pieces: DataFrame) -> str:
    return f"conv_id {dict(pieces.dtypes)['conv_id']}, piece long, step array<bigint>"


def _packed(step: E.Step) -> list[int]:
    """Cost and rank from every state to every other; -1 where there is no way."""
    return [x for first in range(4) for target in range(4) for x in step[first].get(target, (-1, -1))]


def _unpacked(values: list[int]) -> E.Step:
    pairs = list(zip(values[::2], values[1::2], strict=True))
    return {first: {t: p for t, p in enumerate(pairs[4 * first : 4 * first + 4]) if p[0] >= 0} for first in range(4)}


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        steps = [_packed(_summed_codes(codes)) for codes in batch["codes"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["piece"], pa.array(steps, pa.list_(pa.int64()))], ["conv_id", "piece", "step"])


def _ends(steps: DataFrame) -> DataFrame:
    """The states ``first`` and ``last`` around every piece; ``closes`` marks a conversation's last piece.

    Pieces are summed up in runs, and runs of runs, until a conversation is short enough to solve at
    once. The states around a run then settle those around its pieces.
    """
    steps = stored(steps, "piece-steps")
    most = steps.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    conv = dict(steps.dtypes)["conv_id"]
    run = F.shiftright("piece", PIECE_BITS) if most > JOINED_PIECES else F.lit(0).cast("long")
    runs = steps.groupBy("conv_id", run.alias("run")).agg(F.array_sort(F.collect_list(F.struct("piece", "step"))).alias("pieces"))

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [_packed(E.summed_up([_unpacked(p["step"]) for p in pieces])) for pieces in batch["pieces"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["run"], pa.array(sums, pa.list_(pa.int64()))], ["conv_id", "piece", "step"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {name: [] for name in ("conv_id", "piece", "first", "last", "closes")}
            for row in batch.to_pylist():
                inner = [_unpacked(p["step"]) for p in row["pieces"]]
                last = E.best_end(E.summed_up(inner)) if row["last"] is None else row["last"]
                states = E.crossings(inner, row["first"], last)
                for i, piece in enumerate(row["pieces"]):
                    values = (row["conv_id"], piece["piece"], states[i], states[i + 1], row["closes"] and i == len(inner) - 1)
                    for name, value in zip(out, values, strict=True):
                        out[name].append(value)
            kinds = (batch.schema.field("conv_id").type, pa.int64(), pa.int32(), pa.int32(), pa.bool_())
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(out.values(), kinds, strict=True)], list(out))

    if most > JOINED_PIECES:
        runs = stored(runs, "piece-runs")
        above = _ends(runs.mapInArrow(total, _steps_schema(steps))).withColumnsRenamed({"conv_id": "_conv", "piece": "_run"})
        runs = runs.join(above, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("run") == F.col("_run")))
    else:
        runs = runs.select("*", F.lit(E.START).alias("first"), F.lit(None).cast("int").alias("last"), F.lit(True).alias("closes"))
    return runs.select("conv_id", "pieces", "first", "last", "closes").mapInArrow(
        settle, f"conv_id {conv}, piece long, first int, last int, closes boolean"
    )


@lru_cache(4_000)
def _solved(codes: str, first: int | None, last: int | None, closes: bool | None) -> tuple[int, list[tuple[int, str]]]:
    """The cost of a piece, and for every turn the state in front of it and its edits; the last entry closes the conversation."""
    if first is None or last is None:  # a whole conversation
        first, last, closes = E.START, E.best_end(_summed_codes(codes)), True
    steps = [E.TURN_STEPS[c] for c in codes]
    states = E.crossings(steps, first, last)
    ways = [step[a][b] for step, a, b in zip(steps, states, states[1:], strict=False)]
    missing = E.CLOSING[last] if closes else 0
    edits = [(state, letters) for state, (_, letters) in zip(states, ways, strict=False)] + [(last, "I" * missing)]
    return sum(cost for cost, _ in ways) + missing * E.INSERT_COST, edits


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        costs, edited = [], []
        for row in batch.drop_columns(["conv_id", "piece"]).to_pylist():
            cost, edits = _solved(row["codes"], row["first"], row["last"], row["closes"])
            turns = []
            for (state, letters), turn in zip(edits, [*row["turns"], None], strict=True):
                for letter in letters:
                    role, text, number = E.EXPECTED[state], "", None
                    if letter != "I":
                        number, text = turn["turn"], turn["text"]
                        role = role if letter == "R" else turn["role"]
                    else:
                        state = E.after(state)
                    turns.append({"edit": letter, "turn": number, "role": role, "text": text})
            costs.append(cost)
            edited.append(turns)
        entry = pa.struct([("edit", pa.string()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], batch["piece"], batch["codes"], pa.array(costs, pa.int64()), pa.array(edited, pa.list_(entry))],
            ["conv_id", "piece", "codes", "cost", "turns"],
        )


REPORT = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


class _Conversation:
    """What is reported of one conversation, added up piece by piece."""

    def __init__(self) -> None:
        self.lowest = self.highest = self.before = None
        self.counts, self.audit, self.digest, self.begun = dict.fromkeys(REPORT, 0), [], sha256(), False

    def add(self, row: dict) -> None:
        for code in row["codes"]:
            initial, fault = E.CODES[code]
            if fault != "fine":
                self.counts[fault] += 1
            self.counts["illegal"] += self.before is not None and self.before + initial not in ("su", "ua", "au")
            self.before = initial
        for turn in row["numbers"]:
            if self.highest is None:
                self.lowest = self.highest = turn
            elif turn > self.highest:
                self.counts["gaps"] += turn - self.highest - 1
                self.highest = turn
        self.counts["cost"] += row["cost"]
        self.audit.append(row["audit"])
        if row["kept"] is not None:
            self.digest.update((b"\n" if self.begun else b"") + row["kept"].encode())
            self.begun = True


def repair_report(rows: DataFrame) -> DataFrame:
    """Per conversation: its faults, the cost and letters of its edits, and a digest of the repaired turns.

    ``gaps`` counts missing turn numbers between the first and the last, ``illegal`` neighbours whose
    roles do not follow each other. The digest covers ``role:text`` lines. A SHA-256 value can only be
    taken from front to back, so pieces of a conversation pass one task in order, a piece at a time.
    """
    kept = F.transform(F.filter("turns", lambda t: t["edit"] != "D"), lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    parts = repaired(rows).select(
        "conv_id", "piece", "codes", "cost",
        F.array_join("turns.edit", "").alias("audit"),
        F.when(F.size(kept) > 0, F.array_join(kept, "\n")).alias("kept"),
        F.filter("turns.turn", lambda t: t.isNotNull()).alias("numbers"),
    )
    conv = dict(parts.dtypes)["conv_id"]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, found = None, None
        for batch in batches:
            done: list[tuple] = []
            for row in batch.to_pylist():
                if found is None or row["conv_id"] != now:
                    if found is not None:
                        done.append((now, found))
                    now, found = row["conv_id"], _Conversation()
                found.add(row)
            yield rows_of(done, kind := batch.schema.field("conv_id").type)
        if found is not None:
            yield rows_of([(now, found)], kind)

    def rows_of(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        columns = {"conv_id": pa.array([c for c, _ in done], kind)}
        columns |= {name: pa.array([f.counts[name] for _, f in done], pa.int64()) for name in REPORT}
        columns["audit"] = pa.array(["".join(f.audit) for _, f in done], pa.string())
        columns["repaired_sha256"] = pa.array([f.digest.hexdigest() for _, f in done], pa.string())
        return pa.RecordBatch.from_pydict(columns)

    schema = f"conv_id {conv}, {', '.join(f'{name} long' for name in REPORT)}, audit string, repaired_sha256 string"
    return parts.repartition("conv_id").sortWithinPartitions("conv_id", "piece").mapInArrow(report, schema)
