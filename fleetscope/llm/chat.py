"""Turn chat records of different layouts into canonical turns and formatted training text."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Strings that chat templates use for control, behind their first character.
CONTROL_REST = r"\|[A-Za-z0-9_ -]+\|>|/?s>|/?INST\]|/?SYS>"
#: Role names of other tools.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

#: Every field that a layout may use; other fields of a record are ignored.
FIELDS = """
    system string, prompt string, response string, completion string,
    instruction string, input string, output string, question string, answer string,
    messages array<struct<role: string, content: string>>,
    conversations array<struct<`from`: string, value: string>>,
    turns array<struct<role: string, text: string>>
"""
LISTS = {"messages": ("role", "content"), "conversations": ("from", "value"), "turns": ("role", "text")}
SINGLE = ("system", "prompt", "response", "completion", "instruction", "input", "output", "question", "answer")


def turn(role: Column, text: Column) -> Column:
    """A canonical turn; a null role or text is empty."""
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def exchange(user: str, assistant: str, *, system: bool = False, context: str | None = None) -> Callable[[Column], Column]:
    """Turns of a record that holds one question and its answer in fields of their own."""

    def turns(record: Column) -> Column:
        asked = F.coalesce(record[user], F.lit(""))
        if context:
            given = F.coalesce(record[context], F.lit(""))
            asked = F.when(given == "", asked).otherwise(F.concat(asked, F.lit("\n"), given))
        first = [turn(F.lit("system"), record["system"])] if system else []
        return F.array(*first, turn(F.lit("user"), asked), turn(F.lit("assistant"), record[assistant]))

    return turns


def bare(text: Column) -> Column:
    """A text without blanks around it; empty for null."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"^\s+|\s+$", "")


def listed(field: str) -> Callable[[Column], Column]:
    """Turns of a record that lists its messages, with other tools' role names translated.

    A system text or prompt beside the list becomes a turn at the start, unless it
    is empty or the list says it too.
    """
    role, text = LISTS[field]

    def turns(record: Column) -> Column:
        names = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
        said = lambda message: turn(F.coalesce(names[message[role]], message[role]), message[text])
        own = F.transform(record[field], said)

        def beside(name: str, by: str) -> Column:
            given = bare(record[name])
            known = F.exists(own, lambda t: (t["role"] == by) & (bare(t["text"]) == given))
            return F.when((given == "") | known, F.slice(own, 1, 0)).otherwise(F.array(turn(F.lit(by), record[name])))

        opening = F.when(F.get(own, F.lit(0))["role"] == "system", 1).otherwise(0)
        rest = F.slice(own, opening + 1, F.size(own))
        return F.when(F.size(own) == 0, own).otherwise(
            F.concat(beside("system", "system"), F.slice(own, 1, opening), beside("prompt", "user"), rest)
        )

    return turns


@dataclass(frozen=True)
class Layout:
    """A record layout: the nested field paths that tell it, and the mapping of its fields to turns."""

    name: str
    paths: tuple[str, ...]
    turns: Callable[[Column], Column]


def _layouts() -> list[Layout]:
    found = []
    for name, user, assistant, context in (
        ("prompt", "prompt", "response", None),
        ("completion", "prompt", "completion", None),
        ("instruction", "instruction", "output", None),
        ("instruction with input", "instruction", "output", "input"),
        ("question", "question", "answer", None),
    ):
        paths = tuple(p for p in (user, assistant, context) if p)
        found.append(Layout(name, paths, exchange(user, assistant, context=context)))
        found.append(Layout(f"{name} with system", (*paths, "system"), exchange(user, assistant, system=True, context=context)))
    for field, (role, text) in LISTS.items():
        found.append(Layout(field, (field, f"{field}[].{role}", f"{field}[].{text}"), listed(field)))
        found.append(Layout(f"{field}, none said", (field,), listed(field)))
    return found


LAYOUTS = _layouts()


def field_paths(record: str) -> Column:
    """The known nested field paths of a JSON record that tell its layout, sorted.

    A list contributes the fields of all its elements. If it has messages, they are
    the conversation, and fields beside it tell nothing about the layout. A list
    without messages tells nothing beside other fields.
    """
    none = F.array().cast("array<string>")
    paths = [F.coalesce(F.json_object_keys(record), none)]
    for field in LISTS:
        elements = F.from_json(F.get_json_object(record, f"$.{field}"), "array<string>")
        keys = F.flatten(F.transform(elements, lambda e: F.coalesce(F.json_object_keys(e), none)))
        names = F.split(F.concat(F.lit(f"{field}[]."), F.array_join(keys, f"\n{field}[].")), "\n")
        paths.append(F.coalesce(names, none))
    known = [*SINGLE, *LISTS, *(f"{field}[].{key}" for field, keys in LISTS.items() for key in keys)]
    found = F.array_intersect(F.concat(*paths), F.array(*map(F.lit, known)))
    talking = F.filter(found, lambda p: F.exists(found, lambda q: q.startswith(F.concat(F.split(p, r"\[")[0], F.lit("[].")))))
    single = F.array_intersect(found, F.array(*map(F.lit, SINGLE)))
    return F.array_sort(F.when(F.size(talking) > 0, talking).when(F.size(single) > 0, single).otherwise(found))


def fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.array_join(paths, "\n"))


def canonical_turns(records: DataFrame, record: str = "record") -> DataFrame:
    """Add ``layout`` and ``turns`` (array of role and text) to JSON records of any known layout.

    The hash of a record's field paths selects the mapping, so layouts may be mixed
    row by row. Fields that no layout uses are ignored, and so are questions and answers
    beside a list of messages. A record that is null, not
    JSON or of no known layout keeps its row with null layout and turns. Null roles
    and texts are empty. Input columns of the new names are replaced.
    """
    rows = records.withColumn("_print", fingerprint(field_paths(record))).withColumn("_fields", F.from_json(record, FIELDS))
    layout, turns = F.lit(None).cast("string"), F.lit(None).cast("array<struct<role: string, text: string>>")
    for one in LAYOUTS:
        same = F.col("_print") == fingerprint(F.array(*map(F.lit, sorted(one.paths))))
        layout = F.when(same, F.lit(one.name)).otherwise(layout)
        turns = F.when(same, one.turns(F.col("_fields"))).otherwise(turns)
    return rows.withColumns({"layout": layout, "turns": turns}).drop("_print", "_fields")


def escaped(text: Column) -> Column:
    """Put a backslash into every control string of a text; one that has some already gets one more."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({CONTROL_REST})", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({CONTROL_REST})", "$1$2$3")


def formatted(records: DataFrame) -> DataFrame:
    """Add ``segments`` to rows with ``turns``: the training text in pieces, each with whether it counts for the loss.

    The pieces joined are the text. A turn reads ``<|turn|>role<|text|>text<|end|>``,
    and only what the assistant says counts. Control strings inside roles and texts
    are escaped, so a reader can tell every marker, and :func:`read_turns` gives back
    the turns exactly. Null turns give null, no turns an empty list.
    """

    def pieces(said: Column) -> Column:
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        head = F.concat(F.lit(TURN), escaped(said["role"]), F.lit(TEXT))
        return F.array(
            piece(head, F.lit(False)),
            piece(escaped(said["text"]), said["role"] == "assistant"),
            piece(F.lit(END), F.lit(False)),
        )

    return records.withColumn("segments", F.flatten(F.transform("turns", pieces)))


def training_text(segments: str = "segments") -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: str = "segments") -> Column:
    """All text that counts for the loss, unescaped, in order and with nothing between."""
    counted = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(counted, lambda s: unescaped(s["text"])), "")


def read_turns(text: Column) -> Column:
    """The turns of a formatted training text."""
    said = F.split(text, r"<\|end\|>")
    whole = F.slice(said, 1, F.size(said) - 1)

    def back(piece: Column) -> Column:
        parts = F.split(piece, r"<\|text\|>")
        role = F.substr(parts[0], F.lit(len(TURN) + 1))
        return F.struct(unescaped(role).alias("role"), unescaped(parts[1]).alias("text"))

    return F.transform(whole, back)


def format_digests(rows: DataFrame, key: str) -> DataFrame:
    """Per formatted record: number of turns, digests of turns and loss text as read back, and lengths in code points."""
    text, turns, loss = training_text(), F.col("_turns"), F.col("_loss")
    lines = F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        rows.select(key, "layout", text.alias("_text"), loss_text().alias("_loss"))
        .withColumn("_turns", read_turns(F.col("_text")))
        .select(
            key,
            F.size(turns).cast("long").alias("n_turns"),
            F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
            F.length(loss).cast("long").alias("loss_chars"),
            F.sha2(loss, 256).alias("loss_sha256"),
            F.length("_text").cast("long").alias("formatted_chars"),
            "layout",
        )
    )


def format_chats(records: DataFrame, key: str = "conv_id") -> DataFrame:
    """Format chat records (key, record) and report each one's digests, read back from the output."""
    return format_digests(formatted(canonical_turns(records)), key)
