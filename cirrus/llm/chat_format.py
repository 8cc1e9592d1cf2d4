"""Chats from differently laid out data sets as training text with a loss mask.

A data set's layout is recognised by a fingerprint of its nested field names, which selects the
mapping into canonical turns.  A template then marks the turns.  Control strings inside a text
get a backslash, and ``read_turns`` takes it away again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from cirrus.llm.batches import bound_batches

ASSISTANT = "assistant"
START, END = "<|im_start|>", "<|im_end|>"
# Strings that chat templates give a meaning: those of this template and of other common ones.
CONTROL_STRINGS = (START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_REST = "|".join(re.escape(s[1:]) for s in CONTROL_STRINGS)


def escape(text: Column) -> Column:
    r"""Put a backslash behind the first character of each control string; one that already
    has backslashes there gets another, so that ``unescape`` restores every text."""
    return F.regexp_replace(text, rf"([<\[])(\\*)(?=(?:{_REST}))", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?=(?:{_REST}))", r"$1$2")


def field_paths(kind: DataType, prefix: str = "") -> Iterator[str]:
    """The leaf fields below ``kind``, as ``messages[].role``."""
    if isinstance(kind, ArrayType):
        yield from field_paths(kind.elementType, f"{prefix}[]")
    elif isinstance(kind, StructType):
        for field in kind:
            yield from field_paths(field.dataType, f"{prefix}.{field.name}" if prefix else field.name)
    else:
        yield prefix


def fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


# Role names of other data sets.
ROLES = {"human": "user", "gpt": ASSISTANT, "bot": ASSISTANT, "model": ASSISTANT}

# Fields of each layout and where its turns come from: rows that are turns, an array of turns,
# or fields that each hold the text of one role (several for a role are joined by a blank line).
# Data sets may have the fields of several layouts: the first whose fields are all there counts.
LAYOUTS = (
    ({"turn", "role", "text"}, {"rows": ("turn", "role", "text")}),
    ({"messages[].role", "messages[].content"}, {"array": ("messages", "role", "content")}),
    ({"conversations[].from", "conversations[].value"}, {"array": ("conversations", "from", "value")}),
    ({"prompt", "completion"}, {"fields": {"user": ["prompt"], ASSISTANT: ["completion"]}}),
    ({"prompt", "response"}, {"fields": {"user": ["prompt"], ASSISTANT: ["response"]}}),
    ({"instruction", "input", "output"}, {"fields": {"user": ["instruction", "input"], ASSISTANT: ["output"]}}),
    ({"instruction", "output"}, {"fields": {"user": ["instruction"], ASSISTANT: ["output"]}}),
)
MAPPINGS = {fingerprint(fields): mapping for fields, mapping in LAYOUTS}
KNOWN_FIELDS = set().union(*(fields for fields, _ in LAYOUTS))


def canonical_turns(chats: DataFrame, key: str = "conv_id") -> DataFrame:
    """``key, turn, role, text`` for a data set in any known layout; other fields are ignored.

    A null text is empty, and a null role is empty too.  A row whose array of turns is null or
    empty has no turns.  Raises ``ValueError`` for an unknown layout.
    """
    fields = KNOWN_FIELDS.intersection(field_paths(chats.schema))
    needed = next((layout for layout, _ in LAYOUTS if layout <= fields), fields)
    mapping = MAPPINGS.get(fingerprint(needed))
    if mapping is None:
        raise ValueError(f"unknown chat layout: {sorted(fields)}")
    kind, where = next(iter(mapping.items()))
    if kind == "rows":
        turn, role, text = map(F.col, where)
        turns = chats.select(key, turn.cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    elif kind == "array":
        array, role, text = where
        turns = chats.select(key, F.posexplode(array).alias("turn", "message")).select(
            key, F.col("turn").cast("long").alias("turn"), F.col("message")[role].alias("role"),
            F.col("message")[text].alias("text"))
    else:
        filled = [
            F.struct(F.lit(n).cast("long").alias("turn"), F.lit(role).alias("role"),
                     F.concat_ws("\n\n", *[F.when(F.col(f) != "", F.col(f)) for f in fields_of]).alias("text"))
            for n, (role, fields_of) in enumerate(where.items())
        ]
        turns = chats.select(key, F.inline(F.array(*filled)))
    role = F.coalesce("role", F.lit(""))
    for name, canonical in ROLES.items():
        role = F.when(F.col("role") == name, canonical).otherwise(role)
    return turns.select(key, "turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def format_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with the ``formatted`` text of each turn and the span under the loss mask.

    A chat's training text is its turns' texts in order.  ``loss_from`` and ``loss_to`` count
    characters within the turn's text; only what an assistant says is under the mask.
    """
    head = F.concat(F.lit(START), F.url_encode("role"), F.lit("\n"))
    body = escape(F.col("text"))
    learned = F.col("role") == ASSISTANT
    start = F.length(head)
    return turns.withColumns({
        "formatted": F.concat(head, body, F.lit(END + "\n")),
        "loss_from": F.when(learned, start).otherwise(0),
        "loss_to": F.when(learned, start + F.length(body)).otherwise(0),
    })


def read_turns(formatted: DataFrame) -> DataFrame:
    """Role, text and learned text of each turn, read from ``formatted`` and its loss span."""
    pattern = rf"(?s)^{re.escape(START)}([^\n]*)\n(.*){re.escape(END)}\n$"
    learned = F.substring(F.col("formatted"), F.col("loss_from") + 1, F.col("loss_to") - F.col("loss_from"))
    return formatted.withColumns({
        "role": F.url_decode(F.regexp_extract("formatted", pattern, 1)),
        "text": unescape(F.regexp_extract("formatted", pattern, 2)),
        "learned": unescape(learned),
    })


_DIGESTS = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
    ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
])
_DIGESTS_DDL = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)


def _digest_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per chat from turns sorted by chat; a chat may span any number of batches."""
    chat = None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if chat is None or chat["conv_id"] != row["conv_id"]:
                if chat:
                    done.append(_closed(chat))
                chat = {"conv_id": row["conv_id"], "n_turns": 0, "loss_chars": 0, "formatted_chars": 0,
                        "turns_sha256": hashlib.sha256(), "loss_sha256": hashlib.sha256()}
            chat["n_turns"] += 1
            chat["turns_sha256"].update(f"{row['role']}\n{row['text']}\n".encode())
            chat["loss_chars"] += len(row["learned"])
            chat["loss_sha256"].update(row["learned"].encode())
            chat["formatted_chars"] += row["formatted_chars"]
        if done:
            yield pa.RecordBatch.from_pylist(done, _DIGESTS)
    if chat:
        yield pa.RecordBatch.from_pylist([_closed(chat)], _DIGESTS)


def _closed(chat: dict) -> dict:
    return chat | {name: chat[name].hexdigest() for name in ("turns_sha256", "loss_sha256")}


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of each chat, read back from its formatted turns.

    Turns stream through sorted by chat, so a chat of any length needs little memory.  Equal
    turn numbers are ordered by role and text, a missing number comes first.
    """
    bound_batches(formatted.sparkSession)
    turns = read_turns(formatted).select(
        "conv_id", "turn", "role", "text", "learned", F.length("formatted").cast("long").alias("formatted_chars"))
    return (
        turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(_digest_sorted, _DIGESTS_DDL)
    )
