"""Chat formatting that is proven by reading it back.

Each turn is written as ``<|im_start|>role``, a line end, the text and
``<|im_end|>`` with a line end. Every written turn is parsed again by the
template's grammar; if the role or text that comes back differs, the text is
escaped and tried again until they are identical. An escape puts a backslash
between ``<`` and ``|``, and reading takes one away, so any text survives,
escaped-looking ones included.

Turns are written one by one, so a conversation of any length is never held in
memory: its formatted text is its turns' texts in order.

Null roles and texts count as empty. Repeated rows are turns of their own. Rows
with the same turn number are ordered by role, then text.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

START, END = "<|im_start|>", "<|im_end|>"
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)
ROLE_CODES = {"\\": "\\\\", "\n": "\\n", "<": "\\l"}
ROLE_READ = {v: k for k, v in ROLE_CODES.items()}


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """Turns of a formatted text: role, text, and where the written text starts and ends."""
    turns, at = [], 0
    while at < len(formatted):
        if not (m := TURN.match(formatted, at)):
            raise ValueError(f"no turn starts at character {at}")
        turns.append((re.sub(r"\\.", lambda x: ROLE_READ[x[0]], m[1]), unescape(m[2]), *m.span(2)))
        at = m.end()
    return turns


def reads_back(formatted: str, role: str, text: str) -> bool:
    try:
        return [t[:2] for t in parse(formatted)] == [(role, text)]
    except ValueError:
        return False


def render(role: str | None, text: str | None) -> str:
    """One turn in the template, escaped as often as reading it back needs."""
    role, written = role or "", text or ""
    head = START + re.sub(r"[\\\n<]", lambda x: ROLE_CODES[x[0]], role) + "\n"
    while not reads_back(formatted := head + written + END + "\n", role, text or ""):
        written = escape(written)
    return formatted


def format_turns(rows: DataFrame, learn_from: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per turn: ``conv_id``, ``turn``, ``formatted``, ``loss_start``, ``loss_end``.

    The loss mask covers the characters from ``loss_start`` up to ``loss_end``
    of ``formatted``: the text of turns whose role is in ``learn_from``. It is
    empty for other turns.
    """
    rows = rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    schema = StructType([rows.schema["conv_id"], rows.schema["turn"], StructField("formatted", StringType()), StructField("loss_start", IntegerType()), StructField("loss_end", IntegerType())])

    def run(batches):
        for batch in batches:
            written, starts, ends = [], [], []
            for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist(), strict=True):
                written.append(formatted := render(role, text))
                ((_, _, start, end),) = parse(formatted)
                starts.append(start)
                ends.append(end if role in learn_from else start)
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("turn"), pa.array(written, pa.string()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())], names=schema.names)

    return rows.mapInArrow(run, schema)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the formatted turns of each conversation say when they are read back.

    Rows stream through in order, and each conversation keeps two running
    hashes, so memory does not depend on its length.
    """
    schema = StructType([turns.schema["conv_id"], StructField("n_turns", LongType()), StructField("turns_sha256", StringType()), StructField("loss_chars", LongType()), StructField("loss_sha256", StringType()), StructField("formatted_chars", LongType())])

    def run(batches):
        now, state, done = None, None, []

        def close():
            n, said, loss_chars, loss, chars = state
            done.append((now[0], n, said.hexdigest(), loss_chars, loss.hexdigest(), chars))

        for batch in batches:
            for conv, formatted, start, end in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end")], strict=True):
                if now != (conv,):
                    if now:
                        close()
                    now, state = (conv,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text, _, _ in parse(formatted):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                learned = unescape(formatted[start:end])
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += len(formatted)
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in done], schema=arrow)
                done = []
        if now:
            close()
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in done], schema=arrow)

    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted").mapInArrow(run, schema)
