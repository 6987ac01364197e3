"""Chat data in many layouts, turned into one marked-up training format.

The nested field paths of a table are hashed to a fingerprint.  The fingerprint
selects a declarative mapping (SQL expressions) that yields canonical turns:
``conv_id, turn, role, text``.  Turns become marked-up pieces in which control
strings inside the texts are escaped, so the markup can always be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A control string is one of these first characters and what follows it.
_CONTROL = r"(?:(?<=<)|(?<=\[)|(?<=\|))(\\*)(?=\||>|s>|/s>|<SYS>>|</SYS>>|INST\]|/INST\])"
_ESCAPED = _CONTROL.replace(r"(\\*)", r"\\(\\*)")
_PIECE = re.compile(r"<\|(.*?)\|>\n(.*)<\|end\|>\n", re.DOTALL)


def field_paths(kind: T.DataType, prefix: str = "") -> set[str]:
    """Dotted paths of all leaf fields; ``[]`` stands for the elements of an array."""
    if isinstance(kind, T.StructType):
        return {p for f in kind.fields for p in field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name)}
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, prefix + "[]")
    return {prefix}


def fingerprint(paths: set[str]) -> str:
    """A short hash of a set of field paths, whatever their order."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


@dataclass(frozen=True)
class Layout:
    """Field paths of a chat layout, and how a row of it becomes an array of turns."""

    paths: frozenset[str]
    turns: str


def _pair(prompt: str, answer: str, system: str = "") -> str:
    parts = [f"named_struct('turn', -1L, 'role', 'system', 'text', {system})"] if system else []
    parts += [f"named_struct('turn', 0L, 'role', 'user', 'text', {prompt})",
              f"named_struct('turn', 1L, 'role', 'assistant', 'text', {answer})"]
    return f"array({', '.join(parts)})"


def _messages(column: str, role: str, text: str) -> str:
    return (f"transform({column}, (m, i) -> named_struct('turn', bigint(i), 'role', CASE m.{role} WHEN 'human' THEN 'user' "
            f"WHEN 'gpt' THEN 'assistant' ELSE m.{role} END, 'text', m.{text}))")


_LAYOUTS = (
    Layout(frozenset({"conv_id", "turn", "role", "text"}),
           "array(named_struct('turn', bigint(turn), 'role', role, 'text', text))"),
    Layout(frozenset({"conv_id", "messages[].role", "messages[].content"}), _messages("messages", "role", "content")),
    Layout(frozenset({"conv_id", "conversations[].from", "conversations[].value"}), _messages("conversations", "from", "value")),
    Layout(frozenset({"conv_id", "system", "prompt", "response"}), _pair("prompt", "response", "system")),
    Layout(frozenset({"conv_id", "prompt", "response"}), _pair("prompt", "response")),
    Layout(frozenset({"conv_id", "instruction", "input", "output"}),
           _pair("concat_ws('\\n', instruction, nullif(input, ''))", "output")),
)
LAYOUTS = {fingerprint(set(layout.paths)): layout for layout in _LAYOUTS}


def canonical_turns(chats: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` from a table in any known layout.

    Columns that belong to no known layout are ignored.  If the table's columns
    hold several layouts, the first in ``LAYOUTS`` is taken; if they hold none,
    this is an error that names the fields found.
    """
    paths = field_paths(chats.schema)
    known = [own for own, layout in LAYOUTS.items() if fingerprint(paths & layout.paths) == own]
    if not known:
        raise ValueError(f"unknown chat layout: {', '.join(sorted(paths))}")
    turns = chats.select("conv_id", F.explode(F.expr(LAYOUTS[known[0]].turns)).alias("t"))
    return turns.select("conv_id", "t.turn", F.coalesce("t.role", F.lit("")).alias("role"),
                        F.coalesce("t.text", F.lit("")).alias("text"))


def escape(text: F.Column) -> F.Column:
    """One more backslash inside each control string, escaped or not."""
    return F.regexp_replace(text, _CONTROL, r"$1\\")


def read_piece(piece: str) -> tuple[str, str]:
    """Role and text of a marked-up turn, as they were before escaping."""
    role, text = _PIECE.fullmatch(piece).groups()
    return re.sub(_ESCAPED, r"\1", role), re.sub(_ESCAPED, r"\1", text)


def format_chats(chats: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One marked-up piece per turn: ``conv_id, turn, piece, trained``.

    A conversation's training text is its pieces joined in the order of ``turn``.
    ``trained`` marks the pieces whose text is under the loss mask.  Null roles and
    texts count as empty; repeated rows stay.
    """
    marked = F.concat(F.lit("<|"), escape(F.col("role")), F.lit("|>\n"), escape(F.col("text")), F.lit("<|end|>\n"))
    return canonical_turns(chats).select("conv_id", "turn", marked.alias("piece"), (F.col("role") == trained_role).alias("trained"))


def digest_chats(pieces: DataFrame) -> DataFrame:
    """Read the pieces of each conversation back in order and condense them to counts and hashes.

    The pieces stream past in order with only the running hashes in memory, so one
    conversation may be longer than any task could hold.  Rows with the same turn
    number come in the order of their pieces; rows without an id form one
    conversation of their own.
    """

    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        started, now, counts, turns, loss = False, None, [0, 0, 0], hashlib.sha256(), hashlib.sha256()
        finished = lambda: (now, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2])
        for batch in batches:
            done = []
            for conv, piece, trained in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "piece", "trained"))):
                if not started or conv != now:
                    if started:
                        done.append(finished())
                    started, now, counts, turns, loss = True, conv, [0, 0, 0], hashlib.sha256(), hashlib.sha256()
                role, text = read_piece(piece)
                turns.update(f"{role}\n{text}\n".encode())
                counts[0] += 1
                counts[2] += len(piece)
                if trained:
                    loss.update(text.encode())
                    counts[1] += len(text)
            if done:
                yield pack(done)
        if started:
            yield pack([finished()])

    ordered = pieces.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "piece")
    return ordered.select(F.col("conv_id").cast("long").alias("conv_id"), "piece", "trained").mapInArrow(
        read_back, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
