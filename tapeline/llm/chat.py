"""Chat transcripts rebuilt from an event log and rendered for training.

A log holds what happened in a conversation: text streamed in pieces, edits of a
message, answers thrown away and written again. Folding the events of a message
in order gives its final text; messages are then rendered with turn markers.
Marker strings inside texts are escaped, so that no text can end its own turn,
and reading the output back gives every text unchanged.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Strings that chat templates and tokenizers give a meaning, without their first character.
_CONTROL = r"(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|</?SYS>>)"
ESCAPE, ESCAPED = (r"([<\[])(\\*)" + _CONTROL, r"$1$2\\$3")
_UNESCAPE = re.compile(r"([<\[])(\\*)\\" + _CONTROL)
_PIECE = re.compile(re.escape(START) + r"([^\n]*)\n(.*)" + re.escape(END) + r"\n", re.DOTALL)


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages ``conv_id, turn, role, text`` of an event log.

    ``events`` has ``conv_id, turn, seq, kind, role, text``. By rising ``seq``
    within a message, ``delta`` adds its text, ``edit`` replaces the text so
    far, and ``regenerate`` drops it. The role is that of the last event. Null
    texts and roles count as empty; a null conversation or turn is a value of
    its own; an event delivered twice (all columns equal) counts once. Events
    of one message meet in one task, those of a conversation need not.
    """
    restart = F.max(F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq")))
    log = F.array_distinct(F.sort_array(F.collect_list(F.struct("seq", "kind", "text", "role"))))
    last = F.coalesce("restart", F.lit(-(1 << 62)))
    current = F.filter("log", lambda e: F.coalesce(e["seq"], F.lit(0)) >= last)
    return (
        events.groupBy("conv_id", "turn").agg(restart.alias("restart"), log.alias("log"))
        .select(
            "conv_id", "turn",
            F.coalesce(F.element_at("log", -1)["role"], F.lit("")).alias("role"),
            F.concat_ws("", F.transform(
                current, lambda e: F.when(e["kind"] == "regenerate", "").otherwise(e["text"])
            )).alias("text"),
        )
    )


def escape(text: Column) -> Column:
    """Break every control string by a backslash after its first character, and
    add one to strings that already look escaped."""
    return F.regexp_replace(text, ESCAPE, ESCAPED)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _UNESCAPE.sub(r"\1\2\3", text)


def render_messages(messages: DataFrame) -> DataFrame:
    """``conv_id, turn, formatted, loss_start, loss_length``, a row per message.

    A conversation's transcript is its ``formatted`` parts in order of turn. The
    loss span, in code points of the part, covers the text of an ``assistant``
    message and is empty for other roles.
    """
    role = F.replace(F.replace(escape(F.col("role")), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    head = F.concat(F.lit(START), role, F.lit("\n"))
    body = escape(F.col("text"))
    return messages.select("conv_id", "turn", head.alias("head"), body.alias("body"), "role").select(
        "conv_id", "turn", F.concat("head", "body", F.lit(f"{END}\n")).alias("formatted"),
        F.length("head").alias("loss_start"),
        F.when(F.col("role") == "assistant", F.length("body")).otherwise(0).alias("loss_length"),
    )


def read_back(formatted: str) -> tuple[str, str]:
    """Role and text of a rendered message."""
    role, text = _PIECE.fullmatch(formatted).groups()
    role = re.sub(r"\\(n|\\)", lambda m: "\n" if m[1] == "n" else "\\", role)
    return unescape(role), unescape(text)


def transcript_digests(rendered: DataFrame) -> DataFrame:
    """Digests of each conversation, read back from its rendered messages.

    ``conv_id, n_turns, turns_sha256`` (role, line break, text, line break for
    each turn), ``loss_chars, loss_sha256`` (text under the loss spans) and
    ``formatted_chars``. Messages stream by in order, one in memory at a time.
    """

    def digest(batches):
        current, state = None, None

        def row():
            turns, loss, n, chars, total = state
            columns = [[current[0]], [n], [turns.hexdigest()], [chars], [loss.hexdigest()], [total]]
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            for conv, part, start, length in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_length"))):
                if current != (conv,):
                    if current:
                        yield row()
                    current, state = (conv,), [hashlib.sha256(), hashlib.sha256(), 0, 0, 0]
                role, text = read_back(part)
                learnt = unescape(part[start : start + length])
                state[0].update(f"{role}\n{text}\n".encode())
                state[1].update(learnt.encode())
                state[2] += 1
                state[3] += len(learnt)
                state[4] += len(part)
        if current:
            yield row()

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    ordered = rendered.repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    return ordered.select("conv_id", "formatted", "loss_start", "loss_length").mapInArrow(digest, schema)
