r"""Render conversations as training text that a parser reads back to the same turns.

The template is ``### role: text</turn>`` and a line end for each turn. A strict parser
reads the rendered text back; turns that it doesn't recover are rendered again with their
control strings escaped, until the parsed turns equal the source:

- ``\0`` stands for a backslash, ``\1`` for ``</turn>``, ``\2`` for ``###`` and ``\3`` for
  the ``: `` that ends a role.

The output consists of segments, each with a flag that says whether it counts for the
training loss; only texts of the assistant do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, ROLE_END = "### ", "</turn>\n", ": "
#: What each escape stands for. The backslash comes first when escaping and last when reading.
ESCAPES = {"\\0": "\\", "\\1": "</turn>", "\\2": "###"}
ROLE_ESCAPES = ESCAPES | {"\\3": ROLE_END}


def _escaped(text: Column, escapes: dict[str, str]) -> Column:
    for code, control in escapes.items():
        text = F.replace(text, F.lit(control), F.lit(code))
    return text


def _unescaped(text: Column, escapes: dict[str, str]) -> Column:
    for code, control in reversed(escapes.items()):
        text = F.replace(text, F.lit(code), F.lit(control))
    return text


def _segments(turns: Column, escape: Column) -> Column:
    """Head, body and end of each turn; ``escape`` tells by number which turns to escape."""
    def of(turn: Column, n: Column) -> Column:
        wanted = escape[n]
        role = F.when(wanted, _escaped(turn["role"], ROLE_ESCAPES)).otherwise(turn["role"])
        body = F.when(wanted, _escaped(turn["text"], ESCAPES)).otherwise(turn["text"])
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            part(F.concat(F.lit(OPEN), role, F.lit(ROLE_END)), F.lit(False)),
            part(body, turn["role"] == "assistant"), part(F.lit(CLOSE), F.lit(False)),
        )

    return F.flatten(F.transform(turns, of))


def _text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def parse(formatted: Column) -> Column:
    """The turns (role, text) of a rendered conversation; null for parts that aren't turns."""
    def turn(part: Column) -> Column:
        head = F.substring_index(part, ROLE_END, 1)
        body = F.substr(part, F.length(head) + len(ROLE_END) + 1)
        valid = part.startswith(OPEN) & part.contains(ROLE_END) & ~body.contains("###") & ~body.contains("</turn>")
        role = F.substr(head, F.lit(len(OPEN) + 1))
        return F.when(valid, F.struct(_unescaped(role, ROLE_ESCAPES).alias("role"), _unescaped(body, ESCAPES).alias("text")))

    parts = F.split(formatted, CLOSE)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def formatted_conversations(rows: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation: turns, segments (text, loss) and formatted, their whole text.

    ``rows`` has key, turn, role and text. Turns are ordered by number, equal numbers by
    role and text; null roles and texts are empty; repeated rows are turns of their own. Null keys
    form one conversation.
    """
    empty = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    turns = rows.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("turn", empty("role"), empty("text")))).alias("turns"))
    turns = turns.withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))))
    # Each turn is rendered and parsed by itself; those that don't come back equal get escapes.
    plain = lambda t: F.concat(F.lit(OPEN), t["role"], F.lit(ROLE_END), t["text"], F.lit(CLOSE))
    turns = turns.withColumn("escape", F.transform("turns", lambda t: ~parse(plain(t)).eqNullSafe(F.array(t))))
    turns = turns.withColumn("segments", _segments(F.col("turns"), F.col("escape"))).withColumn("formatted", _text(F.col("segments")))
    return turns.select(key, "turns", "segments", "formatted")


def format_report(rows: DataFrame, key: str = "conv_id") -> DataFrame:
    """Digests of every conversation as read back from its rendered text.

    The turn digest is over role, line end, text, line end for each parsed turn; the loss
    digest over the unescaped segments that count for the loss. ``intact`` says whether the
    parsed turns equal the source.
    """
    found = formatted_conversations(rows, key).withColumn("parsed", parse(F.col("formatted")))
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: _unescaped(s["text"], ESCAPES))
    found = found.withColumn("learned", F.array_join(learned, ""))
    said = F.array_join(F.transform("parsed", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select(
        key, F.size("parsed").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), F.col("parsed").eqNullSafe(F.col("turns")).alias("intact"),
    )
