"""Chat transcripts as training text, with a loss flag per segment.

A template declares the text around a turn of each role, which role may follow
which, and whose text the model learns from. A small state machine walks the roles of
a conversation. Control characters of the template never reach the output from
inside a message: they are escaped, and reading back restores them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """``{role}`` in ``opening`` becomes the role's name. Every control string starts with ``control``.

    ``follows`` maps each role to those that may come before it; ``""`` is the start.
    A role that it doesn't name is formatted like others, but its turns break the order.
    """

    opening: str = "<|{role}|>\n"
    closing: str = "<|end|>\n"
    control: str = "<"
    escape: str = "\\"
    learnt: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "system": ("",), "user": ("", "system", "assistant", "tool"),
        "assistant": ("user", "tool"), "tool": ("assistant",)})

    def escaped(self, text: Column) -> Column:
        """No ``control`` is left in the text; ``unescaped`` gives the text back."""
        doubled = F.replace(text, F.lit(self.escape), F.lit(self.escape + "e"))
        return F.replace(doubled, F.lit(self.control), F.lit(self.escape + "c"))

    def unescaped(self, text: Column) -> Column:
        single = F.replace(text, F.lit(self.escape + "c"), F.lit(self.control))
        return F.replace(single, F.lit(self.escape + "e"), F.lit(self.escape))


def _order_holds(turns: Column, template: ChatTemplate) -> Column:
    """Walk the roles from the start state; a turn that may not follow leads to the state ``null``, which none leaves."""
    def step(state: Column, turn: Column) -> Column:
        allowed = F.lit(False)
        for role, before in template.follows.items():
            allowed |= (turn["role"] == role) & state.isin(*before)
        return F.when(allowed, turn["role"])

    return F.aggregate(turns, F.lit("").cast("string"), step).isNotNull()


def format_conversations(rows: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """``(conv_id, valid, segments)``, one row per conversation.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns go by number, repeated
    numbers by role and text, and every row is a turn. ``segments`` lists ``(text,
    loss)`` in order: the opening, the message and the closing of each turn. Joined,
    they are the formatted text. ``valid`` tells whether the turn order holds;
    other conversations are formatted too. A null text or role counts as empty, rows with a null
    conv_id form one conversation, and an empty table gives an empty result.
    """
    # a conversation is one output value, so its rows meet in one task
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
    before, after = template.opening.split("{role}")
    part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        part(F.concat(F.lit(before), template.escaped(t["role"]), F.lit(after)), F.lit(False)),
        part(template.escaped(t["text"]), t["role"].isin(*template.learnt)),
        part(F.lit(template.closing), F.lit(False)))))
    return turns.select("conv_id", _order_holds(F.col("turns"), template).alias("valid"), segments.alias("segments"))


def read_back(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """``formatted`` with ``turns``, the roles and texts parsed from the joined text, and ``loss_text``, the unescaped text under the loss flags."""
    before, after = template.opening.split("{role}")
    whole = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    # no message holds a control character, so the closing can only end a turn
    pieces = F.filter(F.split(whole, "\\Q" + template.closing + "\\E"), lambda x: x != "")

    def turn(piece: Column) -> Column:
        role_at = len(before) + 1
        ends = F.position(F.lit(after), piece, F.lit(role_at))
        return F.struct(template.unescaped(F.substr(piece, F.lit(role_at), ends - role_at)).alias("role"),
                        template.unescaped(F.substr(piece, ends + len(after))).alias("text"))

    learnt = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.unescaped(s["text"])), "")
    return (formatted.withColumn("formatted", whole).withColumn("turns", F.transform(pieces, turn)).withColumn("loss_text", learnt))


def conversation_digests(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Counts and SHA-256 digests of what ``read_back`` finds, one row per conversation."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(formatted, template).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid")
