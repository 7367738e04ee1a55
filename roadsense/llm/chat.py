"""Chat formatting: turns become text segments, each marked as trained on or not.

A template says what stands around a turn, which roles are trained on, and which role may
follow which: a finite-state machine that walks over the turns in order.  Texts may hold the
template's own control strings; these are escaped by one more backslash after ``<``, which
reading back takes out again.

Turns are ordered by their number; a null number comes last, and equal numbers are ordered by
role and text.  Odd input: a null text or role is empty; repeated rows are repeated turns; a
conversation that breaks the order is still formatted, with the first wrong turn in ``problem``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    begin: str = "<|im_start|>"  # both markers begin with <|
    end: str = "<|im_end|>\n"
    trained: tuple[str, ...] = ("assistant",)
    first: tuple[str, ...] = ("system", "user")
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"system": ("user",), "user": ("assistant",), "assistant": ("user",)})


CHAT = Template()


def escape(text: Column) -> Column:
    """Break up control strings: ``<|`` becomes ``<\\|``, ``<\\|`` becomes ``<\\\\|``, and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role_line(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _role(line: Column) -> Column:
    parts = F.split(unescape(line), r"\\\\")
    return F.array_join(F.transform(parts, lambda p: F.replace(p, F.lit("\\n"), F.lit("\n"))), "\\")


def first_wrong_turn(roles: Column, template: Template = CHAT) -> Column:
    """Position of the first turn whose role may not follow the one before; null if there is none."""
    moves = [("", role) for role in template.first] + [(a, b) for a, after in template.follows.items() for b in after]
    allowed = F.array(*(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in moves))
    start = F.struct(F.lit("").alias("state"), F.lit(0).alias("at"), F.lit(None).cast("int").alias("problem"))

    def step(now: Column, role: Column) -> Column:
        right = F.array_contains(allowed, F.struct(now["state"].alias("a"), role.alias("b")))
        return F.struct(role.alias("state"), (now["at"] + 1).alias("at"),
                        F.coalesce(now["problem"], F.when(~right, now["at"])).alias("problem"))

    return F.aggregate(roles, start, step, lambda now: now["problem"])


def format_chats(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text", template: Template = CHAT) -> DataFrame:
    """One row per conversation: its id, segments (text, trained), and problem."""
    turn = F.struct(F.col(turn_col).isNull().alias("last"), F.col(turn_col).alias("turn"),
                    F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    grouped = turns.groupBy(id_col).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segments(t: Column) -> Column:
        def part(text: Column, trained: Column) -> Column:
            return F.struct(text.alias("text"), trained.alias("trained"))

        no = F.lit(False)
        return F.array(part(F.concat(F.lit(template.begin), _role_line(t["role"]), F.lit("\n")), no),
                       part(escape(t["text"]), t["role"].isin(*template.trained)), part(F.lit(template.end), no))

    return grouped.select(id_col, F.flatten(F.transform("turns", segments)).alias("segments"),
                          first_wrong_turn(F.col("turns")["role"], template).alias("problem"))


def formatted_text(segments: Column) -> Column:
    """The whole formatted conversation."""
    return F.array_join(segments["text"], "")


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, control strings as they were."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescape(s["text"])), "")


def read_turns(text: Column, template: Template = CHAT) -> Column:
    """The turns (role, text) of a formatted conversation."""
    pieces = F.split(text, "\\Q" + template.end + "\\E")

    def turn(piece: Column) -> Column:
        line = F.substring_index(piece, "\n", 1)
        return F.struct(_role(F.substr(line, F.lit(len(template.begin) + 1))).alias("role"),
                        unescape(F.substr(piece, F.length(line) + 2)).alias("text"))

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and give sizes and digests of the turns and of what is trained on."""
    chats = format_chats(turns).select("conv_id", "problem", formatted_text(F.col("segments")).alias("formatted"),
                                       trained_text(F.col("segments")).alias("trained"))
    read = chats.withColumn("turns", read_turns(F.col("formatted")))
    both = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(both.cast("binary"), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "problem")
