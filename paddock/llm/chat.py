"""Chat data of any known layout as one marked-up training text.

Records arrive as nested values whose fields differ from source to source:
lists of messages, prompt and completion, instruction and output. The paths of
a record's fields, hashed, name its layout. Each layout declares where its
turns are, so a new source needs a declaration and no code.

A turn is written as `### <role>: <text></turn>` and a line feed. Texts hold
neither mark, as `##`, `</` and backslashes inside them are escaped, and
`read_turns` gives back every turn exactly.

Defined results: a record of an unknown layout, a NULL record or one that is
not valid JSON has NULL as layout and turns; its row stays. NULL texts and
roles are empty. A record without turns gives an empty text. Other columns of
the input stay, but for those named like a column added here, which are replaced.
A conversation is one value, so it must fit a row.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS_TYPE = "array<struct<role:string,text:string>>"
TRAINED_ROLES = ("assistant",)
TURN_END = "</turn>\n"


@dataclass(frozen=True)
class Turns:
    """A list of turns at path, with the fields that hold role and text."""
    path: str
    role: str
    text: str
    names: dict[str, str] = field(default_factory=dict)

    def read(self, record: Column) -> Column:
        listed = F.try_variant_get(record, self.path, f"array<struct<`{self.role}`:string,`{self.text}`:string>>")
        return F.transform(F.coalesce(listed, F.array()), lambda t: turn(self._name(t[self.role]), t[self.text]))

    def _name(self, role: Column) -> Column:
        return reduce(lambda rest, pair: F.when(role == pair[0], pair[1]).otherwise(rest), self.names.items(), role)


@dataclass(frozen=True)
class Text:
    """One turn of a fixed role, made of the texts at the paths that have one."""
    role: str
    paths: tuple[str, ...]

    def read(self, record: Column) -> Column:
        texts = [F.try_variant_get(record, path, "string") for path in self.paths]
        return F.array(turn(F.lit(self.role), texts[0] if len(texts) == 1 else F.concat_ws(
            "\n\n", *[F.when(text != "", text) for text in texts])))


@dataclass(frozen=True)
class Layout:
    """Records that have the same field paths as one of the examples."""
    name: str
    examples: tuple[dict, ...]
    turns: tuple[Turns | Text, ...]

    def fits(self, fingerprint: Column) -> Column:
        return fingerprint.isin(*[schema_fingerprint(F.parse_json(F.lit(json.dumps(e)))) for e in self.examples])

    def read(self, record: Column) -> Column:
        return F.concat(*[part.read(record) for part in self.turns])


LAYOUTS = (
    Layout("messages", ({"messages": [{"role": "", "content": ""}]}, {"messages": []}),
           (Turns("$.messages", "role", "content"),)),
    Layout("from and value", ({"conversations": [{"from": "", "value": ""}]}, {"conversations": []}),
           (Turns("$.conversations", "from", "value", {"human": "user", "gpt": "assistant"}),)),
    Layout("prompt and completion", ({"prompt": "", "completion": ""},),
           (Text("user", ("$.prompt",)), Text("assistant", ("$.completion",)))),
    Layout("instruction", ({"instruction": "", "output": ""}, {"instruction": "", "input": "", "output": ""}),
           (Text("user", ("$.instruction", "$.input")), Text("assistant", ("$.output",)))),
)


def turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def schema_fingerprint(record: Column) -> Column:
    """A hash of the paths of all fields in a nested value, whatever scalars they hold."""
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(record), r"[A-Z_]+(\([0-9,]+\))?(?=[,>]|$)", "*"))


def messages_of_rows(rows: DataFrame) -> DataFrame:
    """One record a conversation from a table with one row a turn (conv_id, turn, role, text).

    Turns are in order of turn, NULL first, then of role and text; repeated rows are turns of their own.
    """
    return (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
            .select("conv_id", F.to_variant_object(F.struct(F.transform("turns", lambda t: F.struct(
                t["role"].alias("role"), t["text"].alias("content"))).alias("messages"))).alias("record")))


def canonical_turns(records: DataFrame, record: str = "record", layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Add `layout`, the name of each record's layout, and `turns`, its (role, text) pairs in order."""
    value = F.col(record) if records.schema[record].dataType.typeName() == "variant" else F.try_parse_json(record)
    found = records.withColumn("_value", value).withColumn("_fingerprint", schema_fingerprint(F.col("_value")))
    fits = [layout.fits(F.col("_fingerprint")) for layout in layouts]
    return found.withColumns({
        "layout": F.coalesce(*[F.when(fit, layout.name) for fit, layout in zip(fits, layouts)]),
        "turns": F.coalesce(*[F.when(fit, layout.read(F.col("_value"))) for fit, layout in zip(fits, layouts)])
        .cast(TURNS_TYPE)}).drop("_value", "_fingerprint")


def escape(text: Column) -> Column:
    return F.replace(F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("##"), F.lit("#\\#")),
                     F.lit("</"), F.lit("<\\/"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\#/])", "$1")


def format_turns(records: DataFrame, trained: Sequence[str] = TRAINED_ROLES) -> DataFrame:
    """Add `segments`, the marked-up conversation in pieces that say whether the loss
    counts there, and `formatted`, the pieces joined. The loss counts on the texts of
    the trained roles alone, not on the marks around them."""
    def pieces(t: Column) -> Column:
        return F.array(
            F.struct(F.concat(F.lit("### "), F.url_encode(t["role"]), F.lit(": ")).alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(t["text"]).alias("text"), t["role"].isin(*trained).alias("loss")),
            F.struct(F.lit(TURN_END).alias("text"), F.lit(False).alias("loss")))
    return (records.withColumn("segments", F.flatten(F.transform("turns", pieces)))
            .withColumn("formatted", F.array_join("segments.text", "")))


def read_turns(formatted: Column) -> Column:
    """The (role, text) pairs that a marked-up conversation was made of."""
    def parse(piece: Column) -> Column:
        parts = F.split(piece, ": ", 2)
        return F.struct(F.url_decode(F.substr(parts[0], F.lit(5))).alias("role"), unescape(parts[1]).alias("text"))
    return F.transform(F.filter(F.split(formatted, TURN_END), lambda piece: piece != ""), parse)


def read_loss_text(segments: Column) -> Column:
    """The text on which the loss counts, as it was before it was escaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def summarise(formatted: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation, as counts and digests."""
    return (formatted.withColumns({"read": read_turns(F.col("formatted")), "loss_text": read_loss_text(F.col("segments"))})
            .select("conv_id", F.size("read").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))),
                                        ""), 256).alias("turns_sha256"),
                    F.char_length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars"), "layout"))
