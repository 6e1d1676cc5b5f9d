"""Chat formatting: records of many layouts become canonical turns, and turns become template text.

A record is a VARIANT. Its fingerprint is the hash of those nested field paths, out of all paths that a
declared layout reads, that the record has; other fields don't count. The fingerprint selects the layout,
and the layout says declaratively where roles and texts are. One table can mix layouts freely.

The template is ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline for each turn.
``<|`` inside a text is written ``<\\|``, and one backslash more where backslashes already stand between the
two characters, so no text can imitate a control string and every text can be read back exactly. A line break in a
role is written ``<|br|>``.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BREAK = "<|br|>"
TURN = "array<struct<turn:bigint,role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns.

    Either ``turns`` lists (role, path) pairs in order, or ``items`` is the path of a list whose elements
    have ``role`` and ``text`` fields, or, without either, the record is one turn with the paths ``turn``,
    ``role`` and ``text``. ``optional`` paths may be missing. ``roles`` renames roles.
    """

    name: str
    turns: tuple[tuple[str, str], ...] = ()
    items: str = ""
    turn: str = ""
    role: str = ""
    text: str = ""
    optional: tuple[str, ...] = ()
    roles: tuple[tuple[str, str], ...] = ()

    def paths(self) -> set[str]:
        if self.turns:
            return {path for _, path in self.turns}
        if self.items:
            return {self.items, f"{self.items}[0].{self.role}", f"{self.items}[0].{self.text}"}
        return {self.turn, self.role, self.text}

    def fingerprints(self) -> list[str]:
        """The fingerprint of every record shape that this layout accepts."""
        fixed = self.paths() - set(self.optional)
        return [
            fingerprint_of(fixed | set(some)) for size in range(len(self.optional) + 1) for some in combinations(self.optional, size)
        ]

    def extract(self, record: Column) -> Column:
        """The record's turns, in order."""
        if self.turns:
            found = [
                F.struct(F.lit(place).cast("long").alias("turn"), F.lit(role).alias("role"), _string(record, path).alias("text"))
                for place, (role, path) in enumerate(self.turns)
            ]
            optional = [path in self.optional for _, path in self.turns]
            present = [F.when(F.lit(not may_lack) | one["text"].isNotNull(), one) for one, may_lack in zip(found, optional)]
            return F.array_compact(F.array(*present)).cast(TURN)
        if self.items:
            items = F.try_variant_get(record, self.items, f"array<struct<`{self.role}`:string,`{self.text}`:string>>")
            return F.transform(
                items,
                lambda item, place: F.struct(
                    place.cast("long").alias("turn"), self._role(item[self.role]).alias("role"), item[self.text].alias("text")
                ),
            ).cast(TURN)
        turn = F.try_variant_get(record, self.turn, "bigint")
        role = self._role(_string(record, self.role))
        return F.array(F.struct(turn.alias("turn"), role.alias("role"), _string(record, self.text).alias("text"))).cast(TURN)

    def _role(self, role: Column) -> Column:
        for old, new in self.roles:
            role = F.when(role == old, F.lit(new)).otherwise(role)
        return role


LAYOUTS = (
    Layout("turn rows", turn="$.turn", role="$.role", text="$.text"),
    Layout("prompt and response", turns=(("system", "$.system"), ("user", "$.prompt"), ("assistant", "$.response")), optional=("$.system",)),
    Layout(
        "instruction",
        turns=(("system", "$.system"), ("user", "$.instruction"), ("user", "$.input"), ("assistant", "$.output")),
        optional=("$.system", "$.input"),
    ),
    Layout(
        "messages", items="$.messages", role="role", text="content", optional=("$.messages[0].role", "$.messages[0].content")
    ),
    Layout(
        "speaker list",
        items="$.conversations",
        role="from",
        text="value",
        optional=("$.conversations[0].from", "$.conversations[0].value"),
        roles=(("human", "user"), ("gpt", "assistant")),
    ),
)


def _string(record: Column, path: str) -> Column:
    return F.try_variant_get(record, path, "string")


def fingerprint_of(paths: set[str]) -> str:
    return sha256("\n".join(sorted(paths)).encode()).hexdigest()


def fingerprint(record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Hash of the nested field paths that a record has, among those that any layout reads."""
    known = sorted(set().union(*(layout.paths() for layout in layouts)))
    present = [F.when(F.try_variant_get(record, path, "variant").isNotNull(), F.lit(path)) for path in known]
    return F.sha2(F.concat_ws("\n", *present), 256)


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Turns of all records: ``conv_id``, ``layout``, ``turn``, ``role``, ``text``.

    ``records`` has ``conv_id`` and the VARIANT column ``record``, which can hold up to 128 MB; several records may
    share a conversation.
    A record with an empty list of turns gives no row. A record whose fingerprint no layout accepts gives one
    row with null in all other columns, to be counted or set aside by the caller.
    """
    record, mark = F.col("record"), F.col("fingerprint")
    name, turns = F.lit(None).cast("string"), F.array(F.lit(None)).cast(TURN)
    for layout in reversed(layouts):
        fits = mark.isin(layout.fingerprints())
        name = F.when(fits, F.lit(layout.name)).otherwise(name)
        turns = F.when(fits, layout.extract(record)).otherwise(turns)
    marked = records.select("conv_id", "record", fingerprint(record, layouts).alias("fingerprint"))
    return marked.select("conv_id", name.alias("layout"), F.explode(turns).alias("one")).select("conv_id", "layout", "one.*")


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_turns(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss``.

    ``loss`` lists the (start, length) spans of ``formatted``, in code points from 0, that hold the
    assistant's texts. Turns are ordered by ``turn``, then by role and text; repeated rows stay. A null text
    is empty, a null role too.
    """
    role = F.replace(_escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(BREAK))
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    pieces = (
        turns.withColumn("place", F.row_number().over(ordered))
        .withColumn("head", F.concat(F.lit("<|im_start|>"), role, F.lit("\n")))
        .withColumn("body", _escape(F.coalesce("text", F.lit(""))))
        .withColumn("piece", F.concat("head", "body", F.lit("<|im_end|>\n")))
        .withColumn("before", F.sum(F.length("piece")).over(ordered.rowsBetween(Window.unboundedPreceding, 0)) - F.length("piece"))
        .withColumn("span", F.struct((F.col("before") + F.length("head")).alias("start"), F.length("body").cast("long").alias("length")))
    )
    gathered = pieces.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "piece"))).alias("pieces"),
        F.sort_array(F.collect_list(F.when(F.col("role") == "assistant", F.col("span")))).alias("loss"),
    )
    return gathered.select("conv_id", F.array_join(F.col("pieces.piece"), "").alias("formatted"), "loss")


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation."""
    pieces = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda piece: piece != "")
    return F.transform(
        pieces,
        lambda piece: F.struct(
            _unescape(F.replace(F.regexp_extract(piece, r"(?s)^<\|im_start\|>([^\n]*)\n", 1), F.lit(BREAK), F.lit("\n"))).alias("role"),
            _unescape(F.regexp_replace(piece, r"(?s)^<\|im_start\|>[^\n]*\n", "")).alias("text"),
        ),
    )


def read_loss_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(
        F.transform(loss, lambda span: _unescape(F.substr(formatted, (span["start"] + 1).cast("int"), span["length"].cast("int")))), ""
    )


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """Sizes and digests of formatted conversations, taken from the formatted text and its loss spans."""
    read = formatted.withColumn("turns", read_turns(F.col("formatted"))).withColumn("loss_text", read_loss_text(F.col("formatted"), F.col("loss")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format a table of conversation turns and summarise what was written."""
    record = F.to_variant_object(F.struct("turn", "role", "text"))
    return formatted_digests(format_turns(canonical_turns(conversations.select("conv_id", record.alias("record")))))
