"""Chat formatting with DataFrame functions only: any known layout of a conversation to one template.

A record's layout is the set of its field paths that hold something.  The hash of that set picks
a declarative mapping, which turns the record into canonical turns of role and text.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>"
TURNS = "array<struct<role:string,text:string>>"

#: Layouts that list their turns: the field paths, and the turns as SQL over them.
LISTS = {
    ("messages.content", "messages.role"): "transform(messages, m -> struct(m.role as role, m.content as text))",
    ("conversations.from", "conversations.value"):
        "transform(conversations, m -> struct(case m.from when 'human' then 'user' when 'gpt' then 'assistant' else m.from end as role, m.value as text))",
}
#: Layouts of one exchange: the field of the user's text, those that may continue it, and that of the answer, which may be absent.
EXCHANGES = [("prompt", [], "response"), ("instruction", ["input"], "output")]
#: May stand beside any layout.
SYSTEM = "system"


def field_paths(kind: T.DataType, path: str = "") -> list[str]:
    """The dotted paths of all leaf fields; arrays count as their elements."""
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, path)
    if isinstance(kind, T.StructType):
        return [p for f in kind for p in field_paths(f.dataType, f"{path}.{f.name}".lstrip("."))]
    return [path]


def filled_fields(records: DataFrame) -> Column:
    """The sorted field paths that a record fills, among those that any layout names."""
    known = {SYSTEM, *(path for paths in LISTS for path in paths), *(path for user, more, answer in EXCHANGES for path in (user, *more, answer))}
    present = []
    for path in sorted(known.intersection(field_paths(records.schema))):
        top = F.col(f"`{path.split('.')[0]}`")
        kind = records.schema[path.split(".")[0]].dataType
        filled = top.isNotNull() & (F.size(top) > 0) if isinstance(kind, T.ArrayType) else top.isNotNull() & (top != "")
        present.append(F.when(filled, F.lit(path)))
    return F.array_join(F.array(*present).cast("array<string>"), ",")


def layout_fingerprint(records: DataFrame) -> Column:
    """Hash of the field paths that a record fills."""
    return F.xxhash64(filled_fields(records))


def canonical_turns(records: DataFrame) -> DataFrame:
    """``records`` with ``turns``, an array of role and text; null where no layout fits.

    Empty fields count as absent and give no turn, other columns stay as they are, and one table may mix layouts.
    """
    paths = set(field_paths(records.schema))

    def turn(role: str, *fields: str) -> Column:
        """One turn of all filled fields, or none."""
        texts = [F.when(F.col(f) != "", F.col(f).cast("string")) for f in fields if f in paths]
        text = F.concat_ws("\n\n", *texts)
        return F.when(text != "", F.array(F.struct(F.lit(role).alias("role"), text.alias("text")))).otherwise(F.array()).cast(TURNS)

    layouts = [(fields, [], F.expr(mapping).cast(TURNS)) for fields, mapping in LISTS.items() if paths.issuperset(fields)]
    layouts += [((user,), [*more, answer], F.concat(turn("user", user, *more), turn("assistant", answer))) for user, more, answer in EXCHANGES if user in paths]
    turns = F.lit(None).cast(TURNS)
    for needed, optional, mapping in layouts:
        optional = [*optional, SYSTEM]
        sets = [",".join(sorted((*needed, *some))) for n in range(len(optional) + 1) for some in combinations(optional, n)]
        fits = layout_fingerprint(records).isin(*(F.xxhash64(F.lit(fields)) for fields in sets))
        turns = F.when(fits, F.concat(turn("system", SYSTEM), mapping)).otherwise(turns)
    return records.withColumn("turns", turns)


def escape(text: Column) -> Column:
    """Text in which no control string can occur: one more backslash inside each ``<|``, ``<\\|``, ..."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_chats(rows: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss_spans`` from one row per turn (``conv_id, turn, role, text``).

    Turns are written in order of ``turn``, ties by role and text, repeated rows each time; null
    roles and texts count as empty.  ``loss_spans`` holds start and length, in characters of
    ``formatted``, of each assistant text.
    """
    head = F.concat(F.lit(START), F.url_encode(F.coalesce("role", F.lit(""))), F.lit("\n"))
    body = escape(F.coalesce("text", F.lit("")))
    parts = rows.select("conv_id", "turn", "role", "text", head.alias("head"), body.alias("body")).withColumn(
        "block", F.concat("head", "body", F.lit(f"{END}\n")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = parts.select(
        "conv_id", F.row_number().over(order).alias("place"), "block", (F.col("role") == "assistant").alias("learned"),
        (F.sum(F.length("block")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("block") + F.length("head")).alias("start"),
        F.length("body").cast("long").alias("length"))
    chats = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "block", "learned", "start", "length"))).alias("t"))
    return chats.select(
        "conv_id", F.array_join("t.block", "").alias("formatted"),
        F.expr("transform(filter(t, x -> x.learned), x -> struct(x.start as start, x.length as length))").alias("loss_spans"))


def gathered_messages(rows: DataFrame) -> DataFrame:
    """``conv_id, messages``: one record per conversation from one row per turn, in the order of ``format_chats``."""
    messages = F.array_sort(F.collect_list(F.struct("turn", "role", F.col("text").alias("content"))))
    return rows.groupBy("conv_id").agg(messages.alias("messages"))


def turn_rows(records: DataFrame, conv_id: str) -> tuple[DataFrame, DataFrame]:
    """Canonical turns as one row per turn, ready for ``format_chats``, and ``conv_id, reason`` of the records that have none."""
    rows = records.select(F.col(conv_id).alias("conv_id"), F.posexplode("turns").alias("turn", "t")).select("conv_id", "turn", "t.role", "t.text")
    reason = F.concat(F.lit("no layout has just these fields: "), filled_fields(records))
    return rows, records.where("turns is null").select(F.col(conv_id).alias("conv_id"), reason.alias("reason"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted chat as an array of role and text."""
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda block: block != "")
    return F.transform(blocks, lambda block: F.struct(
        F.url_decode(F.substring_index(F.substring(block, len(START) + 1, 1 << 30), "\n", 1)).alias("role"),
        unescape(F.substring(block, F.instr(block, "\n") + 1, F.lit(1 << 30))).alias("text")))


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def chat_digests(rows: DataFrame) -> DataFrame:
    """What the formatted chats say when read back: counts and digests of their turns and of the learned text."""
    chats = format_chats(rows).withColumn("turns", read_turns(F.col("formatted"))).withColumn("learned", learned_text(F.col("formatted"), F.col("loss_spans")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
