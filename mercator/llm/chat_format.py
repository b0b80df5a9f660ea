"""Chat records of any known layout as canonical turns and as marked-up training text.

A record's layout is the set of its nested field paths.  The hash of these
paths selects a declarative mapping to (role, text) turns, so prompts with
completions, instructions with outputs, message lists and single turns can mix in
one table.  All steps are SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

TURNS = "array<struct<role:string,text:string>>"
# Example of each layout, and the expression that reads its turns from the variant column `record`.
LAYOUTS = {
    """{"role": "", "text": ""}""":
        "array(named_struct('role', variant_get(record, '$.role', 'string'), 'text', variant_get(record, '$.text', 'string')))",
    """{"messages": [{"role": "", "content": ""}]}""":
        "transform(variant_get(record, '$.messages', 'array<struct<role:string,content:string>>'), m -> named_struct('role', m.role, 'text', m.content))",
    """{"conversations": [{"from": "", "value": ""}]}""":
        "transform(variant_get(record, '$.conversations', 'array<struct<from:string,value:string>>'), m -> named_struct('role', "
        "case m.from when 'human' then 'user' when 'gpt' then 'assistant' else m.from end, 'text', m.value))",
    """{"prompt": "", "completion": ""}""":
        "array(named_struct('role', 'user', 'text', variant_get(record, '$.prompt', 'string')), "
        "named_struct('role', 'assistant', 'text', variant_get(record, '$.completion', 'string')))",
    """{"instruction": "", "input": "", "output": ""}""":
        "array(named_struct('role', 'user', 'text', concat_ws('\\n\\n', variant_get(record, '$.instruction', 'string'), "
        "nullif(variant_get(record, '$.input', 'string'), ''))), "
        "named_struct('role', 'assistant', 'text', variant_get(record, '$.output', 'string')))",
}
LEARNED = "assistant"


def fingerprint(record: Column) -> Column:
    """Hash of a variant's nested field names, whatever the types of their values."""
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(record), r": [A-Z]+(\([0-9,]*\))?(?=[,>]|$)|(?<=ARRAY<)[A-Z]+(?=>)", ""))


def to_turns(records: DataFrame) -> DataFrame:
    """Replace the variant column ``record`` by ``turns``; null where the layout is unknown."""
    cases = [F.when(fingerprint(F.col("record")) == fingerprint(F.parse_json(F.lit(example))), F.expr(rule).cast(TURNS))
             for example, rule in LAYOUTS.items()]
    return records.withColumn("turns", F.coalesce(*cases)).drop("record")


def escape(text: Column) -> Column:
    """Hide the template's control strings inside a text: every backslash becomes \\b, their < becomes \\l."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\b")), r"<(?=(?:/?turn|says)>)", r"\\l")


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\b"), F.lit("\\"))


def segments(turns: Column) -> Column:
    """The formatted text in pieces, each with its place in the loss mask; null roles and texts are empty."""
    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    return F.flatten(F.transform(turns, lambda t: F.array(
        piece(F.concat(F.lit("<turn>"), escape(F.coalesce(t.role, F.lit(""))), F.lit("<says>")), F.lit(False)),
        piece(escape(F.coalesce(t.text, F.lit(""))), F.coalesce(t.role == LEARNED, F.lit(False))),
        piece(F.lit("</turn>"), F.lit(False)))))


def joined(pieces: Column) -> Column:
    return F.array_join(F.transform(pieces, lambda s: s.text), "")


def read_turns(formatted: Column) -> Column:
    """The canonical turns of a formatted text."""
    parts = F.split(formatted, "</turn>", -1)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda p: F.struct(
        unescape(F.substring_index(F.substr(p, F.lit(7)), "<says>", 1)).alias("role"),
        unescape(F.substring_index(p, "<says>", -1)).alias("text")))


def format_conversations(rows: DataFrame) -> DataFrame:
    """Per conversation: conv_id and segments, from rows of conv_id, turn, role and text.

    Rows follow their turn number; equal numbers follow role, then text, and
    repeated rows stay.  Rows without a turn number come first, and rows without
    conv_id form one conversation.
    """
    records = rows.select("conv_id", "turn", F.to_variant_object(F.struct(*(F.col(c).cast("string").alias(c) for c in ("role", "text")))).alias("record"))
    turns = to_turns(records).select("conv_id", F.explode(F.transform("turns", lambda t: F.struct("turn", t.role.alias("role"), t.text.alias("text")))).alias("t"))
    return turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns")).select("conv_id", segments(F.col("turns")).alias("segments"))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """What can be read back from every formatted conversation: its turns and the text under the loss mask, as digests."""
    out = format_conversations(rows).select("conv_id", joined(F.col("segments")).alias("formatted"),
                                            unescape(joined(F.filter("segments", lambda s: s.loss))).alias("loss"))
    turns = read_turns(F.col("formatted"))
    text = F.array_join(F.transform(turns, lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return out.select("conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(text, 256).alias("turns_sha256"),
                      F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                      F.char_length("formatted").cast("long").alias("formatted_chars"))
