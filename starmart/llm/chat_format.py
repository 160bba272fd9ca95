"""Bring chat records of different layouts into turns, and turns into one training text with a loss mask.

A record's layout is told by its own schema: the nested paths of its fields
are hashed, each distinct hash is resolved once to the mapping that says which
fields hold the roles and texts of its turns, and records look their hash up.
Other fields don't matter, even if another layout reads them: where a record
has the fields of several layouts, the first of ``LAYOUTS`` counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import lookup
from starmart.session import new_run_dir
from starmart.sources.sinks import stored_copy

#: For each layout, the turns it gives: (role, paths of the parts of the text), or for a list of turns (path, role field, text field).
#: Lists of turns come first, as they hold whole conversations, then layouts of more fields before those of fewer.
#: A list of which nothing but its emptiness is known has no turns.
LAYOUTS: dict[tuple[str, ...], list[tuple[str, ...]]] = {
    ("$.messages[].content", "$.messages[].role"): [("$.messages", "role", "content")],
    ("$.conversations[].from", "$.conversations[].value"): [("$.conversations", "from", "value")],
    ("$.input", "$.instruction", "$.output"): [("user", "$.instruction", "$.input"), ("assistant", "$.output")],
    ("$.instruction", "$.output"): [("user", "$.instruction"), ("assistant", "$.output")],
    ("$.prompt", "$.response"): [("user", "$.prompt"), ("assistant", "$.response")],
    ("$.completion", "$.prompt"): [("user", "$.prompt"), ("assistant", "$.completion")],
    ("$.role", "$.text"): [("$", "role", "text")],
    ("$.role", "$.content"): [("$", "role", "content")],
    ("$.messages[]",): [],
    ("$.conversations[]",): [],
}

_ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant"}
_BEGIN, _MIDDLE, _END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def field_paths(schema: Column) -> Column:
    """All nested field paths of a schema as ``schema_of_variant`` writes it, like ``$.messages[].role``.

    A list that is empty or holds only nulls has the path of its elements, like ``$.messages[]``.
    """
    tokens = F.regexp_extract_all(schema, F.lit(r"`(?:[^`]|``)*`: |\w+: |ARRAY<VOID>|ARRAY<|OBJECT<|>"), F.lit(0))
    texts = F.array().cast("array<string>")
    start = F.struct(F.lit("$").alias("at"), texts.alias("outer"), texts.alias("paths"))

    def step(state: Column, token: Column) -> Column:
        at, outer, paths = state["at"], state["outer"], state["paths"]

        def then(at: Column, outer: Column, paths: Column) -> Column:
            return F.struct(at.alias("at"), outer.alias("outer"), paths.alias("paths"))

        element = F.concat(at, F.lit("[]"))
        name = F.concat(F.element_at(outer, -1), F.lit("."), F.regexp_replace(token, "^`|`?: $", ""))
        return (
            F.when(token == "ARRAY<VOID>", then(at, outer, F.array_append(paths, element)))
            .when(token == "ARRAY<", then(element, F.array_append(outer, at), paths))
            .when(token == "OBJECT<", then(at, F.array_append(outer, at), paths))
            .when(token == ">", then(at, F.slice(outer, F.lit(1), F.size(outer) - 1), paths))
            .otherwise(then(name, outer, F.array_append(paths, name)))
        )

    return F.aggregate(tokens, start, step, lambda state: state["paths"])


def _first_layout(paths: Column) -> Column:
    missing = [F.array_except(F.array(*map(F.lit, own)), paths) for own in LAYOUTS]
    return F.coalesce(*[F.when(F.size(m) == 0, i) for i, m in enumerate(missing)])


def with_layout(records: DataFrame) -> DataFrame:
    """``records`` with the place in ``LAYOUTS`` of the layout of their ``record`` (VARIANT), NULL if it has none.

    The records are read twice: first for their distinct schemas. These can be
    many where field names are data, so they are joined like any other lookup,
    and records of a very common schema are spread over tasks.
    """
    schemas = records.groupBy(F.schema_of_variant("record").alias("schema")).agg(F.count(F.lit(1)).alias("n"))
    # Within a lambda the paths are worked out once, not anew for every layout.
    layout = F.transform(F.array(field_paths(F.col("schema"))), _first_layout)[0]
    shapes = schemas.select(F.xxhash64("schema").alias("shape"), layout.alias("layout"), "n")
    shapes = stored_copy(shapes, new_run_dir(records.sparkSession, "chat_layouts"))
    total = shapes.agg(F.sum("n")).first()[0] or 0
    common = shapes.where(F.col("n") * 256 > total).select(F.xxhash64("shape")).collect()  # fewer than 256
    shaped = records.withColumn("shape", F.xxhash64(F.schema_of_variant("record")))
    return lookup(shaped, shapes.select("shape", "layout"), ["shape"], common=[row[0] for row in common]).drop("shape")


def turns(record: Column, layout: Column) -> Column:
    """Turns (array of role and text) of a VARIANT record of a known layout, else NULL. Missing texts are empty."""
    mapped = F.when(F.lit(False), F.array(_turn(F.lit(""), F.lit(""))))
    for i, mapping in enumerate(LAYOUTS.values()):
        if mapping and mapping[0][0].startswith("$"):
            path, role, text = mapping[0]
            fields = f"struct<`{role}`: string, `{text}`: string>"
            listed = F.try_variant_get(record, path, fields if path == "$" else f"array<{fields}>")
            listed = F.array(listed) if path == "$" else listed
            value = F.transform(listed, _turn_from(role, text))
        else:
            value = F.array(*[_turn(F.lit(role), _joined(record, parts)) for role, *parts in mapping])
        mapped = mapped.when(layout == i, value)
    return mapped


def _joined(record: Column, paths: list[str]) -> Column:
    """The texts at these paths, those that aren't empty set apart by an empty line."""
    if len(paths) == 1:
        return F.try_variant_get(record, paths[0], "string")
    return F.concat_ws("\n\n", *[F.nullif(F.try_variant_get(record, path, "string"), F.lit("")) for path in paths])


def _turn_from(role: str, text: str):
    return lambda turn: _turn(turn[role], turn[text])


def _turn(role: Column, text: Column) -> Column:
    known = F.create_map(*[F.lit(x) for pair in _ROLES.items() for x in pair])
    role = F.coalesce(known[role], role, F.lit(""))
    return F.struct(role.alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def escaped(text: Column) -> Column:
    """Text in which no control string of a chat template is left, in a way that ``unescaped`` undoes."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, r"(<(?=\||/?s>)|\[(?=/?INST\]))", r"$1\\")


def unescaped(text: Column) -> Column:
    return F.replace(F.regexp_replace(text, r"([<\[])\\(?=[|/sI])", "$1"), F.lit("\\\\"), F.lit("\\"))


def formatted_chats(records: DataFrame) -> DataFrame:
    """One training text per conversation: conv_id, formatted, loss (array of start and end) and n_unknown.

    ``records`` has conv_id, turn (order of records within a conversation)
    and record (VARIANT) of any known layout; other columns are ignored. Equal
    ``turn`` values are ordered by role and text; repeated records are
    repeated turns; NULL ids form one conversation. ``loss`` covers the texts
    of assistant turns, in code points of ``formatted``, ends exclusive.
    Records of unknown layouts give no turns; ``n_unknown`` counts them, and a
    conversation of nothing else has an empty text.
    """
    records = with_layout(records.select("conv_id", "turn", "record"))
    said = F.posexplode_outer(turns(F.col("record"), F.col("layout"))).alias("step", "t")
    parts = records.select("conv_id", "turn", F.col("layout").isNull().alias("unknown"), said)
    head = F.concat(F.lit(_BEGIN), escaped(F.col("t.role")), F.lit(_MIDDLE))
    parts = parts.select("conv_id", "turn", "unknown", "step", "t.role", "t.text", head.alias("head"), escaped(F.col("t.text")).alias("body"))
    size = F.length("head") + F.length("body") + len(_END)
    order = Window.partitionBy("conv_id").orderBy("turn", "step", "role", "text")
    parts = parts.withColumn("at", F.row_number().over(order))
    parts = parts.withColumn("end", F.sum(size).over(Window.partitionBy("conv_id").orderBy("at")) - len(_END))
    piece = F.struct(
        "at",
        F.concat("head", "body", F.lit(_END)).alias("piece"),
        (F.col("role") == "assistant").alias("learn"),
        F.struct((F.col("end") - F.length("body")).alias("start"), "end").alias("span"),
    )
    known = F.col("step").isNotNull()
    chats = parts.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.when(known, piece))).alias("pieces"), F.count_if("unknown").alias("n_unknown")
    )
    return chats.select(
        "conv_id",
        F.array_join(F.transform("pieces", lambda p: p["piece"]), "").alias("formatted"),
        F.transform(F.filter("pieces", lambda p: p["learn"]), lambda p: p["span"]).alias("loss"),
        "n_unknown",
    )


def turns_read_back(formatted: Column) -> Column:
    """The turns (array of role and text) that a formatted text was made of."""
    parts = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, 1 << 30)

    def turn(part: Column) -> Column:
        fields = F.split(part, r"<\|im_sep\|>")
        body = F.substring(fields[1], F.lit(1), F.length(fields[1]) - len(_END))
        return F.struct(unescaped(fields[0]).alias("role"), unescaped(body).alias("text"))

    return F.transform(parts, turn)


def loss_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    spans = F.transform(loss, lambda s: unescaped(F.substring(formatted, s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int"))))
    return F.array_join(spans, "")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) and describe what the formatted texts hold."""
    record = F.to_variant_object(F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))
    chats = formatted_chats(conversations.select("conv_id", "turn", record.alias("record")))
    chats = chats.select(
        "conv_id",
        "formatted",
        turns_read_back(F.col("formatted")).alias("turns"),
        loss_text(F.col("formatted"), F.col("loss")).alias("learned"),
    )
    spoken = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(spoken, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
