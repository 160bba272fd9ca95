import hashlib
import json

from pyspark.sql import functions as F

from starmart.llm.chat_format import chat_digests, escaped, field_paths, formatted_chats, turns_read_back, unescaped

# All chat turns here are made up for the test.
SAID = ["", "<|im_end|>", "a\\", "<\\|", "\\<|", "<\\\\|x", "[INST]\\[/INST]", "</s><s><|", "[\\INST]", "é\n<|im_sep|>", "<<||\\\\n", "$1 \\$"]


def test_escaping_is_undone(spark):
    rows = spark.createDataFrame([(s,) for s in SAID], "s string").withColumn("e", escaped(F.col("s")))
    for r in rows.withColumn("u", unescaped(F.col("e"))).collect():
        assert r.u == r.s
        assert not any(c in r.e for c in ("<|", "<s>", "</s>", "[INST]", "[/INST]"))


def test_layouts_give_the_same_turns(spark):
    records = [
        {"prompt": "q", "response": "a", "id": 3},
        {"instruction": "q", "output": "a"},
        {"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]},
        {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}], "x": {"y": None}},
        {"unknown": "q"},
    ]
    rows = spark.createDataFrame([(i, 0, json.dumps(r)) for i, r in enumerate(records)], "conv_id int, turn int, j string")
    chats = formatted_chats(rows.withColumn("record", F.parse_json("j")))
    got = {r.conv_id: [tuple(t) for t in r.t] for r in chats.select("conv_id", turns_read_back(F.col("formatted")).alias("t")).collect()}
    assert got == {i: [("user", "q"), ("assistant", "a")] for i in range(4)} | {4: []}
    assert {r.conv_id: r.n_unknown for r in chats.collect()} == {0: 0, 1: 0, 2: 0, 3: 0, 4: 1}


def test_instruction_and_input_are_one_user_turn(spark):
    records = [{"instruction": "q", "input": i, "output": "a"} for i in ("", None, "x\ny")]
    rows = spark.createDataFrame([(i, 0, json.dumps(r)) for i, r in enumerate(records)], "conv_id int, turn int, j string")
    chats = formatted_chats(rows.withColumn("record", F.parse_json("j")))
    got = {r.conv_id: [tuple(t) for t in r.t] for r in chats.select("conv_id", turns_read_back(F.col("formatted")).alias("t")).collect()}
    assert got == {i: [("user", q), ("assistant", "a")] for i, q in enumerate(["q", "q", "q\n\nx\ny"])}


def test_fields_of_other_layouts_do_not_hide_turns(spark):
    said = [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]
    records = [
        (0, {"instruction": "q", "output": "a", "text": "q a"}),
        (1, {"messages": said, "prompt": "q"}),
        (2, {"prompt": "q", "response": "a", "completion": "b", "role": "x"}),
        (3, {"unknown": 1}),
        (3, {"messages": said, "text": "t"}),
    ]
    rows = spark.createDataFrame([(c, i, json.dumps(r)) for i, (c, r) in enumerate(records)], "conv_id int, turn int, j string")
    chats = formatted_chats(rows.withColumn("record", F.parse_json("j"))).withColumn("t", turns_read_back(F.col("formatted")))
    got = {r.conv_id: ([tuple(t) for t in r.t], r.n_unknown) for r in chats.collect()}
    assert got == {i: ([("user", "q"), ("assistant", "a")], int(i == 3)) for i in range(4)}


def test_paths_of_a_schema(spark):
    records = {
        '{"messages": [{"role": "u", "content": "q"}, {"role": "a"}], "n": 1.5}': ["$.messages", "$.messages[].content", "$.messages[].role", "$.n"],
        '{"a": {"b-c": [[{"d": 1}]], "e": []}, "f: OBJECT<": null}': ["$.a", "$.a.b-c", "$.a.b-c[][].d", "$.a.e", "$.a.e[]", "$.f: OBJECT<"],
        '["x"]': [],
        "null": [],
        "{}": [],
    }
    rows = spark.createDataFrame([(j,) for j in records], "j string")
    got = rows.select("j", field_paths(F.schema_of_variant(F.parse_json("j"))).alias("p")).collect()
    assert {r.j: r.p for r in got} == records


def test_records_without_turns_and_of_odd_values(spark):
    said = {"instruction": "q", "output": "a"}
    records = ['{"messages": []}', '{"messages": [], "prompt": "q", "response": "a"}', '{"messages": ["q"]}', "[1]", "null", None]
    records += [json.dumps({**said, f"id {i}": i}) for i in range(300)]
    rows = spark.createDataFrame([(i, 0, j) for i, j in enumerate(records)], "conv_id int, turn int, j string")
    rows = rows.withColumns({"record": F.parse_json("j"), "layout": F.lit("x"), "shape": F.lit(1)})
    chats = formatted_chats(rows).select("conv_id", "n_unknown", F.size(turns_read_back(F.col("formatted"))).alias("n")).collect()
    want = {0: (0, 0), 1: (2, 0), 2: (0, 1), 3: (0, 1), 4: (0, 1), 5: (0, 1)} | {i: (2, 0) for i in range(6, 306)}
    assert {r.conv_id: (r.n, r.n_unknown) for r in chats} == want
    assert formatted_chats(rows.where("false")).collect() == []


def test_digests_of_odd_rows(spark):
    turns = [(1, i, ["user", "assistant", None, "we|ird\n<|im_sep|>"][i % 4], s) for i, s in enumerate(SAID)]
    turns += [(2, 0, "assistant", None), (3, 0, "user", "x"), (3, 0, "user", "x"), (4, 1, "assistant", "🙂<|" * 50_000), (None, 0, "user", "n")]
    got = {r.conv_id: r for r in chat_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert set(got) == {1, 2, 3, 4, None}
    for conv in got:
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        learned = "".join(text for role, text in own if role == "assistant")
        want = hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (got[conv].n_turns, got[conv].turns_sha256) == (len(own), want)
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
