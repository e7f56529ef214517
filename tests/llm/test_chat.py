"""Chat formatting: layouts, escaping and the loss mask. All turns are made up."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paddock.llm import chat

RECORDS = [
    {"messages": [{"role": "system", "content": "s"}, {"role": "user", "content": "u"}, {"role": "assistant", "content": None}]},
    {"conversations": [{"from": "human", "value": "u"}, {"from": "gpt", "value": "a"}]},
    {"prompt": "p", "completion": "c"},
    {"instruction": "i", "input": "more", "output": "o"},
    {"instruction": "i", "input": "", "output": "o"},
    {"messages": []},
    {"question": "q"},
]
TURNS = [
    [("system", "s"), ("user", "u"), ("assistant", "")],
    [("user", "u"), ("assistant", "a")],
    [("user", "p"), ("assistant", "c")],
    [("user", "i\n\nmore"), ("assistant", "o")],
    [("user", "i"), ("assistant", "o")],
    [],
    None,
]


def test_layouts_become_the_same_turns(spark):
    texts = [json.dumps(r) for r in RECORDS] + ["not json", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "conv_id int, record string")
    found = chat.format_turns(chat.canonical_turns(rows)).orderBy("conv_id").collect()
    assert [r.turns and [tuple(t) for t in r.turns] for r in found] == [t or None if t is None else t for t in TURNS] + [None, None]
    assert found[5].formatted == "" and found[6].formatted is None and found[6].layout is None


def test_fingerprint_depends_on_paths_alone(spark):
    same = ['{"a": [{"b": 1}], "c": "x"}', '{"c": null, "a": [{"b": "text"}, {"b": 2.5}]}']
    other = ['{"a": [{"b": 1}]}', '{"a": {"b": 1}, "c": "x"}']
    rows = spark.createDataFrame([(t,) for t in same + other], "t string")
    one, two, three, four = [r[0] for r in rows.select(chat.schema_fingerprint(F.parse_json("t"))).collect()]
    assert one == two and len({one, three, four}) == 3


TEXT = st.text(st.sampled_from(list("#\\</turn>: \nA$1é\U0001F600")), max_size=12)


@settings(max_examples=8, deadline=None)
@given(conversations=st.lists(st.lists(st.tuples(st.sampled_from(["user", "assistant", "x: </turn>\n%41"]), TEXT), max_size=4),
                              min_size=20, max_size=40))
def test_every_turn_can_be_read_back(spark, conversations):
    rows = spark.createDataFrame(list(enumerate(conversations)), "id int, turns array<struct<role:string,text:string>>")
    done = (chat.format_turns(rows).withColumns({"read": chat.read_turns(F.col("formatted")),
                                                 "loss": chat.read_loss_text(F.col("segments"))}).orderBy("id").collect())
    assert [[tuple(t) for t in r["read"]] for r in done] == conversations
    assert [r.loss for r in done] == ["".join(t for role, t in c if role == "assistant") for c in conversations]


def test_rows_of_a_conversation(spark):
    rows = spark.createDataFrame([(1, 1, "assistant", None, "x"), (1, 0, "user", "q", "x"), (1, None, None, "first", "x"),
                                  (1, 0, "user", "q", "x")], "conv_id long, turn long, role string, text string, record string")
    found = chat.canonical_turns(chat.messages_of_rows(rows)).collect()
    assert [tuple(t) for t in found[0].turns] == [("", "first"), ("user", "q"), ("user", "q"), ("assistant", "")]
    assert chat.summarise(chat.format_turns(chat.canonical_turns(chat.messages_of_rows(rows.limit(0))))).count() == 0
