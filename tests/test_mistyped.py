"""Values of the wrong type, kept as they were delivered. All lines are made up."""

import json

from hypothesis import given
from hypothesis import strategies as st

from paddock.sources import mistyped

SCHEMA = "id BIGINT, n INT, x FLOAT, t STRING, b BOOLEAN"
LINES = {
    '{"id":1,"n":2,"x":3,"t":"a"}': ((1, 2, 3.0, "a", None), {}),
    ' {"id" : 1 , "n":2.50 , "x":"3","t":7} ': ((1, None, None, "7", None), {"n": "2.50", "x": "3"}),
    '{"id":9223372036854775808,"n":1e2,"x":1e2}': ((None, None, 100.0, None, None), {"id": "9223372036854775808", "n": "1e2"}),
    '{"id":1,"n":"\\\\N","ID":5,"more":[],"b":0}': ((1, None, None, None, None), {"n": "\\N", "b": "0"}),
    '{"id":1,"n":[1, "a  b\\"", {"z" : 1.0}],"x":true}': ((1, None, None, None, None), {"n": '[1,"a  b\\"",{"z":1.0}]', "x": "true"}),
    '{"id":null,"n":-2147483648,"b":true}': ((None, -2147483648, None, None, True), {}),
    "{}": ((None,) * 5, {}),
    '{"id":1': None, '{"id":1} x': None, "[1]": None, "7": None, "": None, "{'id':1}": None, '{"n":NaN}': None, None: None,
    "[" * 20_000: None,
}


def test_records_and_faults(spark):
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(LINES)], "i int, line string, record string")
    found = mistyped.read_records(rows, SCHEMA).orderBy("i").collect()
    assert [(tuple(r.record), r.faults) if r.complete else None for r in found] == list(LINES.values())
    assert all(r.record is None and r.faults == {} for r in found if not r.complete)
    assert mistyped.read_records(rows.limit(0), SCHEMA).count() == 0


VALUES = st.recursive(st.none() | st.booleans() | st.integers() | st.text(max_size=5),
                      lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(max_size=3), inner, max_size=3))


@given(st.dictionaries(st.text(max_size=4), VALUES, max_size=5), st.sampled_from([None, 1]))
def test_fields_as_written(record, indent):
    text = json.dumps(record, indent=indent)
    assert {k: json.loads(v) for k, v in mistyped.written_fields(text).items()} == record
    assert mistyped.written_fields(text[:-1]) is None
