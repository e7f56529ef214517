"""JSON lines whose values don't all have the declared type.

Spark's reader turns a value of the wrong type into NULL, and its JSON functions
write numbers anew, so neither can show what a sender really delivered. Here each
line is read once more for its fields as written, and what doesn't fit is kept.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, ByteType, DataType, DoubleType, FloatType, IntegerType, LongType, ShortType,
                               StructType)

WHOLE_NUMBERS = {ByteType: 8, ShortType: 16, IntegerType: 32, LongType: 64}
FOUND = "struct<complete:boolean,faults:map<string,string>>"
SPACE = re.compile(r"[ \t\n\r]*")
SPACE_OUTSIDE_TEXT = re.compile(r'("(?:[^"\\]|\\.)*")|\s+')
DECODER = json.JSONDecoder()


def written_fields(line: str) -> dict[str, str] | None:
    """Each field of a JSON object with its value as written; None if the line isn't
    one complete object. Of a repeated field the last one counts."""
    def after_space(at: int) -> int:
        return SPACE.match(line, at).end()
    fields, at = {}, after_space(0)
    try:
        value, end = DECODER.raw_decode(line, at)
        if not isinstance(value, dict) or after_space(end) != len(line):
            return None
        at = after_space(at + 1)
        while line[at] != "}":
            name, end = DECODER.raw_decode(line, at)
            start = after_space(after_space(end) + 1)
            value, end = DECODER.raw_decode(line, start)
            fields[name] = line[start:end]
            at = after_space(end)
            at = after_space(at + 1) if line[at] == "," else at
    except (ValueError, RecursionError):
        return None
    return None if any(v.lstrip("-")[0] in "NI" for v in fields.values()) else fields


def accepts(kind: DataType, written: str) -> bool:
    """Whether a JSON value can stand for the type: whole numbers as digits that fit
    it, other numbers as any number, text as anything."""
    if written == "null":
        return True
    if type(kind) in WHOLE_NUMBERS:
        digits = re.fullmatch(r"-?[0-9]{1,19}", written)
        return bool(digits) and -1 << WHOLE_NUMBERS[type(kind)] - 1 <= int(written) < 1 << WHOLE_NUMBERS[type(kind)] - 1
    if isinstance(kind, (FloatType, DoubleType)):
        return written[0] in "-0123456789"
    if isinstance(kind, BooleanType):
        return written in ("true", "false")
    return not isinstance(kind, StructType) or written[0] == "{"


def readable(written: str) -> str:
    """Text without its quotes and escapes, lists and objects without white space."""
    if written[0] == '"':
        return json.loads(written).encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    return SPACE_OUTSIDE_TEXT.sub(lambda m: m[1] or "", written) if written[0] in "[{" else written


def read_records(lines: DataFrame, schema: str, line: str = "line") -> DataFrame:
    """Add `record`, the line as the declared schema, `faults`, a map from each field of
    the wrong type (NULL in the record) to its value as delivered, and `complete`.

    Field names are case-sensitive; unknown fields are ignored, missing ones and null
    are no fault. A line that is NULL or not one complete JSON object has a NULL record.
    """
    declared = StructType.fromDDL(schema)

    def check(column: pa.Array) -> pa.Array:
        out = []
        for text in column.to_pylist():
            fields = None if text is None else written_fields(text)
            faults = {f.name: readable(fields[f.name]) for f in declared if f.name in fields
                      and not accepts(f.dataType, fields[f.name])} if fields is not None else {}
            out.append({"complete": fields is not None, "faults": list(faults.items())})
        return pa.array(out, pa.struct([("complete", pa.bool_()), ("faults", pa.map_(pa.string(), pa.string()))]))

    # Declared nondeterministic so that Spark doesn't run it anew for each use of its result.
    found = F.arrow_udf(check, FOUND).asNondeterministic()
    typed = F.from_json(line, declared, {"mode": "PERMISSIVE"})
    record = F.struct(*[F.when(~F.map_contains_key("faults", f.name), F.col("_typed")[f.name]).alias(f.name) for f in declared])
    return (lines.withColumn("_found", found(F.col(line))).withColumns({"faults": F.col("_found.faults"), "_typed": typed})
            .withColumns({"complete": F.col("_found.complete"), "record": F.when(F.col("_found.complete"), record)})
            .drop("_found", "_typed"))
