"""Reply normalisation checked against a brute-force statement of the rules."""

import json
import os

import json_oracle as O
import pytest
from pyspark.sql import functions as F

from creditlens.operators import responses as R
from creditlens.sources import tables as T


def _responses(spark, d):
    """Each reply with its entity list as Python values; ``test_entity_lookup`` pins how the list is found."""
    records = F.transform("records", lambda r: F.struct(r["bucket"].alias("bucket"), F.to_json(r["record"]).alias("record")))
    rows = R.with_entity_list(T.usage_responses(spark, d).distinct()).withColumn("records", records).collect()
    return [r.asDict() | {"found": (r["rule"], [(x["bucket"], json.loads(x["record"] or "null")) for x in r["records"]])} for r in rows]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    import os
    d = os.path.join(data_root, request.param)
    return d, _responses(spark, d)


def test_gather_record_map(spark):
    # Made-up reply: buckets in document order, a scalar bucket skipped, ids that aren't text null.
    payload = '{"recordMap":{"w":{"b":{"id":"r1"},"a":{"id":7}},"__version__":3,"p":[{"id":"r2"},null]}}'
    replies = T.usage_responses(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).limit(1).withColumn("payload", F.lit(payload))
    got = [tuple(r)[1:] for r in R.gather_record_map(replies).orderBy("position").collect()]
    assert got == [(0, "w", "r1"), (1, "w", None), (2, "p", "r2"), (3, "p", None)]


def _key(row):
    return tuple((k, json_key(v)) for k, v in sorted(row.items()))


def json_key(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(v)
    return v


def _kind(v):
    if isinstance(v, bool):
        return "bool"
    if isinstance(v, int):
        return "int"
    if isinstance(v, float):
        return "frac"
    if isinstance(v, str):
        return "str"
    if isinstance(v, list):
        ks = {_kind(x) for x in v if x is not None}
        if not ks:
            return "arr:empty"
        if ks <= {"int", "frac"}:
            return "arr:" + ("int" if ks == {"int"} else "frac")
        if len(ks) == 1 and next(iter(ks)) in ("str", "bool"):
            return "arr:" + next(iter(ks))
        return "arr:mixed"
    return "other"


def _type(ks):
    if not ks:
        return "string"
    if ks <= {"int"}:
        return "bigint"
    if ks <= {"int", "frac"}:
        return "double"
    if ks == {"bool"}:
        return "boolean"
    if ks == {"str"}:
        return "string"
    for inner, allowed in (("string", {"arr:str", "arr:empty"}), ("bigint", {"arr:int", "arr:empty"}),
                           ("double", {"arr:int", "arr:frac", "arr:empty"}), ("boolean", {"arr:bool", "arr:empty"})):
        if ks <= allowed:
            return f"array<{inner}>"
    return "string"
