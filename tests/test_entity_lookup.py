"""Entity-list lookup rules on hand-written replies (made up for the test)."""

import pytest

from creditlens.operators import responses as R
from creditlens.session import configure

# Payload, ids by entity_index (None for a non-object or an id that is not a string),
# expected rule.  "fallback" means one row with entity_index -1.
CASES = [
    ('[{"id":"a"},{"id":"b"}]', ["a", "b"], "root_array"),
    ('{"items":[{"id":"b"}],"results":[{"id":"a"}]}', ["a"], "results"),
    ('{"results":{"id":"x"},"entities":"[1]","records":[{"id":"a"}]}', ["a"], "records"),
    ('{"results":[],"items":[{"id":"a"}]}', "fallback", "results"),
    ('{"results":[],"recordMap":{"w":[{"id":"a"}]}}', "fallback", "results"),
    ('{"recordMap":{"z":{"k2":{"id":"a"},"k1":{"id":"b"}},"n":3,"s":"[1]","a":[{"id":"c"}]}}', ["a", "b", "c"], "recordMap"),
    ('{"recordMap":{"w":{},"v":[]}}', "fallback", "none"),
    ('{"recordMap":[{"id":"a"}]}', "fallback", "none"),
    ('{"Results":[{"id":"a"}],"note":"é"}', "fallback", "none"),
    ("42", "fallback", "none"),
    ("null", "fallback", "none"),
    ("[]", "fallback", "root_array"),
    ('{"records":[{"id":"b"}],"recordMap":{"w":[{"id":"a"}]}}', ["b"], "records"),
    ('{"results":[{"id":"a"},7,null]}', ["a", None, None], "results"),
    ("{oops", "fallback", "invalid_json"),
    ("NaN", "fallback", "invalid_json"),
    ('{"results":[{"id":"a","name":"x","name":"y"}]}', ["a"], "results"),
    ('{"recordMap":{"w":{"x":{"id":"p"},"y":{"id":"r"},"x":{"id":"q"}},"v":[{"id":"s"}],"w":{"z":{"id":"t"}}}}', ["t", "s"], "recordMap"),
    ('{"recordMap":{"w":{"x":{"id":"p"},"y":{"id":"r"},"x":{"id":"q"}}}}', ["q", "r"], "recordMap"),
]


@pytest.fixture(scope="module")
def replies(spark):
    configure(spark)
    rows = [(f"r{i}", "s", "2024-01-22 00:00:00", 1705881600000, 1708560000000, p) for i, (p, _, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "response_id string, space_id string, ingested_at string, "
                                       "service_period_start_ms bigint, service_period_end_ms bigint, payload string") \
        .selectExpr("response_id", "space_id", "cast(ingested_at as timestamp) as ingested_at",
                    "service_period_start_ms", "service_period_end_ms", "payload")


def test_rules(replies):
    got = {r["response_id"]: r["rule"] for r in R.extract_entities(replies).collect()}
    assert got == {f"r{i}": rule for i, (_, _, rule) in enumerate(CASES)}


def test_index_and_fallback(replies):
    rows = R.index_entities(replies).collect()
    by = {}
    for r in rows:
        by.setdefault(r["response_id"], []).append((r["entity_index"], r["entity_id"]))
    for i, (payload, ids, _) in enumerate(CASES):
        got = sorted(by[f"r{i}"])
        if ids == "fallback":
            assert got == [(-1, None)], payload
        else:
            assert got == list(enumerate(ids)), payload


def test_fallback_keeps_text_and_duplicate_key_takes_last(replies):
    texts = {r["response_json"] for r in R.responses_to_rows(replies).collect() if r["entity_index"] == -1}
    assert "{oops" in texts
    assert '{"Results":[{"id":"a"}],"note":"é"}' in texts
    last = R.responses_to_rows(replies.where("response_id = 'r16'")).first()
    assert last["name"] == "y"


def test_every_reply_gives_max_one_entity_count_rows(replies):
    counts = {r["response_id"]: r["entity_count"] for r in R.extract_entities(replies).collect()}
    rows = R.responses_to_rows(replies).count()
    assert rows == sum(max(1, c) for c in counts.values())
