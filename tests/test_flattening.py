"""Column discovery and flattening on hand-written entity lists (made up for the test)."""

import pytest
from pyspark.sql import functions as F

from creditlens.operators import responses as R
from creditlens.session import configure


def _replies(spark, entities_json: str):
    configure(spark)
    rows = [("r1", "space-run", "2024-01-22 00:00:00", 1705881600000, 1708560000000, '{"results":' + entities_json + "}")]
    return spark.createDataFrame(rows, "response_id string, space_id string, ingested_at string, "
                                       "service_period_start_ms bigint, service_period_end_ms bigint, payload string") \
        .selectExpr("response_id", "space_id", "cast(ingested_at as timestamp) as ingested_at",
                    "service_period_start_ms", "service_period_end_ms", "payload")


def _normalise(spark, entities_json):
    replies = _replies(spark, entities_json)
    cols = R.discovered_schema(replies)
    df = R.responses_to_rows(replies, cols)
    return df, [r.asDict() for r in df.orderBy("entity_index").collect()]


META = ["ingested_at", "space_id", "service_period_start_ms", "service_period_end_ms", "entity_index"]


def entity_columns(df):
    return [c for c in df.columns if c not in META and c != "response_json"]


def test_any_depth(spark):
    df, rows = _normalise(spark, '[{"u":{"d":{"x":1}}}]')
    assert entity_columns(df) == ["u_d_x"] and rows[0]["u_d_x"] == 1


def test_union_of_keys_keeps_long(spark):
    df, rows = _normalise(spark, '[{"a":1},{"b":"x"}]')
    assert dict(df.dtypes)["a"] == "bigint"
    assert [(r["a"], r["b"]) for r in rows] == [(1, None), (None, "x")]


def test_long_and_double_widen(spark):
    df, rows = _normalise(spark, '[{"a":1},{"a":2.5}]')
    assert dict(df.dtypes)["a"] == "double" and [r["a"] for r in rows] == [1.0, 2.5]


def test_integers_beyond_64_bits_keep_their_digits(spark):
    df, rows = _normalise(spark, '[{"n":12345678901234567890,"m":12345678901234567890,"l":[12345678901234567890]},{"n":7,"m":0.5}]')
    assert dict(df.dtypes)["n"] == "decimal(38,0)" and [int(r["n"]) for r in rows] == [12345678901234567890, 7]
    assert [r["m"] for r in rows] == ["12345678901234567890", "0.5"] and rows[0]["l"] == "[12345678901234567890]"


def test_mixed_types_become_text(spark):
    df, rows = _normalise(spark, '[{"a":1},{"a":"x"}]')
    assert dict(df.dtypes)["a"] == "string" and [r["a"] for r in rows] == ["1", "x"]


def test_all_null_is_string_and_empty_object_gives_nothing(spark):
    df, rows = _normalise(spark, '[{"a":null,"e":{}}]')
    assert entity_columns(df) == ["a"] and dict(df.dtypes)["a"] == "string" and rows[0]["a"] is None


def test_scalar_or_object(spark):
    df, rows = _normalise(spark, '[{"o":1},{"o":{"k":2}}]')
    assert entity_columns(df) == ["o", "o_k"]
    assert [(r["o"], r["o_k"]) for r in rows] == [(1, None), (None, 2)]


def test_arrays_are_kept_whole(spark):
    df, rows = _normalise(spark, '[{"t":["x","y"],"m":[{"k":1}]}]')
    assert dict(df.dtypes)["t"] == "array<string>" and rows[0]["t"] == ["x", "y"]
    assert dict(df.dtypes)["m"] == "string" and rows[0]["m"] == '[{"k":1}]'


def test_only_dots_are_replaced(spark):
    df, rows = _normalise(spark, '[{"a.b":1,"c d":2}]')
    assert entity_columns(df) == ["a_b", "c d"] and (rows[0]["a_b"], rows[0]["c d"]) == (1, 2)


def test_metadata_overwrites_entity_members(spark):
    df, rows = _normalise(spark, '[{"space":{"id":"x"},"entity_index":9}]')
    assert entity_columns(df) == []
    assert rows[0]["space_id"] == "space-run" and rows[0]["entity_index"] == 0


@pytest.mark.parametrize("entities", ['[{"a":{"b":1},"a_b":2}]', '[{"id":1,"ID":2}]', '[{"response_json":1}]', '[{"":1}]'])
def test_collisions_stop_early(spark, entities):
    with pytest.raises(R.ColumnCollisionError):
        R.discovered_schema(_replies(spark, entities))


def test_collision_report_names_both_paths(spark):
    got = [tuple(r) for r in R.detect_column_collisions(_replies(spark, '[{"a":{"b":1},"a_b":2}]')).collect()]
    assert got == [("a.b", "a_b", "a_b")]


def test_sanitize_column_names_refuses_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`a.b` int, `c d` int")
    assert R.sanitize_column_names(df).columns == ["a_b", "c d"]
    with pytest.raises(ValueError):
        R.sanitize_column_names(spark.createDataFrame([(1, 2)], "`a.b` int, A_b int"))


def test_stamp_run_metadata_overwrites_and_orders(spark):
    import datetime as dt
    df, _ = _normalise(spark, '[{"b":1,"a":"x"}]')
    out = R.stamp_run_metadata(df.select("b", "a", *META, "response_json"), space_id="s2",
                               ingested_at=dt.datetime(2024, 3, 5, 8, 0, tzinfo=dt.timezone.utc))
    row = out.first()
    assert out.columns == META + ["a", "b", "response_json"]
    assert row["space_id"] == "s2" and row["ingested_at"] == "2024-03-05T08:00:00+00:00"


def test_long_form_walks_id_keyed_objects_and_deep_nesting(spark):
    replies = _replies(spark, '[{"id":"a","by":{"u1":1,"u2":{"x":[1,2]}}},{"id":"b","by":{"u3":true},"d":{"e":{"f":{"g":{"h":"deep"}}}}},7,{}]')
    got = sorted((r["entity_index"], r["column_name"], r["value"]) for r in R.flatten_entities(replies).collect())
    assert got == [(0, "by_u1", "1"), (0, "by_u2_x", "[1,2]"), (0, "id", "a"),
                   (1, "by_u3", "true"), (1, "d_e_f_g_h", "deep"), (1, "id", "b")]


def test_number_text_is_shortest_without_exponent(spark):
    from pyspark.sql import functions as F
    from creditlens.functions.entities import number_text
    values = [2.5, 12.0, 1e3, 1e-7, 12345678.5, 0.1 + 0.2, -3.25, 1e21, 0.0]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "d double").select(number_text(F.col("d"))).collect()]
    assert got == ["2.5", "12", "1000", "0.0000001", "12345678.5", "0.30000000000000004", "-3.25", "1000000000000000000000", "0"]


def test_keys_with_quotes_and_brackets(spark):
    import json
    keys = {"it's": 1, "a]b": 2, 'q"x': 3, "both'\"": 4}
    entities = json.dumps([keys])
    df, rows = _normalise(spark, entities)
    assert {c: rows[0][c] for c in entity_columns(df)} == keys
    got = sorted((r["column_name"], r["value"]) for r in R.flatten_entities(_replies(spark, entities)).collect())
    assert got == sorted((k, str(v)) for k, v in keys.items())


def test_number_text_matches_the_shortest_form_over_the_whole_range(spark):
    import random
    import struct
    from decimal import Decimal

    from creditlens.functions.entities import number_text

    draw = random.Random(11)
    values = [struct.unpack("<d", draw.randbytes(8))[0] for _ in range(5000)]
    values = [v for v in values if v == v and abs(v) != float("inf")] + [draw.random() * 10 ** draw.randint(-6, 22) for _ in range(5000)]
    values += [0.0003333333333333333, 1e40, 1.5e-40, 8.41e21, 5e-324, 0.1, 123456789012345680.0, 1.7976931348623157e308]
    got = spark.createDataFrame([(v,) for v in values], "d double").select("d", number_text(F.col("d")).alias("t")).collect()
    wrong = [(r["d"], r["t"]) for r in got if float(r["t"]) != r["d"] or len(Decimal(r["t"]).normalize().as_tuple().digits) > len(Decimal(repr(r["d"])).normalize().as_tuple().digits) or "E" in r["t"]]
    assert not wrong, wrong[:5]
