"""Column expressions that find and read the entity list inside a JSON reply.

Payloads are parsed once into VARIANT with ``try_parse_json``; invalid text (including a bare
``NaN``) parses to SQL NULL instead of failing the job.  VARIANT sorts object keys, so the one
place where document order matters -- the buckets of ``recordMap`` and the records inside an
object bucket -- is read with ``from_json`` into maps, which keep the order of the text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Envelope keys that may hold the entity list, in the order they are tried (exact case).
ENVELOPE_KEYS = ("results", "entities", "topEntities", "items", "workflowResults", "workflowUsageResults", "records")
RECORD_MAP_KEY = "recordMap"

# Kinds of a JSON value as reported by schema_of_variant, reduced to what the rules need.
INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(payload: str | Column) -> Column:
    """VARIANT of the JSON text, or NULL when the text is not valid JSON."""
    return F.try_parse_json(_col(payload))


def json_path(keys) -> str:
    """Variant path addressing nested keys literally, so keys holding dots or spaces work."""
    parts = []
    for k in keys:
        if "'" not in k:
            parts.append(f"['{k}']")
        else:
            parts.append('["' + k + '"]')
    return "$" + "".join(parts)


def member(v: Column, keys) -> Column:
    """The VARIANT found by following ``keys`` through nested objects (NULL when absent).

    Keys are addressed with a quoted path; a key holding both kinds of quote cannot be written
    in a path, so such paths walk the objects as maps instead.
    """
    keys = tuple(keys)
    if not any("'" in k and '"' in k for k in keys):
        return F.try_variant_get(v, json_path(keys), "variant")
    cur = v
    for k in keys:
        cur = F.try_element_at(F.try_variant_get(cur, "$", "map<string,variant>"), F.lit(k))
    return cur


def as_array(v: Column, path: str = "$") -> Column:
    """The value at ``path`` as array<variant> when it is a JSON array, else NULL."""
    return F.try_variant_get(v, path, "array<variant>")


def as_object(v: Column, path: str = "$") -> Column:
    """The value at ``path`` as map<string, variant> when it is a JSON object, else NULL."""
    return F.try_variant_get(v, path, "map<string,variant>")


def is_object(v: Column) -> Column:
    return as_object(v).isNotNull()


def kind(v: Column) -> Column:
    """JSON type of a value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, ARRAY<..>, OBJECT<..>, VOID."""
    return F.schema_of_variant(v)


def string_member(v: Column, path: str) -> Column:
    """The member at ``path`` when it is a JSON string, else NULL (numbers are not turned into text)."""
    m = F.try_variant_get(v, path, "variant")
    return F.when(kind(m) == "STRING", F.try_variant_get(m, "$", "string"))


def _last_wins(entries: Column) -> Column:
    """Map entries with repeated keys reduced as JSON readers do: each key once, at its first
    position, with its last value.  Entries without repeats pass through untouched; the pairwise
    search only runs for the rare object that repeats a key."""
    keys = F.transform(entries, lambda e: e.getField("key"))
    distinct = F.array_distinct(keys)
    reduced = F.transform(distinct, lambda k: F.element_at(F.filter(entries, lambda e: e.getField("key") == k), -1))
    return F.when(F.size(distinct) == F.size(keys), entries).otherwise(reduced)


def record_map_records(payload: str | Column) -> Column:
    """array<struct<bucket, record>> gathered from ``recordMap`` in document order.

    Object buckets contribute their values in document order, array buckets their elements;
    scalar buckets contribute nothing.  A key repeated in ``recordMap`` or in an object bucket
    keeps its first position and its last value.  NULL when ``recordMap`` is not an object.
    """
    p = _col(payload)
    as_text = F.from_json(p, f"`{RECORD_MAP_KEY}` map<string,string>").getField(RECORD_MAP_KEY)
    as_value = F.from_json(p, f"`{RECORD_MAP_KEY}` map<string,variant>").getField(RECORD_MAP_KEY)
    buckets = F.zip_with(F.map_entries(as_text), F.map_values(as_value),
                         lambda t, v: F.struct(t.getField("key").alias("key"),
                                               F.struct(t.getField("value").alias("text"), v.alias("v")).alias("value")))
    buckets = _last_wins(buckets)

    def bucket_records(bucket: Column) -> Column:
        name = bucket.getField("key")
        value = bucket.getField("value").getField("v")
        members = _last_wins(F.map_entries(F.from_json(bucket.getField("value").getField("text"), "map<string,variant>")))
        obj_values = F.transform(members, lambda e: e.getField("value"))
        arr_values = as_array(value)

        def tag(xs: Column) -> Column:
            return F.transform(xs, lambda r: F.struct(name.alias("bucket"), r.alias("record")))

        return (F.when(is_object(value), tag(obj_values))
                .when(arr_values.isNotNull(), tag(arr_values))
                .otherwise(F.array().cast("array<struct<bucket:string,record:variant>>")))

    return F.flatten(F.transform(buckets, bucket_records))


def entity_lookup(payload: str | Column, keys: tuple[str, ...] = ENVELOPE_KEYS) -> Column:
    """struct<rule string, records array<struct<bucket, record>>> for one reply.

    Rules, first that applies: invalid JSON -> 'invalid_json'; a root array -> 'root_array'; any
    other non-object root -> 'none'; the first envelope key holding an array, even an empty one
    -> that key; a non-empty gathered ``recordMap`` -> 'recordMap'; else 'none'.  ``records`` is
    empty (never NULL) when no entity list was found.
    """
    v = parse(payload)
    empty = F.array().cast("array<struct<bucket:string,record:variant>>")

    def plain(arr: Column) -> Column:
        return F.transform(arr, lambda r: F.struct(F.lit(None).cast("string").alias("bucket"), r.alias("record")))

    root_array = as_array(v)
    rule = F.when(v.isNull(), F.lit("invalid_json")).when(root_array.isNotNull(), F.lit("root_array"))
    records = F.when(v.isNull(), empty).when(root_array.isNotNull(), plain(root_array))
    rule = rule.when(~is_object(v), F.lit("none"))
    records = records.when(~is_object(v), empty)
    for key in keys:
        arr = as_array(v, json_path([key]))
        rule = rule.when(arr.isNotNull(), F.lit(key))
        records = records.when(arr.isNotNull(), plain(arr))
    gathered = record_map_records(payload)
    has_map = is_object(F.try_variant_get(v, json_path([RECORD_MAP_KEY]), "variant"))
    found = has_map & (F.size(gathered) > 0)
    rule = rule.when(found, F.lit(RECORD_MAP_KEY)).otherwise(F.lit("none"))
    records = records.when(found, gathered).otherwise(empty)
    return F.struct(rule.alias("rule"), records.alias("records"))


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _shortest_digits(size: Column) -> Column:
    """A positive double in exponent form with the fewest digits that read back as the same value.

    That takes 15 to 17 significant digits, zeros at the end included, or fewer below the normal range.
    """
    def same(text: Column) -> Column:
        return F.when(text.try_cast("double") == size, text)

    def digits(n: int) -> Column:
        return same(F.format_string(f"%.{n - 1}e", size))

    # Spark rounds its own 17 digits to 16, which can go the wrong way from a 5: cutting the last one covers that.
    full = F.format_string("%.16e", size)
    return F.when(size < 2.3e-308, F.coalesce(*map(digits, range(1, 18)))).otherwise(
        F.coalesce(digits(15), digits(16), same(F.regexp_replace(full, r"\de", "e")), full))


def _plain(short: Column) -> Column:
    """Exponent form without the exponent and without zeros at the end."""
    figures = F.regexp_replace(F.regexp_replace(F.substring_index(short, "e", 1), r"\.", ""), "0+$", "")
    point = F.substring_index(short, "e", -1).cast("int") + 1  # figures before the decimal point
    return _once(F.struct(figures.alias("f"), point.alias("p")), lambda x: (
        F.when(x["p"] >= F.length(x["f"]), F.rpad(x["f"], x["p"], "0"))
        .when(x["p"] > 0, F.concat(F.substring(x["f"], F.lit(1), x["p"]), F.lit("."), F.substring(x["f"], x["p"] + 1, F.length(x["f"]))))
        .otherwise(F.concat(F.lit("0."), F.repeat(F.lit("0"), -x["p"]), x["f"]))))


def number_text(d: Column) -> Column:
    """Shortest decimal text that reads back as the same double, never in exponent form:
    ``2.5``, ``12`` (not ``12.0``), ``0.0000001``, ``12345678.5``.

    Up to 15 digits Spark's own text is the shortest; only other values are worked out.
    """
    usual = d.cast("string")
    is_short = ~usual.contains("E") & (F.length(usual) <= 16) | F.isnan(d) | usual.contains("Inf")
    worked_out = F.concat(F.when(d < 0, "-").otherwise(""), _once(_once(F.abs(d), _shortest_digits), _plain))
    return F.when(d.isNull(), F.lit(None)).when(is_short, F.regexp_replace(usual, r"\.0$", "")).otherwise(worked_out)


def _is_integer_kind(k: Column) -> Column:
    """JSON integers: the integer kinds, or a decimal of scale 0 (integers beyond 64 bits)."""
    return k.isin(*INTEGER_KINDS) | (k.startswith("DECIMAL(") & k.endswith(",0)"))


def _is_number_kind(k: Column) -> Column:
    return k.isin(*INTEGER_KINDS, "DOUBLE", "FLOAT") | k.startswith("DECIMAL(")


def value_text(v: Column) -> Column:
    """A leaf value as text: strings as they are, integers in decimal, other numbers by
    ``number_text``, booleans 'true'/'false', arrays as compact JSON; NULL for JSON null and objects."""
    k = kind(v)
    return (F.when(k == "STRING", F.try_variant_get(v, "$", "string"))
            .when(k.isin(*INTEGER_KINDS), F.try_variant_get(v, "$", "bigint").cast("string"))
            .when(_is_integer_kind(k), F.try_variant_get(v, "$", "decimal(38,0)").cast("string"))
            .when(_is_number_kind(k), number_text(F.try_variant_get(v, "$", "double")))
            .when(k == "BOOLEAN", F.when(F.try_variant_get(v, "$", "boolean"), F.lit("true")).otherwise(F.lit("false")))
            .when(k.startswith("ARRAY"), F.to_json(v)))


def number_kinds(v: Column) -> Column:
    """``kind`` with decimals told apart only as far as columns need it: DECL for integers of more
    than 18 digits, which a long may not hold, DEC0 for others, DECF for fractions."""
    k = F.regexp_replace(kind(v), r"DECIMAL\((19|[23]\d),0\)", "DECL")
    k = F.regexp_replace(k, r"DECIMAL\(\d+,0\)", "DEC0")
    return F.regexp_replace(k, r"DECIMAL\(\d+,\d+\)", "DECF")


def leaf_kind(v: Column) -> Column:
    """Kind of a leaf value for type discovery: int, long_int, frac, bool, str, arr:<kind>, arr:empty,
    arr:mixed, object or NULL (JSON null).  Arrays with integers beyond 64 bits are arr:mixed."""
    k = number_kinds(v)
    scalar = {"int": ("BIGINT", "INT", "SMALLINT", "TINYINT", "DEC0"), "frac": ("DECF", "DOUBLE", "FLOAT"),
              "bool": ("BOOLEAN",), "str": ("STRING",)}
    out = F.when(k == "VOID", F.lit(None).cast("string"))
    for name, kinds in scalar.items():
        out = out.when(k.isin(*kinds), F.lit(name))
    for name, kinds in scalar.items():
        out = out.when(k.isin(*[f"ARRAY<{x}>" for x in kinds]), F.lit(f"arr:{name}"))
    out = out.when(k == "DECL", F.lit("long_int")).when(k == "ARRAY<VOID>", F.lit("arr:empty"))
    out = out.when(k.startswith("ARRAY"), F.lit("arr:mixed"))
    return out.otherwise(F.lit("object"))


def typed_value(v: Column, spark_type: str) -> Column:
    """Read a leaf as a column of ``spark_type``; a value of another JSON type gives NULL.

    'string' columns take only JSON strings, 'text' takes any non-object value as text;
    'double' takes any JSON number; 'bigint' and 'decimal(38,0)' only integers; array types only arrays whose
    elements all have that kind.  Types are told apart by plain comparisons on the value's
    kind, so the check stays cheap for every leaf of every entity.
    """
    k = kind(v)
    if spark_type == "text":
        return value_text(v)
    if spark_type == "string":
        return F.when(k == "STRING", F.try_variant_get(v, "$", "string"))
    if spark_type == "bigint":
        return F.when(_is_integer_kind(k), F.try_variant_get(v, "$", "bigint"))
    if spark_type == "decimal(38,0)":
        return F.when(_is_integer_kind(k), F.try_variant_get(v, "$", spark_type))
    if spark_type == "double":
        return F.when(_is_number_kind(k), F.try_variant_get(v, "$", "double"))
    if spark_type == "boolean":
        return F.when(k == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
    if spark_type.startswith("array<"):
        inner = spark_type[len("array<"):-1]
        fits = {
            "string": k.isin("ARRAY<STRING>", "ARRAY<VOID>"),
            "boolean": k.isin("ARRAY<BOOLEAN>", "ARRAY<VOID>"),
            "bigint": k.isin("ARRAY<VOID>", *[f"ARRAY<{x}>" for x in INTEGER_KINDS])
            | (k.startswith("ARRAY<DECIMAL(") & k.endswith(",0)>")),
            "double": k.isin("ARRAY<VOID>", "ARRAY<DOUBLE>", "ARRAY<FLOAT>", *[f"ARRAY<{x}>" for x in INTEGER_KINDS])
            | k.startswith("ARRAY<DECIMAL("),
        }[inner]
        return F.when(fits, F.try_variant_get(v, "$", spark_type))
    raise ValueError(f"unsupported entity column type {spark_type!r}")
