"""Normalisation of landed JSON replies into flat snapshot rows.

The row path is narrow: once a reply's entity list is found (``entity_lookup``) every step is a
per-row expression or a ``posexplode``, so no shuffle is needed apart from dropping repeated
replies.  Only column discovery aggregates across the batch, and it does so over one
representative entity per distinct entity shape, so its cost follows the number of shapes,
not the number of entities.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions.entities import (
    ENVELOPE_KEYS,
    entity_lookup,
    is_object,
    json_path,
    leaf_kind,
    member,
    number_kinds,
    string_member,
    typed_value,
    value_text,
)
from creditlens.functions.periods import iso_utc_text
from creditlens.session import checkpoint_dir, configure

START = "service_period_start_ms"
END = "service_period_end_ms"
METADATA_COLUMNS = ("ingested_at", "space_id", START, END, "entity_index")
RESPONSE_JSON = "response_json"


@dataclass(frozen=True)
class EntityColumn:
    """One flat entity column: its name, the JSON path it reads and its Spark type.

    ``spark_type`` 'string' takes only JSON strings, 'text' any non-object value as text.
    """

    name: str
    path: tuple[str, ...]
    spark_type: str

    @property
    def output_type(self) -> str:
        return "string" if self.spark_type == "text" else self.spark_type


# Entity columns of the snapshot history: the fields the top-entities service returns.
HISTORY_SCHEMA = (
    EntityColumn("id", ("id",), "string"),
    EntityColumn("name", ("name",), "string"),
    EntityColumn("owner_id", ("owner", "id"), "string"),
    EntityColumn("owner_name", ("owner", "name"), "string"),
    EntityColumn("tags", ("tags",), "array<string>"),
    EntityColumn("type", ("type",), "string"),
    EntityColumn("usage_credits", ("usage", "credits"), "double"),
    EntityColumn("usage_lastUsedAt", ("usage", "lastUsedAt"), "bigint"),
    EntityColumn("usage_runs", ("usage", "runs"), "bigint"),
)


def distinct_responses(responses: DataFrame) -> DataFrame:
    """Each response once.  Copies of a ``response_id`` are identical rows, so a hash
    aggregate over the row (with map-side partial dedup) removes them."""
    return responses.select("response_id", "space_id", "ingested_at", START, END, "payload").distinct()


def with_entity_list(responses: DataFrame, keys: tuple[str, ...] = ENVELOPE_KEYS) -> DataFrame:
    """Add ``rule`` and ``records`` (array<struct<bucket, record variant>>) to each reply.

    ``keys`` are the envelope keys tried in order before ``recordMap``."""
    configure(responses.sparkSession)
    lk = entity_lookup("payload", keys)
    return (responses.withColumn("_lookup", lk)
            .withColumn("rule", F.col("_lookup.rule"))
            .withColumn("records", F.col("_lookup.records"))
            .drop("_lookup"))


def extract_entities(responses: DataFrame, *, keys: tuple[str, ...] = ENVELOPE_KEYS) -> DataFrame:
    """Which rule found each reply's entity list, and how long the list is."""
    r = with_entity_list(distinct_responses(responses), keys)
    return r.select("response_id", "rule", F.size("records").cast("long").alias("entity_count"))


def gather_record_map(responses: DataFrame) -> DataFrame:
    """One row per record gathered from ``recordMap`` buckets, in document order."""
    r = with_entity_list(distinct_responses(responses)).where(F.col("rule") == "recordMap")
    x = r.select("response_id", F.posexplode("records").alias("position", "rec"))
    rec = F.col("rec.record")
    return x.select("response_id", F.col("position").cast("long").alias("position"),
                    F.col("rec.bucket").alias("bucket"),
                    F.when(is_object(rec), string_member(rec, json_path(["id"]))).alias("record_id"))


def exploded_entities(responses: DataFrame, *, keep: Sequence[str] = (), keys: tuple[str, ...] = ENVELOPE_KEYS) -> DataFrame:
    """One row per list element (``entity_index`` from 0), or one row with -1 when the list is empty.

    Adds ``entity`` (variant, NULL on the -1 row) and ``fallback_text`` (the reply text on the
    -1 row, NULL otherwise) next to the columns in ``keep``.  The reply text is reduced to
    ``fallback_text`` before the explode, so entity rows never carry a copy of the whole reply.
    """
    r = with_entity_list(responses, keys)
    r = r.withColumn("_fallback_text", F.when(F.size("records") == 0, F.col("payload")))
    x = r.select(*keep, "response_id", "_fallback_text", F.posexplode_outer("records").alias("_pos", "_rec"))
    return x.select(*keep, "response_id",
                    F.coalesce(F.col("_pos"), F.lit(-1)).cast("long").alias("entity_index"),
                    F.col("_rec.record").alias("entity"),
                    F.col("_fallback_text").alias("fallback_text"))


def index_entities(responses: DataFrame) -> DataFrame:
    x = exploded_entities(distinct_responses(responses))
    e = F.col("entity")
    return x.select("response_id", "entity_index",
                    F.when(F.col("entity_index") >= 0, is_object(e)).alias("is_object"),
                    F.when(is_object(e), string_member(e, json_path(["id"]))).alias("entity_id"))


def run_metadata() -> list[Column]:
    """The metadata columns stamped on every row of a reply."""
    return [iso_utc_text("ingested_at").alias("ingested_at"), F.col("space_id"), F.col(START), F.col(END)]


def fallback_rows(responses: DataFrame) -> DataFrame:
    """One metadata row with the untouched reply for every reply without entities."""
    r = with_entity_list(distinct_responses(responses)).where(F.size("records") == 0)
    return r.select("response_id", *run_metadata(), F.lit(-1).cast("long").alias("entity_index"),
                    F.col("payload").alias(RESPONSE_JSON))


def with_run_metadata(responses: DataFrame) -> DataFrame:
    r = with_entity_list(distinct_responses(responses))
    return r.select("response_id", *run_metadata(),
                    F.greatest(F.size("records"), F.lit(1)).cast("long").alias("rows_stamped"))


# ---------------------------------------------------------------------------------------------
# Leaf paths and column discovery


def entity_objects(responses: DataFrame) -> DataFrame:
    """(response_id, entity_index, entity) for every object element of every entity list."""
    x = exploded_entities(responses)
    return x.where(F.col("entity").isNotNull() & is_object(F.col("entity"))).select("response_id", "entity_index", "entity")


def _shape_key(e: Column) -> Column:
    """Entities with equal keys are alike for discovery: same leaf paths, same value kinds."""
    return number_kinds(e)


def _shape_sample(objects: DataFrame) -> DataFrame:
    """One representative entity per distinct shape with the number of entities it stands for,
    saved with ``checkpoint()`` (reliable storage, lineage cut)."""
    reps = (objects.groupBy(_shape_key(F.col("entity")).alias("_shape"))
            .agg(F.count(F.lit(1)).alias("weight"), F.first("entity").alias("v"))
            .select("weight", "v"))
    checkpoint_dir(objects.sparkSession)
    return reps.checkpoint(eager=True)


def _walk_levels(frontier: DataFrame, keep: list[str]) -> list[DataFrame]:
    """Leaves found at each depth, following objects until none is left (one small job per level)."""
    levels = []
    while True:
        entries = frontier.select(*keep, "path", F.explode(F.map_entries(
            F.try_variant_get(F.col("v"), "$", "map<string,variant>"))).alias("kv"))
        entries = entries.select(*keep, F.concat("path", F.array(F.col("kv.key"))).alias("path"),
                                 F.col("kv.value").alias("v"))
        obj = is_object(F.col("v"))
        levels.append(entries.where(~obj))
        frontier = entries.where(obj)
        if frontier.isEmpty():
            return levels


def leaf_observations(objects: DataFrame) -> DataFrame:
    """(path array<string>, kind, weight): each leaf path of each distinct entity shape.

    Entities are first reduced to one representative per shape, and that small set is walked
    level by level; objects are followed to any depth, empty objects give nothing.
    """
    reps = _shape_sample(objects)
    start = reps.select(F.array().cast("array<string>").alias("path"), "v", "weight")
    levels = [lv.select("path", leaf_kind(F.col("v")).alias("kind"), "weight") for lv in _walk_levels(start, ["weight"])]
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.checkpoint(eager=True)


def object_depth(objects: DataFrame) -> int:
    """Deepest object nesting over all entities, measured on one entity per shape."""
    reps = _shape_sample(objects)
    start = reps.select(F.array().cast("array<string>").alias("path"), "v")
    return len(_walk_levels(start, []))


def all_leaves(objects: DataFrame, depth: int, keep: Sequence[str] = ("response_id", "entity_index")) -> DataFrame:
    """(keep..., path, leaf) for every leaf of every entity, as one chain of narrow explodes.

    Each step replaces an object by its members and passes leaves through unchanged; after
    ``depth`` steps only leaves remain.  No leaf-path list is collected, so entities whose
    objects are keyed by ids (a new path per entity) flatten like any other.
    """
    cur = objects.select(*keep, F.array().cast("array<string>").alias("path"), F.col("entity").alias("v"))
    node = "struct<path:array<string>,v:variant>"
    for _ in range(depth):
        members = F.transform(F.map_entries(F.try_variant_get(F.col("v"), "$", "map<string,variant>")),
                              lambda kv: F.struct(F.concat(F.col("path"), F.array(kv.getField("key"))).alias("path"),
                                                  kv.getField("value").alias("v")))
        step = F.when(is_object(F.col("v")), members).otherwise(
            F.array(F.struct(F.col("path").alias("path"), F.col("v").alias("v"))).cast(f"array<{node}>"))
        cur = cur.select(*keep, F.explode(step).alias("_n")).select(*keep, "_n.path", "_n.v")
    return cur


def column_name_of(path: Column) -> Column:
    """Flat column name of a leaf path: keys joined by '_' after each '.' in a key becomes '_'."""
    return F.array_join(F.transform(path, lambda k: F.replace(k, F.lit("."), F.lit("_"))), "_")


def _type_of_kinds(kinds: Column) -> Column:
    def only(*allowed: str) -> Column:
        return F.size(F.array_except(kinds, F.array(*[F.lit(a) for a in allowed]))) == 0

    return (F.when(F.size(kinds) == 0, F.lit("string"))
            .when(only("int"), F.lit("bigint"))
            .when(only("int", "long_int"), F.lit("decimal(38,0)"))
            .when(only("int", "frac"), F.lit("double"))
            .when(only("bool"), F.lit("boolean"))
            .when(only("str"), F.lit("string"))
            .when(only("arr:str", "arr:empty"), F.lit("array<string>"))
            .when(only("arr:int", "arr:empty"), F.lit("array<bigint>"))
            .when(only("arr:int", "arr:frac", "arr:empty"), F.lit("array<double>"))
            .when(only("arr:bool", "arr:empty"), F.lit("array<boolean>"))
            .otherwise(F.lit("string")))


def discover_entity_schema(responses: DataFrame) -> DataFrame:
    """(column_name, spark_type, n_values) that every entity of every reply needs.

    Metadata names and ``response_json`` are left out: run metadata overwrites them.
    """
    obs = leaf_observations(entity_objects(distinct_responses(responses)))
    obs = obs.withColumn("column_name", column_name_of(F.col("path")))
    excluded = list(METADATA_COLUMNS) + [RESPONSE_JSON]
    agg = (obs.where(~F.col("column_name").isin(*excluded))
           .groupBy("column_name")
           .agg(F.collect_set("kind").alias("_kinds"),
                F.coalesce(F.sum(F.when(F.col("kind").isNotNull(), F.col("weight"))), F.lit(0)).cast("long").alias("n_values")))
    return agg.select("column_name", _type_of_kinds(F.col("_kinds")).alias("spark_type"), "n_values")


def reply_leaves(responses: DataFrame) -> DataFrame:
    """Leaf observations of all object entities of distinct replies (small, checkpointed)."""
    return leaf_observations(entity_objects(distinct_responses(responses)))


def leaf_paths(responses: DataFrame, obs: DataFrame | None = None) -> DataFrame:
    """Distinct leaf paths of all object entities: (path, dotted_name, column_name)."""
    obs = reply_leaves(responses) if obs is None else obs
    paths = obs.select("path").distinct()
    return paths.select("path", F.array_join("path", ".").alias("dotted_name"), column_name_of(F.col("path")).alias("column_name"))


def sanitize_columns(responses: DataFrame, obs: DataFrame | None = None) -> DataFrame:
    """Each dotted leaf name and its flat column name ('.' -> '_', nothing else changes)."""
    return leaf_paths(responses, obs).select("dotted_name", "column_name").distinct()


def detect_column_collisions(responses: DataFrame, obs: DataFrame | None = None) -> DataFrame:
    """Leaf names that would share a flat column (compared case-insensitively), and leaves
    that would land on ``response_json``.  Metadata names are not collisions: they are
    overwritten.  The input is the distinct-name set, whose size follows the schema."""
    names = sanitize_columns(responses, obs).withColumn("_lc", F.lower("column_name"))
    names = names.where(~F.col("_lc").isin(*[m.lower() for m in METADATA_COLUMNS]))
    a, b = names.alias("a"), names.alias("b")
    pairs = (a.join(b, (F.col("a._lc") == F.col("b._lc")) & (F.col("a.dotted_name") < F.col("b.dotted_name")))
             .select(F.col("a.dotted_name").alias("name_a"), F.col("b.dotted_name").alias("name_b"),
                     F.col("a._lc").alias("column_name")))
    hits = names.where(F.col("_lc") == RESPONSE_JSON).select(
        F.col("dotted_name").alias("name_a"), F.lit(None).cast("string").alias("name_b"), F.lit(RESPONSE_JSON).alias("column_name"))
    return pairs.unionByName(hits)


def flatten_entities(responses: DataFrame, columns: Sequence[EntityColumn] | None = None) -> DataFrame:
    """Long form: (response_id, entity_index, column_name, value text) per non-null leaf.

    Without ``columns`` every leaf of every entity is walked (``all_leaves``), to the depth
    measured on one entity per shape; with ``columns`` only those paths are read.  Metadata
    names and ``response_json`` are left out: run metadata overwrites them.
    """
    objs = entity_objects(distinct_responses(responses))
    if columns is None:
        leaves = all_leaves(objs, object_depth(objs)).withColumn("column_name", column_name_of(F.col("path")))
        leaves = leaves.where(~F.col("column_name").isin(*METADATA_COLUMNS, RESPONSE_JSON))
        x = leaves.select("response_id", "entity_index", "column_name", F.col("v").alias("_leaf"))
    else:
        e = F.col("entity")
        cells = F.array(*[F.struct(F.lit(c.name).alias("column_name"),
                                   member(e, c.path).alias("_leaf"))
                          for c in columns])
        x = objs.select("response_id", "entity_index", F.inline(cells))
    x = x.select("response_id", "entity_index", "column_name", value_text(F.col("_leaf")).alias("value"))
    return x.where(F.col("value").isNotNull())


def sanitize_column_names(df: DataFrame) -> DataFrame:
    """Rename columns so each '.' becomes '_' (nothing else changes), refusing names that would
    then collide, compared case-insensitively, instead of silently overwriting one of them."""
    new = [c.replace(".", "_") for c in df.columns]
    seen: dict[str, str] = {}
    for old, name in zip(df.columns, new):
        other = seen.setdefault(name.lower(), old)
        if other != old:
            raise ValueError(f"columns {other!r} and {old!r} would both become {name!r}")
    return df.toDF(*new)


def stamp_run_metadata(rows: DataFrame, *, space_id: str | None = None, ingested_at=None) -> DataFrame:
    """Overwrite the run metadata of flat rows and put the metadata columns first.

    ``space_id`` and ``ingested_at`` (a ``datetime``, written as UTC text) replace the row
    values when given; otherwise the rows keep theirs.  Entity members of the same names are
    overwritten, never kept beside the metadata.
    """
    out = rows
    if space_id is not None:
        out = out.withColumn("space_id", F.lit(space_id))
    if ingested_at is not None:
        out = out.withColumn("ingested_at", iso_utc_text(F.lit(ingested_at).cast("timestamp")))
    rest = sorted(c for c in out.columns if c not in METADATA_COLUMNS and c != RESPONSE_JSON)
    tail = [RESPONSE_JSON] if RESPONSE_JSON in out.columns else []
    return out.select(*[c for c in METADATA_COLUMNS if c in out.columns], *rest, *tail)


def discovered_columns(schema_rows) -> list[EntityColumn]:
    """EntityColumns from (path, column_name, spark_type) rows of a discovered schema."""
    out = []
    for r in schema_rows:
        t = r["spark_type"]
        out.append(EntityColumn(r["column_name"], tuple(r["path"]), "text" if t == "string" else t))
    return sorted(out, key=lambda c: c.name)


class ColumnCollisionError(ValueError):
    """Two leaf paths (or a leaf and ``response_json``) would share one flat column."""


def discovered_schema(responses: DataFrame) -> list[EntityColumn]:
    """Entity columns for a batch of replies, after checking that no two paths collide.

    Only schema-sized metadata (column names, paths and types) reaches the driver.
    """
    obs = reply_leaves(responses)
    collisions = detect_column_collisions(responses, obs).limit(20).collect()
    if collisions:
        named = ", ".join(f"{c['name_a']!r} / {c['name_b']!r} -> {c['column_name']!r}" for c in collisions)
        raise ColumnCollisionError(f"entity paths collide in flat columns: {named}")
    columns = discovered_columns(schema_paths(responses, obs).collect())
    unnamed = [c.path for c in columns if not c.name.strip()]
    if unnamed:
        raise ColumnCollisionError(f"entity paths give an empty column name: {unnamed[:5]}")
    return columns


def responses_to_rows(responses: DataFrame, columns: Sequence[EntityColumn] | None = HISTORY_SCHEMA, *,
                      dedup: bool = True) -> DataFrame:
    """Flat snapshot rows: run metadata, entity columns sorted by name, ``response_json``.

    One row per entity list element, or one fallback row (``entity_index`` -1, the reply text
    untouched in ``response_json``) when no entity was found.  Narrow: no shuffle beyond the
    optional reply dedup.  ``columns=None`` discovers the columns from the batch (schema-sized
    metadata only reaches the driver); streams must pass a fixed list.
    Paths that would share a column stop it with ``ColumnCollisionError``.
    """
    src = distinct_responses(responses) if dedup else responses
    if columns is None:
        columns = discovered_schema(src)
    x = exploded_entities(src, keep=("space_id", "ingested_at", START, END))
    return x.select(*run_metadata(), "entity_index", *entity_columns(columns), F.col("fallback_text").alias(RESPONSE_JSON))


def entity_columns(columns: Sequence[EntityColumn]) -> list[Column]:
    """Flat columns, in order of name, read from ``entity``."""
    return [typed_value(member(F.col("entity"), c.path), c.spark_type).cast(c.output_type).alias(c.name)
            for c in sorted(columns, key=lambda c: c.name)]


def recovered_rows(fallbacks: DataFrame, keys: tuple[str, ...], columns: Sequence[EntityColumn] = HISTORY_SCHEMA) -> DataFrame:
    """Fallback rows of the history with their stored reply searched again for an entity list under ``keys``.

    A reply that has entities gives a row for each, stamped like the fallback row; one without gives
    the fallback row again.
    """
    stored = fallbacks.withColumn("response_id", F.lit("")).withColumn("payload", F.col(RESPONSE_JSON))
    x = exploded_entities(stored, keep=("ingested_at", "space_id", START, END), keys=keys)
    return x.select("ingested_at", "space_id", START, END, "entity_index", *entity_columns(columns), F.col("fallback_text").alias(RESPONSE_JSON))


def schema_paths(responses: DataFrame, obs: DataFrame | None = None) -> DataFrame:
    """Discovered schema with the JSON path of each column, for building ``EntityColumn``s."""
    obs = reply_leaves(responses) if obs is None else obs
    obs = obs.withColumn("column_name", column_name_of(F.col("path")))
    excluded = list(METADATA_COLUMNS) + [RESPONSE_JSON]
    agg = (obs.where(~F.col("column_name").isin(*excluded))
           .groupBy("column_name")
           .agg(F.collect_set("kind").alias("_kinds"), F.min("path").alias("path")))
    return agg.select("column_name", "path", _type_of_kinds(F.col("_kinds")).alias("spark_type"))
