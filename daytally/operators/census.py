"""Census of export nodes: what an export holds, by tag, attribute and type.

An export is one XML root.  Its direct children are the union of four landed
tables: records, workouts and activity summaries (attributes as columns) and
all other nodes (attributes as a map).  Repeated ``(export_id, seq)`` rows are
copies and count once; the distinct step is a hash aggregate whose map-side
half already drops copies, so a hot export cannot pile up in one task before
the counts are combined.  Which attributes a landed row has is a bit mask, so
that counting them moves one number per node; counting tags reads no attribute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.operators.health import DEFAULT_CATALOGUE, EXPECTED_TAGS, shorten_type
from daytally.sources.tables import SCHEMAS

NODE_KEYS = ("subject_id", "export_id", "seq")


def camel_case(column_name: str) -> str:
    """``source_version`` → ``sourceVersion``: export attribute name of a column."""
    head, *rest = column_name.split("_")
    return head + "".join(p[:1].upper() + p[1:] for p in rest)


#: the attributes that landed tables have as columns; an attribute's place is its bit
ATTRIBUTES = sorted(
    {camel_case(field.split()[0]) for name in ("health_records", "workouts", "activity_summaries") for field in SCHEMAS[name].split(", ")}
    - {camel_case(key) for key in NODE_KEYS}
)


def present_attributes(df: DataFrame) -> Column:
    """A bit for each attribute whose column is non-null (an empty string counts as present)."""
    mask = F.lit(0).cast("long")
    for c in df.columns:
        if c not in NODE_KEYS:
            mask = mask.bitwiseOR(F.when(F.col(c).isNotNull(), 1 << ATTRIBUTES.index(camel_case(c))).otherwise(0).cast("long"))
    return mask


def direct_children(records: DataFrame, workouts: DataFrame, summaries: DataFrame, nodes: DataFrame) -> DataFrame:
    """Every direct child of an export root: subject_id, export_id, seq, tag, and
    its attributes as bits (present) or names (others).  Copies are not yet removed."""
    tagged = {"Record": records, "Workout": workouts, "ActivitySummary": summaries}
    others = nodes.where(F.col("parent_tag").isNull())
    out = others.select(*NODE_KEYS, "tag", F.lit(0).cast("long").alias("present"), F.map_keys("attrs").alias("others"))
    for tag, df in tagged.items():
        none = F.lit(None).cast("array<string>").alias("others")
        out = out.unionByName(df.select(*NODE_KEYS, F.lit(tag).alias("tag"), present_attributes(df).alias("present"), none))
    return out


def tag_counts(children: DataFrame) -> DataFrame:
    """Direct children per export and tag (``n`` sums to the export's total)."""
    return children.select(*NODE_KEYS, "tag").distinct().groupBy("subject_id", "export_id", "tag").agg(F.count(F.lit(1)).alias("n"))


def attribute_counts(children: DataFrame) -> DataFrame:
    """Direct children per export carrying each attribute name, across all tags.

    Nodes with equal attributes are counted first, so names are spelled out
    once per export and kind of node.
    """
    kinds = children.select(*NODE_KEYS, "present", "others").distinct().groupBy("subject_id", "export_id", "present", "others")
    named = F.filter(
        F.array(*[F.when(F.col("present").bitwiseAND(1 << k) != 0, F.lit(name)) for k, name in enumerate(ATTRIBUTES)]),
        lambda name: name.isNotNull(),
    )
    return (
        kinds.agg(F.count(F.lit(1)).alias("n"))
        .select("subject_id", "export_id", F.explode(F.concat(named, F.coalesce("others", F.array()))).alias("attribute"), "n")
        .groupBy("subject_id", "export_id", "attribute")
        .agg(F.sum("n").alias("n"))
    )


def record_type_counts(records: DataFrame, catalogue=DEFAULT_CATALOGUE) -> DataFrame:
    """Records per export and catalogue metric after shortening type names;
    values and dates are not checked."""
    names = [m.name for m in catalogue]
    return (
        records.select(*NODE_KEYS, shorten_type("type").alias("metric"))
        .where(F.col("metric").isin(names))
        .distinct()
        .groupBy("subject_id", "export_id", "metric")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def unexpected_nodes(nodes: DataFrame, expected=EXPECTED_TAGS) -> DataFrame:
    """Direct children of a root whose tag an export is not expected to hold."""
    return (
        nodes.where(F.col("parent_tag").isNull() & ~F.col("tag").isin(list(expected)))
        .select(*NODE_KEYS, "tag")
        .distinct()
    )


def other_type_counts(workouts: DataFrame, summaries: DataFrame) -> DataFrame:
    """Workout and ActivitySummary nodes per export (0 when absent)."""
    both = workouts.select(*NODE_KEYS, F.lit("w").alias("kind")).unionByName(
        summaries.select(*NODE_KEYS, F.lit("a").alias("kind"))
    )
    return (
        both.distinct()
        .groupBy("subject_id", "export_id")
        .agg(
            F.count(F.when(F.col("kind") == "w", 1)).alias("workouts"),
            F.count(F.when(F.col("kind") == "a", 1)).alias("activity_summaries"),
        )
    )


def frequency_text(counts: DataFrame, name_col: str, keys=("export_id",)) -> Column:
    """Aggregate expression: ``name: count`` lines ordered by name (code points),
    joined by newlines.  The number of names per key is the size of a small
    vocabulary (tags, attribute names, catalogue metrics), not of the data."""
    pairs = F.array_sort(F.collect_list(F.struct(F.col(name_col).alias("k"), F.col("n").alias("n"))))
    return F.array_join(F.transform(pairs, lambda p: F.concat(p["k"], F.lit(": "), p["n"].cast("string"))), "\n")


def census_report(tags: DataFrame, attributes: DataFrame, types: DataFrame) -> DataFrame:
    """The printed census per export: sections ``tags``, ``fields`` and ``types``."""
    sections = [(tags, "tag", "tags"), (attributes, "attribute", "fields"), (types, "metric", "types")]
    out = None
    for df, col, label in sections:
        part = df.groupBy("export_id").agg(frequency_text(df, col).alias("text")).select(
            "export_id", F.lit(label).alias("section"), "text"
        )
        out = part if out is None else out.unionByName(part)
    return out
