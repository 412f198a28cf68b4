"""Mining the message log and the catalog for structure.

Message templates, per-run anomaly scores and table clusters are all built
by aggregating first (messages to per-template or per-run counts, columns to
per-table signatures), so the expensive steps work on small, already
reduced tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions import name_key, trim_whitespace
from loadwright.operators.catalog import DB
from loadwright.operators.messages import unique_messages
from loadwright.operators.runs import PACKAGE_KEY, with_package_key
from loadwright.session import cut_lineage
from loadwright.sources.catalog import Catalog

SLOT = "<*>"
#: Larger buckets of column-name sets are compared in parts.
BUCKET_SETS = 1000
#: Min-hashes of a name set, and how many of them two sets must share to meet.
HASHES, BAND_ROWS = 256, 8


def message_tokens(col: Column | str) -> Column:
    """Whitespace tokens of the whole trimmed message; tokens holding a digit become a slot."""
    tokens = F.split(trim_whitespace(col), r"\s+")
    return F.transform(tokens, lambda t: F.when(t.rlike("[0-9]"), F.lit(SLOT)).otherwise(t))


def _template_id(tokens: Column) -> Column:
    """64-bit id of a template: a hash of its tokens joined by spaces (tokens hold no whitespace)."""
    return F.xxhash64(F.array_join(tokens, " "))


def _merge_round(templates: DataFrame, min_support: int, least_constant: float) -> DataFrame:
    """One merging round over ``(tid, tokens, messages)``: maps each template to its merged form.

    For every token position a template is generalized with a slot at that
    position; templates that share such a generalization with at least
    ``min_support - 1`` others merge into it. A template joins the merge with
    the most members (then the leftmost position).

    Generalizations are compared by hash, never built: a template's hash is
    the XOR of its per-position token hashes, so XOR-ing out one position
    gives the key of "this template with a slot there". The work per round is
    linear in the total number of tokens.
    """
    hashed = templates.select(
        "tid", "tokens", F.transform("tokens", lambda t, i: F.xxhash64(i, t)).alias("h")
    ).withColumn("whole", F.aggregate("h", F.lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)))
    constant = F.size(F.filter("tokens", lambda t: t != SLOT))
    open_to_merge = F.col("constant") - 1 >= least_constant * F.col("n")
    positions = hashed.select(
        "tid", F.size("tokens").alias("n"), constant.alias("constant"), "whole", F.posexplode(F.arrays_zip("tokens", "h")).alias("pos", "p")
    ).where(open_to_merge & (F.col("p.tokens") != SLOT)).select(
        "tid", "n", "pos", F.col("whole").bitwiseXOR(F.col("p.h")).alias("masked")
    )
    variant = ["n", "pos", "masked"]
    support = positions.groupBy(*variant).agg(F.count(F.lit(1)).alias("members")).where(F.col("members") >= min_support)
    best = (
        positions.join(support, variant)
        .groupBy("tid")
        .agg(F.max(F.struct(F.col("members"), (-F.col("pos")).alias("neg_pos"))).alias("b"))
        .select("tid", (-F.col("b.neg_pos")).alias("slot_at"))
    )
    merged_tokens = F.when(
        F.col("slot_at").isNotNull(),
        F.transform("tokens", lambda t, i: F.when(i == F.col("slot_at"), F.lit(SLOT)).otherwise(t)),
    ).otherwise(F.col("tokens"))
    merged = templates.join(best, "tid", "left").select(
        F.col("tid").alias("before"), merged_tokens.alias("tokens"), "messages"
    )
    return merged.withColumn("tid", _template_id(F.col("tokens")))


def message_template_mining(
    messages: DataFrame, min_support: int = 2, least_constant: float = 0.5, unique: bool = False
) -> DataFrame:
    """Assign every message (once per id) a template of constant tokens and ``<*>`` slots.

    Tokens with digits start as slots. Then templates that differ in one token
    position merge into one with a slot there, round by round until none does; a
    merge must leave at least ``least_constant`` of the tokens constant. Rounds
    run on the table of distinct templates, which is far smaller than the log,
    and each round's result is materialized so the plan does not grow with
    the rounds; the final map is joined back to every message by template id.

    Columns: ``event_message_id, operation_id, template_id, template``.
    """
    msgs = unique_messages(messages.where(F.col("message").isNotNull()), "operation_id", "message", unique=unique).select(
        "event_message_id", "operation_id", message_tokens("message").alias("tokens")
    ).withColumn("origin", _template_id(F.col("tokens")))
    current = cut_lineage(
        msgs.groupBy(F.col("origin").alias("tid")).agg(F.first("tokens").alias("tokens"), F.count(F.lit(1)).alias("messages"))
    )
    mapping = current.select(F.col("tid").alias("origin"), "tid")
    while True:
        step = cut_lineage(_merge_round(current, min_support, least_constant))
        if step.where(F.col("before") != F.col("tid")).isEmpty():
            break
        mapping = cut_lineage(
            mapping.join(step.select("before", F.col("tid").alias("next")), F.col("tid") == F.col("before")).select(
                "origin", F.col("next").alias("tid")
            )
        )
        current = step.groupBy("tid").agg(F.first("tokens").alias("tokens"), F.sum("messages").alias("messages"))
    final = mapping.join(current.select("tid", F.array_join("tokens", " ").alias("template")), "tid")
    return msgs.join(final, "origin").select(
        "event_message_id", "operation_id", F.col("tid").alias("template_id"), "template"
    )


def whole_text_signature(col: Column | str) -> Column:
    """Whole trimmed message, digit runs as ``#``, lower-cased."""
    return F.lower(F.regexp_replace(trim_whitespace(col), r"[0-9]+", "#"))


def message_anomaly_scores(runs: DataFrame, messages: DataFrame, unique: bool = False) -> DataFrame:
    """Score each run's messages for unusual volume or content against its package.

    ``volume_z`` is the run's ``ln(1 + messages)`` in standard deviations from
    its package's mean; ``novel_signatures`` counts message signatures this
    run was the first of its package to log (a first run's signatures are all
    novel). ``anomaly_score = |volume_z| + 2 * novel share``.

    Messages are reduced to (operation, signature) counts before the join, so
    a busy operation becomes one row per signature.
    """
    event = name_key("event_name")
    per_sig = (
        unique_messages(messages, "operation_id", "event_name", "message", unique=unique)
        .groupBy("operation_id", F.coalesce(whole_text_signature("message"), F.lit("\u0000")).alias("sig"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(event == "onerror").alias("e"),
            F.count_if(event == "onwarning").alias("w"),
        )
    )
    keyed = with_package_key(runs).select(F.col("execution_id"), "package_name", *PACKAGE_KEY)
    sigs = per_sig.join(keyed, per_sig.operation_id == keyed.execution_id)
    first = sigs.groupBy(*PACKAGE_KEY, "sig").agg(F.min("execution_id").alias("first_run"))
    marked = sigs.join(first, [*PACKAGE_KEY, "sig"]).withColumn("novel", F.col("execution_id") == F.col("first_run"))
    per_run = marked.groupBy("execution_id").agg(
        F.sum("n").alias("messages"), F.sum("e").alias("errors"), F.sum("w").alias("warnings"),
        F.count(F.lit(1)).alias("distinct_signatures"), F.count_if("novel").alias("novel_signatures"),
    )
    runs_all = keyed.join(per_run, "execution_id", "left").select(
        "execution_id", "package_name", *PACKAGE_KEY,
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("messages", "errors", "warnings", "distinct_signatures", "novel_signatures")],
    ).withColumn("lv", F.log1p(F.col("messages").cast("double")))
    stats = runs_all.groupBy(*PACKAGE_KEY).agg(F.avg("lv").alias("mu"), F.stddev_pop("lv").alias("sd"))
    z = F.when(F.col("sd") > 0, (F.col("lv") - F.col("mu")) / F.col("sd")).otherwise(F.lit(0.0))
    novel_share = F.when(F.col("distinct_signatures") > 0, F.col("novel_signatures") / F.col("distinct_signatures")).otherwise(F.lit(0.0))
    return runs_all.join(stats, PACKAGE_KEY).select(
        "execution_id", "package_name", "messages", "errors", "warnings", "distinct_signatures", "novel_signatures",
        z.alias("volume_z"), (F.abs(z) + 2 * novel_share).alias("anomaly_score"),
    )


def _table_columns(catalog: Catalog) -> DataFrame:
    """Per catalog object: normalized column-name set, sorted ``name:type`` list and width."""
    types = catalog.types.select(*DB, "user_type_id", F.lower("name").alias("type_name"))
    cols = catalog.columns.join(types, DB + ["user_type_id"], "left").select(
        *DB, "object_id", name_key("name").alias("col"), F.coalesce("type_name", F.lit("?")).alias("type_name")
    )
    return cols.groupBy(*DB, "object_id").agg(
        F.array_sort(F.collect_set("col")).alias("names"),
        F.array_sort(F.collect_list(F.concat_ws(":", "col", "type_name"))).alias("typed"),
        F.count(F.lit(1)).alias("column_count"),
    ).withColumn("tid", F.xxhash64(*DB, "object_id"))


def _joining_links(similarity: float):
    """For rows sorted by bucket: links between alike name sets of a bucket, only those that join two groups."""

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = ((b, t, frozenset(n)) for batch in batches for b, t, n in zip(batch["bucket"], batch["tid"], batch["names"]))
        found = []
        for _, members in groupby(rows, itemgetter(0)):
            groups: list[list[tuple[int, frozenset]]] = []
            for _, tid, names in members:
                joined, apart = [(tid, names)], []
                for group in groups:
                    near = next((t for t, n in group if len(names & n) >= similarity * len(names | n)), None)
                    if near is None:
                        apart.append(group)
                    else:
                        found.append((tid, near))
                        joined += group
                groups = [*apart, joined]
            if len(found) >= 10_000:
                yield pd.DataFrame(found, columns=["tid", "root"], dtype="int64")
                found = []
        yield pd.DataFrame(found, columns=["tid", "root"], dtype="int64")

    return links


def _bands(hashes: int, band_rows: int):
    """For arrays of name hashes: one bucket for each band of ``band_rows`` of the ``hashes`` min-hashes."""
    salts, factors = np.random.default_rng(7).integers(0, 1 << 63, (2, hashes), np.uint64) * np.uint64(2) + np.uint64(1)
    salts[0], factors[0] = 0, 1  # the names' own hashes are the first

    @F.arrow_udf("array<long>")
    def of(names: pa.Array) -> pa.Array:
        values, ends = names.flatten().to_numpy().view(np.uint64), np.cumsum(names.value_lengths().to_numpy())
        if not len(names):
            return pa.array([], pa.list_(pa.int64()))
        starts, buckets = np.concatenate([[0], ends[:-1]]), []
        for first in range(0, hashes - band_rows + 1, band_rows):
            bucket = np.full(len(names), first, np.uint64)
            for salt, factor in zip(salts[first:first + band_rows], factors[first:first + band_rows]):
                least = np.minimum.reduceat(((values ^ salt) * factor).view(np.int64), starts)
                bucket = (bucket ^ least.view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
                bucket ^= bucket >> np.uint64(29)
            buckets.append(bucket.view(np.int64))
        flat = np.stack(buckets, axis=1)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1) * flat.shape[1], pa.int32()), pa.array(flat.ravel()))

    return of


def band_buckets(tables: DataFrame, hashes: int = HASHES, band_rows: int = BAND_ROWS) -> DataFrame:
    """``(tid, bucket)``: the buckets in which each table's ``names`` meet similar ones."""
    hashed = F.transform("names", lambda name: F.xxhash64(F.lit(0), name))
    return tables.select("tid", F.explode(_bands(hashes, band_rows)(hashed)).alias("bucket"))


def _similar_links(tables: DataFrame, similarity: float, hashes: int, band_rows: int) -> DataFrame:
    """Links ``(tid, root)`` that connect tables whose column-name sets are at least ``similarity`` alike.

    MinHash signatures are cut into bands; tables sharing a band's values
    share a bucket. All members of a bucket are compared by the exact Jaccard
    similarity of their name sets. Buckets of over :data:`BUCKET_SETS` tables
    are cut into parts that are paired up, so any two members still meet, and
    only links that join groups are kept, never all pairs. Name sets should be
    distinct.
    """
    # A set is at most as like another as it is to itself with one name more, so small sets are like no other.
    able = tables.where((F.size("names") + 1) * similarity <= F.size("names"))
    bands = cut_lineage(band_buckets(able, hashes, band_rows))
    shared = bands.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    parts = F.when(F.col("n") <= BUCKET_SETS, 1).otherwise(F.ceil(F.col("n") / (BUCKET_SETS / 2))).cast("int")
    part = F.pmod(F.xxhash64(F.lit(7), "tid"), parts).cast("int")
    meet = F.transform(F.sequence(F.lit(0), parts - 1), lambda j: F.xxhash64("bucket", F.least(j, part), F.greatest(j, part)))
    rows = bands.join(shared, "bucket").select("tid", F.explode(meet).alias("bucket")).join(tables.select("tid", "names"), "tid")
    sorted_rows = rows.select("bucket", "tid", "names").repartition("bucket").sortWithinPartitions("bucket")
    return sorted_rows.mapInPandas(_joining_links(similarity), "tid long, root long").distinct()


def _components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Connected components: ``(tid, component)`` with the smallest tid of each component.

    Labels start as each node's own id and repeatedly take the smallest label
    among neighbours until nothing changes; every round is materialized.
    """
    edges = cut_lineage(links.select(F.col("tid").alias("a"), F.col("root").alias("b")).unionByName(
        links.select(F.col("root").alias("a"), F.col("tid").alias("b"))
    ))
    labels = cut_lineage(nodes.select("tid", F.col("tid").alias("label")))
    while True:
        offered = edges.join(labels, edges.b == labels.tid).select(F.col("a").alias("tid"), "label")
        updated = cut_lineage(labels.unionByName(offered).groupBy("tid").agg(F.min("label").alias("label")))
        changed = updated.join(labels.withColumnRenamed("label", "old"), "tid").where(F.col("label") != F.col("old")).count()
        labels = updated
        if changed == 0:
            return labels.withColumnRenamed("label", "component")


def catalog_column_clustering(
    catalog: Catalog, similarity: float = 0.8, hashes: int = HASHES, band_rows: int = BAND_ROWS
) -> DataFrame:
    """Group similar tables across databases by their column names and types.

    Tables whose column-name sets (ignoring case and trailing spaces) are at
    least ``similarity`` alike by Jaccard similarity, directly or through other
    tables, form a cluster: copies and replicas that gained or lost columns.
    Within a cluster, ``name_set`` separates exact column lists and
    ``copy_group`` tables whose names and types all agree; a cluster with
    several copy groups holds drifted replicas. Pairs are found by MinHash: with
    the default bands, about 0.3% of the pairs that are just 0.8 alike don't
    meet, and fewer of those more alike; of the pairs that are 0.4 alike, 2% do.
    Each table's columns are
    gathered into one array, bounded by the table's width.

    One row per catalog object with at least one column.
    """
    tables = cut_lineage(_table_columns(catalog))
    sets = cut_lineage(tables.groupBy("names").agg(F.min("tid").alias("tid")))
    links = _similar_links(sets, similarity, hashes, band_rows)
    comps = sets.join(_components(sets.select("tid"), links), "tid").select("names", "component")
    labeled = tables.join(comps, "names").select(
        *DB, "object_id", "column_count",
        F.col("component").alias("cluster_id"),
        F.xxhash64(F.array_join("names", ",")).alias("name_set"),
        F.xxhash64(F.array_join("typed", ",")).alias("copy_group"),
    )
    clusters = labeled.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("cluster_tables"),
        F.count_distinct("copy_group").alias("cluster_variants"),
        F.count_distinct(*DB).alias("cluster_databases"),
    )
    objects = catalog.objects.select(*DB, "object_id", "schema_id", F.col("name").alias("ObjectName"), F.col("type").alias("ObjectType"))
    schemas = catalog.schemas.select(*DB, "schema_id", F.col("name").alias("SchemaName"))
    return (
        labeled.join(clusters, "cluster_id")
        .join(objects, DB + ["object_id"], "left")
        .join(schemas, DB + ["schema_id"], "left")
        .select(
            F.col("server_name").alias("ServerName"), F.col("database_id").alias("DatabaseId"),
            F.col("object_id").alias("ObjectId"), "SchemaName", "ObjectName", "ObjectType", "column_count",
            "cluster_id", "name_set", "copy_group", "cluster_tables", "cluster_variants", "cluster_databases",
            (F.col("cluster_variants") > 1).alias("drifted"),
        )
    )
