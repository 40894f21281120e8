"""Connected components over entity links, as alternating large-star and
small-star rounds (Kiveris et al., "Connected Components in MapReduce and
Beyond", SoCC 2014).

Links are given as ``(group, node)`` memberships: nodes sharing a group are
connected. Instead of emitting every pair inside a group (quadratic for a
large group), each member is linked to the group's smallest node, which keeps
the same components with one edge per membership. Every round is a few
aggregations and joins; its edges are written to the checkpoint folder so the
lineage stays short and a lost executor only repeats the current round.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from autostar.operators.keys import join_per_key
from autostar.sources.storage import delete_path, new_work_path


def star_edges(memberships: DataFrame) -> DataFrame:
    """``(group, node)`` pairs to edges ``(node, smallest node of the group)``."""
    pairs = memberships.where(F.col("group").isNotNull() & F.col("node").isNotNull()).distinct()
    hubs = pairs.groupBy("group").agg(F.min("node").alias("hub"))
    return (
        join_per_key(pairs, hubs, "group")
        .where(F.col("node") != F.col("hub"))
        .select(F.col("node").alias("u"), F.col("hub").alias("v"))
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _min_neighbour(adj: DataFrame) -> DataFrame:
    """``u -> m(u)``: the smallest of ``u`` and its neighbours."""
    return adj.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    adj = _both_ways(edges)
    m = _min_neighbour(adj)
    return (
        adj.where(F.col("v") > F.col("u"))
        .join(m, "u")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    adj = _both_ways(edges).where(F.col("v") <= F.col("u"))
    m = _min_neighbour(adj)
    neighbours = adj.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    centres = m.select("u", F.col("m").alias("v"))
    return neighbours.unionByName(centres).where(F.col("u") != F.col("v")).distinct()


def _write_with_signature(edges: DataFrame, path: str) -> tuple[int, int]:
    """Write the edges and return their (count, xor of hashes), observed while
    writing so no second pass is needed."""
    obs = Observation(f"edges_{uuid.uuid4().hex}")
    edges.observe(obs, F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("h")).write.parquet(path)
    metrics = obs.get
    return int(metrics["n"]), int(metrics["h"] or 0)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)`` where component is the smallest node it connects to.

    ``nodes`` has a ``node`` column (every node, linked or not); ``edges`` has
    ``u`` and ``v``. Nodes compare by their natural order (code points for text).
    """
    spark = nodes.sparkSession
    path = new_work_path(spark, "components")
    signature = _write_with_signature(edges.select("u", "v").where(F.col("u") != F.col("v")), path)
    current = spark.read.parquet(path)
    paths = [path]
    try:
        while True:
            nxt = _small_star(_large_star(current))
            path = new_work_path(spark, "components")
            new_signature = _write_with_signature(nxt, path)
            paths.append(path)
            current = spark.read.parquet(path)
            delete_path(spark, paths.pop(0))
            if new_signature == signature:
                break
            signature = new_signature
        # At convergence every component is a star around its smallest node.
        parent = current.groupBy("u").agg(F.min("v").alias("c"))
        resolved = nodes.select("node").distinct().join(parent, F.col("node") == F.col("u"), "left")
        result = resolved.select("node", F.least(F.coalesce("c", "node"), F.col("node")).alias("component"))
        out = new_work_path(spark, "components-result")
        result.write.parquet(out)
        return spark.read.parquet(out)
    finally:
        for p in paths:
            delete_path(spark, p)


def with_component_size(components: DataFrame) -> DataFrame:
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return join_per_key(components, sizes, "component")


def vehicle_owner_network(source: DataFrame) -> DataFrame:
    """Households connected by vehicles seen under both; component named by its smallest id."""
    members = source.select(F.col("vin").alias("group"), F.col("household_id").alias("node"))
    nodes = source.where(F.col("household_id").isNotNull()).select(F.col("household_id").alias("node"))
    comps = with_component_size(connected_components(nodes, star_edges(members)))
    return comps.select(
        F.col("node").alias("household_id"),
        F.col("component").alias("component_id"),
        F.col("size").cast("bigint").alias("component_size"),
    )


def owner_identity_clusters(source: DataFrame) -> DataFrame:
    """Person ids linked by a shared phone or a shared e-mail (trimmed, lower case)."""
    rows = source.where(F.col("persistent_id").isNotNull())
    email = F.lower(F.regexp_replace("email", r"^\s+|\s+$", ""))
    members = rows.select(F.concat(F.lit("p:"), F.col("phone")).alias("group"), F.col("persistent_id").alias("node"))
    members = members.unionByName(
        rows.select(F.concat(F.lit("e:"), email).alias("group"), F.col("persistent_id").alias("node"))
    )
    nodes = rows.select(F.col("persistent_id").alias("node"))
    comps = with_component_size(connected_components(nodes, star_edges(members)))
    return comps.select(
        F.col("node").alias("persistent_id"),
        F.col("component").alias("cluster_id"),
        F.col("size").cast("bigint").alias("cluster_size"),
    )


# Expected-result SQL (DuckDB) over a view named vehicle_records: group members
# linked to the group's smallest member, then the transitive closure by a
# recursive query (quadratic in component size, so for checking small tables).
VEHICLE_OWNER_NETWORK_SQL = """
WITH RECURSIVE
nodes AS (SELECT DISTINCT household_id AS n FROM vehicle_records WHERE household_id IS NOT NULL),
m AS (SELECT DISTINCT vin, household_id FROM vehicle_records WHERE vin IS NOT NULL AND household_id IS NOT NULL),
hub AS (SELECT household_id AS n, min(household_id) OVER (PARTITION BY vin) AS h FROM m),
edges AS (SELECT DISTINCT n AS a, h AS b FROM hub WHERE n <> h UNION SELECT DISTINCT h, n FROM hub WHERE n <> h),
reach(n, r) AS (SELECT n, n FROM nodes UNION SELECT reach.n, edges.b FROM reach JOIN edges ON reach.r = edges.a),
comp AS (SELECT n, min(r) AS c FROM reach GROUP BY n)
SELECT n AS household_id, c AS component_id, CAST(count(*) OVER (PARTITION BY c) AS BIGINT) AS component_size FROM comp
"""

OWNER_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE
rows AS (SELECT persistent_id AS n, phone, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS em
         FROM vehicle_records WHERE persistent_id IS NOT NULL),
nodes AS (SELECT DISTINCT n FROM rows),
m AS (SELECT DISTINCT 'p:' || phone AS g, n FROM rows WHERE phone IS NOT NULL
      UNION SELECT DISTINCT 'e:' || em AS g, n FROM rows WHERE em IS NOT NULL),
hub AS (SELECT n, min(n) OVER (PARTITION BY g) AS h FROM m),
edges AS (SELECT DISTINCT n AS a, h AS b FROM hub WHERE n <> h UNION SELECT DISTINCT h, n FROM hub WHERE n <> h),
reach(n, r) AS (SELECT n, n FROM nodes UNION SELECT reach.n, edges.b FROM reach JOIN edges ON reach.r = edges.a),
comp AS (SELECT n, min(r) AS c FROM reach GROUP BY n)
SELECT n AS persistent_id, c AS cluster_id, CAST(count(*) OVER (PARTITION BY c) AS BIGINT) AS cluster_size FROM comp
"""
