"""Client entity resolution: connected components over shared documents or names.

Nodes are the distinct (document, name) pairs of the client rows, where the
document keeps only ASCII digits and the name is trimmed and lower-cased.  Two
nodes belong to one entity when a chain of shared documents or shared names
links them.  Each node becomes an edge between a document vertex and a name
vertex; vertex labels are chosen so that the smallest label of a component is
its answer: a document vertex is labelled by the document (digits only), a
name vertex by ``'~'`` followed by the name, and ``'~'`` sorts after every
digit.

Components are found with the alternating large-star / small-star method of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014),
written as joins and grouped minimums, so no vertex's neighbour list is ever
collected.  It converges in O(log^2 n) rounds whatever the chain length.
Lineage is cut each round with a checkpoint in the session's checkpoint
folder, which survives the loss of an executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ROUNDS = 200


def client_nodes(clientes: DataFrame) -> DataFrame:
    """Distinct (document, name) nodes; rows with neither are left out."""
    digits = F.regexp_replace(F.col("identificacion"), r"[^0-9]", "")
    name = F.lower(F.trim(F.col("nombre")))
    nodes = clientes.select(
        F.when(digits != "", digits).alias("document"),
        F.when(name != "", name).alias("name"))
    return nodes.where(F.col("document").isNotNull() | F.col("name").isNotNull()).distinct()


def _min_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()
    m = _min_neighbour(both).withColumn("m", F.least("m", "u"))
    return (both.where(F.col("v") > F.col("u")).join(m, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where(
        F.col("u") != F.col("v")).distinct()
    m = _min_neighbour(oriented).withColumn("m", F.least("m", "u"))
    moved = oriented.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    centre = m.select("u", F.col("m").alias("v"))
    return moved.unionByName(centre).where(F.col("u") != F.col("v")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")).first()
    return (row["n"], row["h"])


def connected_labels(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Map every vertex of an undirected edge list ``(u, v)`` to its component's smallest vertex.

    Returns ``(vertex, label)``.  Self-loops mark isolated vertices.
    """
    vertices = edges.select(F.col("u").alias("vertex")).unionByName(
        edges.select(F.col("v").alias("vertex"))).distinct()
    current = edges.where(F.col("u") != F.col("v")).select("u", "v").distinct().checkpoint()
    previous = None
    for _ in range(max_rounds):
        current = _small_star(_large_star(current)).checkpoint()
        fp = _fingerprint(current)
        if fp == previous:
            break
        previous = fp
    else:
        raise RuntimeError("connected components did not converge")
    # After convergence every edge points from a vertex to its component's minimum.
    labels = current.groupBy(F.col("u").alias("vertex")).agg(F.min("v").alias("label"))
    return (vertices.join(labels, "vertex", "left")
            .select("vertex", F.coalesce(F.least("label", "vertex"), F.col("vertex")).alias("label")))


def resolve_client_entities(clientes: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Each (document, name) node with its entity: the component's smallest document,
    or ``'~'`` plus its smallest name when it has no document."""
    nodes = client_nodes(clientes).checkpoint()
    doc_v = F.col("document")
    name_v = F.concat(F.lit("~"), F.col("name"))
    edges = nodes.select(F.coalesce(doc_v, name_v).alias("u"), F.coalesce(name_v, doc_v).alias("v"))
    labels = connected_labels(edges, max_rounds)
    keyed = nodes.withColumn("_vertex", F.coalesce(doc_v, name_v))
    return (keyed.join(labels, keyed["_vertex"] == labels["vertex"], "inner")
            .select("document", "name", F.col("label").alias("entity")))
