"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020).

In each iteration, every node selects the member of its neighborhood with the lowest hash as its leader,
and edges are remapped to the leaders. This shrinks any graph, even a long path, by a constant
fraction, so the number of iterations is logarithmic. Every step is an aggregation or a join, and
adjacency lists are never collected. Once few edges remain, a single task finishes with union-find.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closequarters.operators.scans import scan_groups
from closequarters.sources.workspace import stage

EDGES_PER_TASK = 200_000


def with_connected_component(
    nodes: DataFrame,
    id_col: str,
    links: DataFrame,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Add a ``component`` label that two nodes share if and only if a path connects them.

    ``links`` is an undirected edge list with two columns of 64-bit node IDs. Duplicates are allowed.
    """
    links = _deduplicate_edges(links)
    contractions = []
    while links.count() > edges_per_task:
        leaders = _select_leaders(links, seed=len(contractions))
        contractions.append(leaders)
        contracted_edges = links.join(leaders.toDF("low", "one"), "low").join(
            leaders.toDF("high", "other"), "high"
        )
        links = _deduplicate_edges(contracted_edges.select("one", "other"))

    remaining_edges = links.withColumn("task", F.lit(0))
    labels = scan_groups(
        remaining_edges,
        ["task"],
        ["low", "high"],
        _union_find,
        "node bigint, component bigint",
    )
    labels = labels.drop("task")
    for leaders in reversed(contractions):
        labels = _join_component_labels(leaders, "leader", labels).drop("leader")
    return _join_component_labels(nodes, id_col, labels)


def with_region(cells: DataFrame) -> DataFrame:
    """Label distinct map cells with their ``region``, a connected component of cells sharing a side or corner."""
    stride = 2**31
    nodes = cells.withColumn("cell_id", F.col("lat_cell") * stride + F.col("lon_cell"))
    # Generate each edge from its lower cell ID by checking the eastern and three northern neighbors.
    neighbor_offsets = nodes.select(
        "cell_id", F.explode(F.lit([1, stride - 1, stride, stride + 1])).alias("step")
    )
    edges = neighbor_offsets.selectExpr(
        "cell_id as one", "cell_id + step as cell_id"
    ).join(nodes, "cell_id", "left_semi")
    return (
        with_connected_component(nodes, "cell_id", edges)
        .drop("cell_id")
        .withColumnRenamed("component", "region")
    )


def _deduplicate_edges(links: DataFrame) -> DataFrame:
    endpoints = links.columns
    normalized_edges = links.select(
        F.least(*endpoints).alias("low"), F.greatest(*endpoints).alias("high")
    )
    return stage(normalized_edges.filter("low < high").distinct())


def _select_leaders(links: DataFrame, seed: int) -> DataFrame:
    # The hash is one-to-one on 64-bit IDs, so there are no ties.
    min_hash_endpoint = f"if(xxhash64({seed}, low) < xxhash64({seed}, high), low, high)"
    return stage(
        links.selectExpr(
            "explode(array(low, high)) as node", f"{min_hash_endpoint} as member"
        )
        .groupBy("node")
        .agg(F.expr(f"min_by(member, xxhash64({seed}, member)) as leader"))
    )


def _join_component_labels(df: DataFrame, id_col: str, labels: DataFrame) -> DataFrame:
    """Left join component labels. An unlabeled node is isolated and forms its own component."""
    joined = df.join(labels.withColumnRenamed("node", id_col), id_col, "left")
    return joined.withColumn("component", F.coalesce("component", id_col))


def _union_find(links: Iterator[tuple]) -> Iterator[tuple]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parent
        return node

    for low, high in links:
        min_root, max_root = sorted((find_root(low), find_root(high)))
        parents[max_root] = min_root
    return ((node, find_root(node)) for node in parents)
