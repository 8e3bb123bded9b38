"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration maps every node to a representative, the node with the lowest hash among itself and
its neighbours, and merges nodes that share one. With a new hash seed per iteration, a constant
fraction of the nodes is expected to be eliminated, so even a long chain needs only a logarithmic
number of iterations, each on a smaller graph. Only aggregations and equi-joins are used: adjacency
lists are never collected.
"""

from pyspark.sql import DataFrame

from rollbook.functions.columns import alias_columns
from rollbook.operators.skew import skew_join_aggregate
from rollbook.sources.tables import materialize


def _materialize_graph(edges: DataFrame) -> DataFrame:
    """Drop duplicate edges and self-loops, and materialize so executor loss costs one iteration."""
    canonical_edges = edges.where("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(canonical_edges.distinct(), "graph")


def _choose_representatives(graph: DataFrame, iteration: int) -> DataFrame:
    return (
        graph.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, near)")
        .groupBy("node")
        .agg(*alias_columns(name=f"min_by(near, xxhash64({iteration}, near))"))
    )


def _contract_graph(graph: DataFrame, representatives: DataFrame) -> DataFrame:
    a_mapped = skew_join_aggregate(
        graph.selectExpr("a AS node", "b"), representatives, ["node"]
    )
    both_mapped = skew_join_aggregate(
        a_mapped.selectExpr("name AS a", "b AS node"), representatives, ["node"]
    )
    return both_mapped.selectExpr("a", "name AS b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` with an edge ``(a, b)`` to another node to its ``component`` (a member's id)."""
    graph = _materialize_graph(edges)
    mappings = []
    while not graph.isEmpty():
        mappings.append(_choose_representatives(graph, len(mappings)))
        graph = _materialize_graph(_contract_graph(graph, mappings[-1]))

    # Compose the mappings in reverse, from the smallest graph, so the largest is joined only once.
    components = graph.selectExpr("a AS node", "b AS component")
    for representatives in reversed(mappings):
        component_lookup = components.withColumnRenamed("node", "name")
        components = representatives.join(component_lookup, "name", "left").selectExpr(
            "node", "coalesce(component, name) AS component"
        )
    return components
