"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration merges every node into the neighbour with the smallest hash, which shrinks any graph,
including long chains, by a constant factor.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from firstlight.operators.skew import LookupTable
from firstlight.workspace import materialize, scratch_space


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with a ``component``, the ID of one member.

    Iterates until no edges remain. Intermediate tables are deleted once the result is persisted.
    """
    with scratch_space(edges.sparkSession) as persist_result:
        edges = materialize(edges.select("a", "b"))
        mappings: list[LookupTable] = []
        while not mappings or not edges.isEmpty():
            mappings.append(LookupTable(_choose_leaders(edges, len(mappings))))
            contracted = _relabel(
                _relabel(edges, "a", mappings[-1], "b"), "b", mappings[-1], "a"
            )
            remaining_edges = contracted.filter(col("a") != col("b")).select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            )
            edges = materialize(remaining_edges.distinct())
        labels = mappings.pop()
        while len(mappings) > 1:
            labels = LookupTable(
                _relabel(mappings.pop().rows, "component", labels, "node")
            )
        if not mappings:
            return persist_result(labels.rows)
        return persist_result(_relabel(mappings[0].rows, "component", labels, "node"))


def _node_priority(node_col: str, iteration: int) -> Column:
    """Return the priority used to rank a node in the given iteration.

    A star graph contracts in two iterations if priorities are stable, so the hash is reseeded every
    second iteration. Initially all priorities are equal and the smallest node becomes the leader,
    which is sufficient for most graphs.
    """
    return xxhash64(lit(iteration // 2), node_col) if iteration > 1 else lit(0)


def _choose_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    candidates = [
        struct(
            _node_priority(endpoint, iteration).alias("draw"),
            col(endpoint).alias("leader"),
        )
        for endpoint in ("a", "b")
    ]
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), least(*candidates).alias("ticket")
        )
        .groupBy("node")
        .agg(F.min("ticket")["leader"].alias("component"))
    )


def _relabel(
    df: DataFrame, node_col: str, labels: LookupTable, other_col: str
) -> DataFrame:
    """Replace each node in ``node_col`` with its component from ``labels``, if it has one."""
    pairs = df.select(col(node_col).alias("node"), col(other_col).alias("other"))
    joined = labels.join(pairs, ["node"], "left", salt_by=["other"])
    relabelled = {node_col: coalesce("component", "node"), other_col: col("other")}
    return joined.select(*(relabelled[name].alias(name) for name in df.columns))
