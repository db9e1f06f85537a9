"""Connected components of a graph stored in a DataFrame.

Uses randomised contraction (Boegeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020). Each node merges into the lowest-hash node in its neighbourhood, the edges
are relabelled with those representatives, and this repeats with a new seed until no edges remain.
The graph never grows, and the expected number of iterations is logarithmic even for long chains.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthspark.operators.skew import KeySalter
from healthspark.session import materialize

EDGES_PER_SHARD = 1_000_000


def label_connected_components(
    nodes: DataFrame,
    column: str,
    edges: DataFrame,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Add ``component``, a representative ID from ``column`` shared by all connected nodes.

    ``edges`` is undirected and has the columns ``a`` and ``b``. A node with more than
    ``edges_per_shard`` edges is salted across several tasks.
    """
    iterations: list[tuple[DataFrame, KeySalter | None]] = []
    while n_edges := (edges := materialize(edges.filter("a != b").distinct())).count():
        merges = _find_merge_targets(edges, seed=len(iterations))
        a_salter, b_salter, target_salter = (
            (
                KeySalter(pairs, [key], edges_per_shard)
                if n_edges > edges_per_shard
                else None
            )
            for pairs, key in ((edges, "a"), (edges, "b"), (merges, "into"))
        )
        iterations.append((merges, target_salter))
        edges = _relabel_nodes(
            _relabel_nodes(edges, "a", merges, a_salter), "b", merges, b_salter
        )
    labelled = nodes.withColumn("component", F.col(column))
    if not iterations:
        return labelled
    # Compose the mappings in reverse, smallest first, so that the full node set is joined only once.
    representatives, _ = iterations.pop()
    for merges, salter in reversed(iterations):
        representatives = _relabel_nodes(merges, "into", representatives, salter)
    return _relabel_nodes(labelled, "component", representatives)


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    a, b = (
        F.struct(F.xxhash64(endpoint, F.lit(seed)), F.col(endpoint).alias("node"))
        for endpoint in "ab"
    )
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), F.least(a, b).alias("best")
        )
        .groupBy("node")
        .agg(F.min("best")["node"].alias("into"))
    )


def _relabel_nodes(
    df: DataFrame, column: str, merges: DataFrame, salter: KeySalter | None = None
) -> DataFrame:
    """Replace each node in ``column`` with its merge target.

    If ``salter`` is given, the join is salted and ``df`` must have exactly two columns.
    """
    new_labels = merges.select(
        F.col("node").alias(column), F.col("into").alias("_new_name")
    )
    if salter:
        (other_column,) = set(df.columns) - {column}
        salted = salter.split(df, other_column)
        joined = salted.join(
            salter.replicate(new_labels), [column, "shard"], "left"
        ).drop("shard")
    else:
        joined = df.join(new_labels, column, "left")
    return joined.withColumn(column, F.coalesce("_new_name", column)).drop("_new_name")
