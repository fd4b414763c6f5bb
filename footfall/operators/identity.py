"""Identity resolution across devices and signed-in accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.schema import ACCOUNT, DEVICE
from footfall.sources.scratch import materialize


def stitch_identities(events: DataFrame) -> DataFrame:
    """Return one row per device with its ``person_id`` and that person's device and account counts.

    A person is a connected component of devices and accounts, linked by events that carry both
    ids. The smallest device id becomes the ``person_id``. Null and empty ids create no links.
    """
    links = materialize(
        events.filter(F.col(DEVICE) != "")
        .select(DEVICE, F.nullif(ACCOUNT, F.lit("")).alias(ACCOUNT))
        .distinct()
    )
    # Represent each account by one of its devices to get a much smaller, device-only graph.
    representatives = materialize(
        links.dropna().groupBy(ACCOUNT).agg(F.min(DEVICE).alias("home"))
    )
    labels = connected_components(
        links.join(representatives, ACCOUNT).select(DEVICE, "home")
    )

    devices = materialize(
        links.select(DEVICE, F.lit(0).alias("accounts"))
        .union(representatives.select("home", F.lit(1)))
        .groupBy(DEVICE)
        .agg(F.sum("accounts").alias("accounts"))
        .join(labels.withColumnRenamed("node", DEVICE), DEVICE, "left")
        .withColumn("label", F.coalesce("label", DEVICE))
    )
    people = materialize(
        devices.groupBy("label").agg(
            F.min(DEVICE).alias("person_id"),
            F.count("*").alias("device_count"),
            F.sum("accounts").alias("account_count"),
        )
    )
    return devices.join(people, "label").drop("label", "accounts")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-isolated ``node`` to a ``label``, a representative node of its component.

    ``edges`` has two columns and is undirected. Each iteration labels every node with the node of
    minimum hash among itself and its neighbours, then contracts nodes that share a label. Rehashing
    contracts any chain in a logarithmic number of iterations (Bögeholz, Brand and
    Todor, "In-database connected component analysis", ICDE 2020). A high-degree node needs only a
    minimum, which is partially aggregated before the shuffle, and joins between materialized
    tables, whose skewed partitions Spark can split.
    """
    edges = edges.toDF("a", "b")
    is_not_self_loop = F.col("a") != F.col("b")
    edges = materialize(edges.filter(is_not_self_loop))
    label_history = []
    while not edges.isEmpty():
        # Each seed is used for two iterations, enough to fully contract a star graph of any size.
        labels = materialize(
            _label_by_min_neighbour(edges, seed=len(label_history) // 2)
        )
        label_history.append(labels)
        contracted = _relabel(_relabel(edges, "a", labels), "b", labels).filter(
            is_not_self_loop
        )
        edges = materialize(
            contracted.select(F.least("a", "b"), F.greatest("a", "b"))
            .toDF("a", "b")
            .distinct()
        )

    result = label_history.pop() if label_history else edges.toDF("node", "label")
    for labels in reversed(label_history):
        result = _relabel(labels, "label", result)
    return result


def _label_by_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the node of minimum hash among itself and its neighbours."""
    hashed = [
        F.struct(F.xxhash64(F.lit(seed), col), F.col(col).alias("id"))
        for col in ("a", "b")
    ]
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), F.least(*hashed).alias("choice")
        )
        .groupBy("node")
        .agg(F.min("choice")["id"].alias("label"))
    )


def _relabel(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``node_col`` with their labels, leaving unlabelled nodes unchanged."""
    return (
        df.join(labels.toDF(node_col, "new_label"), node_col, "left")
        .withColumn(node_col, F.coalesce("new_label", node_col))
        .select(*df.columns)
    )
