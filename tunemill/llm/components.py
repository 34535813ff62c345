"""Connected components over an edge list of integer ids."""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.graph.identity import connected_components
from tunemill.sources.workspace import Workspace

LINKS_PER_TASK = 500_000


def find_id_components(
    links: DataFrame, workspace: Workspace, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` in the two-column edge list ``links`` to its ``root``, the component's minimum id.

    Each task first contracts its bucket of edges into star graphs with the same connectivity. This shortens paths, so
    the distributed connected components algorithm needs fewer iterations.
    """
    edges, metrics = workspace.materialize_measured(
        links.toDF("node", "root").distinct(), links=F.count("*")
    )
    bucket = F.pmod(
        F.xxhash64("node", "root"),
        F.lit(max(1, ceil(metrics["links"] / links_per_task))),
    )
    star_edges = (
        edges.withColumn("share", bucket)
        .groupBy("share")
        .applyInArrow(_to_star_edges, "node long, root long")
    )
    return connected_components(star_edges, workspace)


def with_root(df: DataFrame, components: DataFrame, root_col: str) -> DataFrame:
    """Add ``root_col`` with the minimum id in each ``doc_id``'s component, defaulting to the ``doc_id`` itself."""
    return df.join(components.toDF("doc_id", root_col), "doc_id", "left").withColumn(
        root_col, F.coalesce(root_col, "doc_id")
    )


def _to_star_edges(links: pa.Table) -> pa.Table:
    ids, endpoints = np.unique(
        np.concatenate([links["node"].to_numpy(), links["root"].to_numpy()]),
        return_inverse=True,
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(ids))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    return pa.table({"node": ids, "root": ids[parent]})
