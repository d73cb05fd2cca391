"""Find cliques of pairwise similar sets in large near-duplicate clusters, in linear time.

Jaccard distance (1 - similarity) is a metric. By the triangle inequality, two sets within half the
maximum distance of a centroid are within that maximum of each other, so the pair need not be compared.
A cluster's centroid consists of the shingles found in a majority of its sampled sets; for edited copies
of one text, this recovers the original. A poor centroid shrinks the clique but never adds false positives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetframe.llm.batches import repartition_and_sort, groups, map_batches
from fleetframe.llm.frames import checkpoint_and_cleanup
from fleetframe.llm.shingles import deserialize_shingle_sets
from fleetframe.operators.skew import hot_join
from fleetframe.session import setting

_BATCH_BYTES = 8 << 20


def find_clique_members(clusters: DataFrame, threshold: float) -> DataFrame:
    """Return checkpointed (``id``, ``clique``) rows where every pair in a clique meets the similarity ``threshold``.

    ``clusters`` has one row per set: its ``id``, serialized ``shingles``, cluster id (``crowd``), and whether
    it belongs to the cluster's bounded sample (``sampled``). The clique id is the cluster id.
    """

    def compute_centroids(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in groups(batches, ["crowd"]):
            shingles, counts = np.unique(
                np.concatenate(deserialize_shingle_sets(batch["shingles"])),
                return_counts=True,
            )
            yield batch["crowd"][:1], [shingles[2 * counts > len(batch)].tobytes()]

    def is_near_centroid(shingles: np.ndarray, centroid: np.ndarray) -> bool:
        overlap = len(np.intersect1d(shingles, centroid, assume_unique=True))
        return overlap / (len(shingles) + len(centroid) - overlap) > (1 + threshold) / 2

    def filter_near_centroid(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            mask = np.fromiter(
                map(
                    is_near_centroid,
                    deserialize_shingle_sets(batch["shingles"]),
                    deserialize_shingle_sets(batch["centre"]),
                ),
                bool,
            )
            yield batch["id"].filter(mask), batch["crowd"].filter(mask)

    sample = repartition_and_sort(
        clusters.filter("sampled").select("crowd", "shingles"), "crowd"
    )
    centroids = checkpoint_and_cleanup(
        map_batches(sample, compute_centroids, "crowd long, centre binary")
    )
    with setting(
        clusters.sparkSession,
        "spark.sql.execution.arrow.maxBytesPerBatch",
        str(_BATCH_BYTES),
    ):
        return checkpoint_and_cleanup(
            map_batches(
                hot_join(clusters, centroids, ["crowd"]),
                filter_near_centroid,
                "id long, clique long",
            )
        )
