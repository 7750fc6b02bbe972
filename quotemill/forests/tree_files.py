"""Store forests that are too large to broadcast as compact files that each task reads sequentially."""

from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from quotemill.forests.walk import TREE_ARRAYS, Tree, nodes_to_tree
from quotemill.sources.objects import resolve_filesystem
from quotemill.workspace import materialize


class TreeFiles:
    """An iterable over the trees in ``shards``, usable from any task. Only one shard is in memory at a time."""

    def __init__(self, shards: Sequence[str]):
        self._shards = shards

    def __iter__(self) -> Iterator[Tree]:
        for shard in self._shards:
            filesystem, path = resolve_filesystem(shard)
            with pq.ParquetFile(path, filesystem=filesystem) as file:
                for tree in file.iter_batches(1, use_threads=False):
                    arrays = (
                        np.frombuffer(tree[name][0].as_py(), dtype)
                        for name, dtype in TREE_ARRAYS.items()
                    )
                    yield (*arrays, tree["depth"][0].as_py())


def write_tree_files(
    trees_df: DataFrame, features: Sequence[str], shards: int
) -> TreeFiles:
    """Write one model's trees, sorted by ``tree_id``, to approximately ``shards`` files in shared storage."""

    def serialize_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes in (nodes for batch in batches for nodes in batch["nodes"]):
            *arrays, depth = nodes_to_tree(nodes.values, features)
            yield pa.record_batch(
                [*([array.tobytes()] for array in arrays), [depth]],
                [*TREE_ARRAYS, "depth"],
            )

    sorted_df = trees_df.repartitionByRange(shards, "tree_id").sortWithinPartitions(
        "tree_id"
    )
    schema = ", ".join(f"{name} binary" for name in TREE_ARRAYS) + ", depth bigint"
    return TreeFiles(
        sorted(
            map(
                unquote,
                materialize(
                    sorted_df.mapInArrow(serialize_trees, schema), "shards"
                ).inputFiles(),
            )
        )
    )
