"""Near-duplicate document detection with locality-sensitive hashing (LSH).

Documents with identical shingle sets collapse into one node. Nodes whose HyperMinHash sketches
match in a band of registers share a bucket, and any two nodes in a bucket are a candidate pair.
Pairs are prefiltered on their sketches, then verified on the full sets. Two passes avoid
materializing all pairs in a bucket:

1. Compare every member with the bucket's leader, its most central member. This connects most
   duplicate clusters in linear time.
2. Compare members that are still in different components within tasks, in bounded-size tiles that
   emit only edges. Each pair is verified only in its first matching band.

With 42 bands of 6 registers, about three in a million pairs at a similarity of 0.8 share no bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from reelwise.functions.draws import hash_bucket
from reelwise.llm import hyperminhash
from reelwise.llm.batches import (
    Batches,
    Columns,
    add_columns,
    concat_bytes,
    map_batches,
    slice_batches,
)
from reelwise.llm.components import EDGE_SCHEMA, connected_components, relabel
from reelwise.llm.hyperminhash import BUCKETS, REGISTER, is_similar, shingle_sets
from reelwise.llm.tables import (
    ROW_KEY,
    isolate_unused_columns,
    materialize,
    with_row_key,
)
from reelwise.operators.joins import filter_by_keys, skew_join
from reelwise.workspace import checkpointed

_SKETCH_SCHEMA = pa.schema(
    {"n_shingles": pa.int64(), "digest": pa.binary(), "registers": pa.binary()}
)
_TILE_KEY = ["bucket", "first_block", "last_block"]
# Six standard deviations of the estimate at a similarity of 0.8.
_ESTIMATE_MARGIN = 0.15


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Reduce ``band_registers`` when lowering ``min_percent``. ``block_members`` bounds the tile size
    and does not affect the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    band_registers: int = 6
    block_members: int = 1024

    @property
    def bands(self) -> int:
        return BUCKETS // self.band_registers

    def is_plausible(
        self, register_matches: np.ndarray, *sizes: np.ndarray
    ) -> np.ndarray:
        """Return which pairs could meet the threshold, given register matches and both set sizes."""
        estimates = hyperminhash.estimate_similarity(
            register_matches.sum(axis=1), *sizes
        )
        passes_size_filter = 100 * np.minimum(*sizes) >= self.min_percent * np.maximum(
            *sizes
        )
        return passes_size_filter & (
            estimates >= self.min_percent / 100 - _ESTIMATE_MARGIN
        )


def group_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and ``kept`` is true
    when it equals the row's ``doc_id``. A text that is null or has no words matches nothing. Rows
    are matched on their own text, so rows sharing an ID may get different results, while identical
    rows get the same result. Null IDs sort last. Other columns are ignored.
    """
    representative_id = col("keeper.doc_id")
    return _assign_representatives(docs, settings).select(
        "doc_id",
        "n_shingles",
        representative_id.alias("component_id"),
        representative_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep one full row per ``group_near_duplicates`` cluster, choosing the smallest ``doc_id``."""
    narrow_df, restore_columns = isolate_unused_columns(docs, "doc_id", "text")
    representatives = (
        _assign_representatives(narrow_df, settings)
        .select("keeper.*")
        .select(*ROW_KEY)
        .distinct()
    )
    return restore_columns(
        with_row_key(narrow_df).dropDuplicates(ROW_KEY).join(representatives, ROW_KEY)
    )


def _assign_representatives(docs: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``keeper`` (the representative's ID and key) per row."""
    texts = with_row_key(docs.select("doc_id", "text"))
    sketches = materialize(_sketch_texts(texts, settings), "sketches")
    row_identity = struct(isnull("doc_id").alias("has_no_id"), "doc_id", *ROW_KEY)
    nodes = materialize(
        sketches.where("n_shingles > 0")
        .groupBy("digest", "n_shingles", "registers")
        .agg(F.min(row_identity).alias("keeper"))
        .withColumn("node", monotonically_increasing_id()),
        "nodes",
    )
    members = _assign_lsh_buckets(nodes, settings)
    candidates = _fetch_candidates(
        texts, nodes.join(members.select("node"), "node", "left_semi")
    )

    leader_components = connected_components(
        _find_edges_to_leaders(members, candidates, settings)
    )
    tile_components = connected_components(
        _find_edges_in_tiles(members, leader_components, candidates, settings)
    )
    assignments = nodes.select("digest", "keeper", col("node").alias("component"))
    assignments = relabel(
        relabel(assignments, "component", leader_components),
        "component",
        tile_components,
    )
    representatives = assignments.groupBy("component").agg(
        F.min("keeper").alias("keeper")
    )
    representatives_by_digest = skew_join(
        assignments.drop("keeper"), representatives, ["component"]
    )
    return skew_join(sketches, representatives_by_digest, ["digest"], "left").select(
        "doc_id", "n_shingles", coalesce("keeper", row_identity).alias("keeper")
    )


def _sketch_texts(texts: DataFrame, settings: SimilaritySettings) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        doc_shingles = shingle_sets(batch["text"], settings.shingle_words)
        digests = [xxh3_128_digest(shingles) for shingles in doc_shingles]
        return (
            list(map(len, doc_shingles)),
            digests,
            [row.tobytes() for row in hyperminhash.compute_sketches(doc_shingles)],
        )

    return add_columns(texts, sketch_batch, _SKETCH_SCHEMA, drop=["text"])


def _assign_lsh_buckets(nodes: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Return ``band``, ``bucket``, ``size``, ``node`` and ``leader`` for multi-node buckets."""
    band_bytes = settings.band_registers * REGISTER.itemsize
    registers = substring("registers", col("band") * band_bytes + 1, band_bytes)
    node_buckets = nodes.withColumn(
        "band", explode(lit(list(range(settings.bands))))
    ).select("node", "band", xxhash64("band", registers).alias("bucket"))
    bucket_sizes = (
        node_buckets.groupBy("bucket").agg(count("*").alias("size")).where("size > 1")
    )
    # An original shares more buckets with its edited copies than they share with each other.
    centrality = F.sum("size").over(Window.partitionBy("node")).alias("centrality")
    members = checkpointed(
        skew_join(node_buckets, bucket_sizes, ["bucket"]).select("*", centrality)
    )
    leaders = members.groupBy("bucket").agg(
        F.max(struct("centrality", "node"))["node"].alias("leader")
    )
    return checkpointed(skew_join(members.drop("centrality"), leaders, ["bucket"]))


def _fetch_candidates(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the sketch and one representative text for each node."""
    candidate_nodes = checkpointed(
        nodes.select("node", "n_shingles", "registers", "keeper.*")
    )
    candidate_texts = filter_by_keys(
        texts.drop("doc_id"), candidate_nodes, ROW_KEY
    ).dropDuplicates(ROW_KEY)
    columns = "node", "n_shingles", "registers", "text"
    return materialize(
        candidate_texts.join(candidate_nodes, ROW_KEY).select(*columns), "candidates"
    )


def _decode_registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(concat_bytes(column)[0], REGISTER).reshape(-1, BUCKETS)


def _find_edges_to_leaders(
    members: DataFrame, candidates: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    def join_node_columns(pairs: DataFrame, *columns: str) -> DataFrame:
        for side in EDGE_SCHEMA.names:
            names = [side, *(f"{side}_{name}" for name in columns)]
            pairs = skew_join(
                pairs, candidates.select("node", *columns).toDF(*names), [side]
            )
        return pairs

    def prefilter_pairs(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            register_matches = _decode_registers(
                batch["left_registers"]
            ) == _decode_registers(batch["right_registers"])
            sizes = (
                batch[f"{side}_n_shingles"].to_numpy() for side in EDGE_SCHEMA.names
            )
            is_plausible = settings.is_plausible(register_matches, *sizes)
            yield batch.select(EDGE_SCHEMA.names).filter(is_plausible).columns

    def verify_pairs(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "left_text", "right_text"):
            texts = batch["left_text"], batch["right_text"]
            pairs = zip(*(shingle_sets(side, settings.shingle_words) for side in texts))
            is_match = [is_similar(*pair, settings.min_percent) for pair in pairs]
            yield batch.select(EDGE_SCHEMA.names).filter(is_match).columns

    pairs = (
        members.where("node != leader")
        .select("node", "leader")
        .distinct()
        .toDF(*EDGE_SCHEMA.names)
    )
    filtered_pairs = map_batches(
        join_node_columns(pairs, "n_shingles", "registers"),
        prefilter_pairs,
        EDGE_SCHEMA,
    )
    # Prefiltering and verifying in a single stage would need two Python workers per core.
    return map_batches(
        join_node_columns(checkpointed(filtered_pairs), "text"),
        verify_pairs,
        EDGE_SCHEMA,
    )


def _assign_tiles(
    members: DataFrame, components: DataFrame, block_size: int
) -> DataFrame:
    """Hash members of unresolved buckets into blocks and replicate them to their block's tiles.

    In large buckets the leader's component gets separate blocks, which are not compared pairwise.
    """
    non_leaders = members.where("size > 2 AND node != leader").withColumn(
        "component", col("node")
    )
    non_leaders = checkpointed(
        relabel(relabel(non_leaders, "component", components), "leader", components)
    )
    is_unmatched = col("component") != col("leader")
    unresolved_buckets = (
        non_leaders.where(is_unmatched)
        .groupBy("bucket")
        .agg(count("*").alias("strays"))
    )

    is_small_bucket = col("size") <= block_size
    n_unmatched_blocks = ceil(col("strays") / block_size)
    n_matched_blocks = ceil((col("size") - 1 - col("strays")) / block_size)
    block = when(
        is_unmatched | is_small_bucket, hash_bucket(n_unmatched_blocks, "node")
    ).otherwise(n_unmatched_blocks + hash_bucket(n_matched_blocks, "node"))
    n_compared_blocks = n_unmatched_blocks + when(
        is_unmatched & ~is_small_bucket, n_matched_blocks
    ).otherwise(0)
    return (
        skew_join(non_leaders, unresolved_buckets, ["bucket"])
        .withColumns(
            {"block": block, "other": explode(sequence(lit(0), n_compared_blocks - 1))}
        )
        .select(
            "bucket",
            least("block", "other").alias("first_block"),
            greatest("block", "other").alias("last_block"),
            "band",
            "block",
            "node",
            "component",
        )
    )


def _find_edges_in_tiles(
    members: DataFrame,
    components: DataFrame,
    candidates: DataFrame,
    settings: SimilaritySettings,
) -> DataFrame:
    """Find edges between components, fetching text only for members that pass the prefilter."""
    tiles = _assign_tiles(members, components, settings.block_members)
    tiles_with_sketches = skew_join(tiles, candidates.drop("text"), ["node"])

    def prefilter_tile(tile: pa.Table) -> pa.Table:
        has_candidate = np.zeros(len(tile), bool)
        for row_index, candidate_indices in _iter_candidate_matches(tile, settings):
            has_candidate[row_index] = has_candidate[candidate_indices] = True
        return tile.filter(has_candidate)

    def verify_tile(tile: pa.Table) -> pa.Table:
        text_batches = (
            batch["text"] for batch in slice_batches(tile.to_batches(), "text")
        )
        doc_shingles = [
            shingles
            for texts in text_batches
            for shingles in shingle_sets(texts, settings.shingle_words)
        ]
        component_ids = tile["component"].to_numpy().copy()
        edges = []
        for row_index, candidate_indices in _iter_candidate_matches(tile, settings):
            for candidate_index in candidate_indices.tolist():
                left, right = component_ids[[row_index, candidate_index]].tolist()
                pair = doc_shingles[row_index], doc_shingles[candidate_index]
                if left != right and is_similar(*pair, settings.min_percent):
                    edges.append({"left": left, "right": right})
                    component_ids[component_ids == right] = left
        return pa.Table.from_pylist(edges, EDGE_SCHEMA)

    filtered_tiles = tiles_with_sketches.groupBy(*_TILE_KEY).applyInArrow(
        prefilter_tile, tiles_with_sketches.schema
    )
    tiles_with_texts = skew_join(
        filtered_tiles, candidates.select("node", "text"), ["node"]
    )
    return tiles_with_texts.groupBy(*_TILE_KEY).applyInArrow(
        verify_tile, from_arrow_schema(EDGE_SCHEMA)
    )


def _iter_candidate_matches(
    tile: pa.Table, settings: SimilaritySettings
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (row index, candidate indices) for the cross-component pairs this tile must verify."""
    registers = _decode_registers(tile["registers"])
    bands, blocks, components, sizes = (
        tile[name].to_numpy() for name in ("band", "block", "component", "n_shingles")
    )
    first_block, last_block = (
        tile[name][0].as_py() for name in ("first_block", "last_block")
    )
    last_block_indices = np.flatnonzero(blocks == last_block)
    for row_index in np.flatnonzero(blocks == first_block).tolist():
        candidate_indices = (
            last_block_indices[row_index + 1 :]
            if first_block == last_block
            else last_block_indices
        )
        candidate_indices = candidate_indices[
            components[candidate_indices] != components[row_index]
        ]
        if not len(candidate_indices):
            continue
        register_matches = registers[candidate_indices] == registers[row_index]
        is_plausible = settings.is_plausible(
            register_matches, sizes[candidate_indices], sizes[row_index]
        )
        if is_plausible.any():
            banded_register_matches = register_matches[
                is_plausible, : settings.bands * settings.band_registers
            ]
            band_matches = banded_register_matches.reshape(
                -1, settings.bands, settings.band_registers
            ).all(axis=2)
            if len(
                to_verify := candidate_indices[is_plausible][
                    band_matches.argmax(axis=1) == bands[row_index]
                ]
            ):
                yield row_index, to_verify
