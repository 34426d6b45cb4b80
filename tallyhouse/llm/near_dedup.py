"""Near-duplicate document detection with HyperMinHash.

1. Compute a sketch for each text. Texts with identical shingle sets collapse into one node, so exact duplicates
   add no further cost.
2. Apply LSH banding to the registers. Buckets that share a pivot (their most frequently colliding member) are
   merged into one neighbourhood. The texts of all members are fetched once.
3. Hash-partition each neighbourhood into blocks of bounded size. Within each block, estimate pairwise similarity
   from the sketches, then verify only the nodes with a candidate match against the full shingle sets.
4. If a multi-block neighbourhood still has several connected components, compare the nodes outside its largest
   component with all other nodes, one pair of blocks (a tile) at a time.

Each task returns a spanning forest rather than all matching pairs. Step 3 connects a very large cluster of near
duplicates at a cost linear in its size, and step 4 ensures that blocking does not lose any edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallyhouse.llm import batches, hyperminhash
from tallyhouse.llm.corpus import (
    DOC_KEY,
    select_with_doc_key,
    join_document_text,
    workspace,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.frames import first_per_group
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.session import Materializer, materialize

_TILE_KEY = ["pivot", "low", "high"]
_SKETCH_SCHEMA = "struct<set_digest: binary, n_shingles: bigint, registers: binary>"
# Unit of block size: a document with up to this many shingles has weight 1, and longer ones weigh proportionally more.
_SHINGLES_PER_DOCUMENT = 2000
_EDGES_PER_TASK = 1_000_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Documents match if their shingle sets have a Jaccard similarity of at least ``min_percent``.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. ``block_documents`` limits how many
    documents a task compares at a time and does not affect the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    block_documents: int = 400


def find_near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the document's connected component, and ``kept`` is true if that is the
    document's own id. A text shorter than one shingle is treated as a single shingle. A null or blank text has no
    shingles and matches nothing. Every match is verified against the full shingle sets. The sketches miss about
    1 in 100,000 pairs at the threshold, and far fewer above it.
    """
    grouped_df = _with_group_representative(documents, similarity)
    component_id = F.col("first.doc_id")
    is_representative = component_id.eqNullSafe(F.col("doc_id"))
    return grouped_df.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_representative.alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the first document of each group with its original columns. Duplicate rows are also removed."""
    representative_keys = (
        _with_group_representative(documents, similarity)
        .select("first.*")
        .select(DOC_KEY)
        .distinct()
    )
    keyed_df = select_with_doc_key(documents, F.struct("*").alias("document"))
    return (
        first_per_group(keyed_df, DOC_KEY, DOC_KEY)
        .join(representative_keys, DOC_KEY, "semi")
        .select("document.*")
    )


def _with_group_representative(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    sketch = batches.make_text_udf(
        partial(_compute_sketches, similarity), _SKETCH_SCHEMA
    )(F.col("text"))
    bands = batches.make_text_udf(
        partial(_compute_lsh_bands, similarity), "array<bigint>"
    )(F.col("registers"))
    doc_ref = F.struct(*DOC_KEY, "doc_id")
    with workspace(documents.sparkSession, "near-duplicates") as store:
        sketches = store(
            select_with_doc_key(documents, "doc_id", sketch.alias("sketch")).select(
                *DOC_KEY, "doc_id", "sketch.*"
            )
        )
        distinct_sketches = first_per_group(
            sketches.filter("n_shingles > 0"), ["set_digest"], DOC_KEY
        )
        weight = F.ceil(F.col("n_shingles") / _SHINGLES_PER_DOCUMENT)
        nodes = store(
            distinct_sketches.withColumns(
                {
                    "node": F.monotonically_increasing_id(),
                    "weight": weight,
                    "bands": bands,
                }
            )
        )

        labelled_nodes = _with_component_labels(
            nodes, _find_duplicate_components(nodes, documents, similarity, store)
        )
        representatives = labelled_nodes.groupBy("component").agg(
            F.min(doc_ref).alias("first")
        )
        groups = skew_aware_join(
            labelled_nodes, representatives, ["component"], "inner"
        ).select("set_digest", "first")
        grouped_df = skew_aware_join(sketches, groups, ["set_digest"])
        return materialize(
            grouped_df.select(
                "doc_id", "n_shingles", F.coalesce("first", doc_ref).alias("first")
            ),
            "groups",
        )


def _find_duplicate_components(
    nodes: DataFrame,
    documents: DataFrame,
    similarity: SimilarityConfig,
    store: Materializer,
) -> DataFrame:
    def count_blocks(weight_col: str) -> Column:
        return F.ceil(F.col(weight_col) / similarity.block_documents)

    def find_edges(tiles: DataFrame, candidates: DataFrame) -> DataFrame:
        sketches = candidates.select("node", "n_shingles", "registers")
        texts = candidates.select("node", "text")
        tiles = skew_aware_join(
            tiles.select(*_TILE_KEY, "block", "node", "component"),
            sketches,
            ["node"],
            "inner",
        )
        prefiltered_df = tiles.groupBy(_TILE_KEY).applyInArrow(
            lambda tile: _prefilter_tile(similarity, tile), tiles.schema
        )
        tiles_with_text = prefiltered_df.join(texts, "node").groupBy(_TILE_KEY)
        return store(
            tiles_with_text.applyInArrow(
                lambda tile: _verify_tile(similarity, tile),
                "node bigint, partner bigint",
            )
        )

    members = store(
        _build_neighbourhoods(nodes, store).withColumn("blocks", count_blocks("total"))
    )
    candidates = nodes.join(
        members.groupBy("node").agg(F.max("blocks").alias("blocks")), "node"
    )
    candidates = store(
        join_document_text(candidates, documents).select(
            "node", "blocks", "n_shingles", "registers", "text"
        )
    )
    block_hash = F.xxhash64("pivot", "node")
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    assigned_block = F.array(F.pmod(block_hash, "blocks"))
    block = F.explode(
        F.when(F.col("node") == F.col("pivot"), all_blocks).otherwise(assigned_block)
    )
    intra_block_tiles = members.withColumn("block", block).selectExpr(
        "*", "block low", "block high", "node component"
    )
    components = _compute_connected_components(
        find_edges(intra_block_tiles, candidates)
    )

    multi_block_df = members.filter("blocks > 1")
    if (
        multi_block_df.isEmpty()
        or (
            multi_component_df := store(
                _find_multi_component_neighbourhoods(
                    _with_component_labels(multi_block_df, components)
                )
            )
        ).isEmpty()
    ):
        return components
    # Blocks outside the main component are numbered first and paired with all blocks. Main blocks pair only with those.
    n_outside_blocks = count_blocks("outside")
    n_main_blocks = count_blocks("inside")
    is_outside = F.col("component") != F.col("main")
    block = F.when(is_outside, F.pmod(block_hash, n_outside_blocks)).otherwise(
        n_outside_blocks + F.pmod(block_hash, n_main_blocks)
    )
    other_block = F.explode(
        F.sequence(
            F.lit(0),
            F.when(is_outside, n_outside_blocks + n_main_blocks).otherwise(
                n_outside_blocks
            )
            - 1,
        )
    )
    tiles = multi_component_df.select(
        "*", block.alias("block"), other_block.alias("other")
    )
    cross_block_tiles = tiles.selectExpr(
        "*", "least(block, other) low", "greatest(block, other) high"
    )
    return _compute_connected_components(
        find_edges(cross_block_tiles, candidates.filter("blocks > 1")).union(components)
    )


def _compute_connected_components(edges: DataFrame) -> DataFrame:
    """Compute connected components, first contracting each partition to stars to skip most distributed iterations."""
    num_partitions = edges.count() // _EDGES_PER_TASK + 1
    return connected_components(
        edges.repartition(num_partitions).mapInArrow(_contract_to_stars, edges.schema),
        "node",
        "partner",
    )


def _contract_to_stars(
    edge_batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if not (edge_arrays := [np.column_stack(batch.columns) for batch in edge_batches]):
        return
    nodes, endpoints = np.unique(np.concatenate(edge_arrays), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(-1, 2)
    while len(endpoints := endpoints[roots[endpoints[:, 0]] != roots[endpoints[:, 1]]]):
        np.minimum.at(roots, roots[endpoints].max(axis=1), roots[endpoints].min(axis=1))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    yield pa.record_batch({"node": nodes, "partner": nodes[roots]})


def _build_neighbourhoods(nodes: DataFrame, store: Materializer) -> DataFrame:
    """Return the members of each ``pivot``'s neighbourhood, along with the neighbourhood's ``total`` weight.

    A bucket's pivot is the member whose shared buckets have the largest total size across all bands. Near duplicates
    share many buckets and usually the same pivot, so they are compared once rather than once per band.
    """
    bucket_entries = nodes.select("node", "weight", F.explode("bands").alias("bucket"))
    shared_buckets = bucket_entries.groupBy("bucket").count().filter("count > 1")
    total_bucket_size = F.sum("count").over(Window.partitionBy("node"))
    collisions = store(
        skew_aware_join(bucket_entries, shared_buckets, ["bucket"], "inner").withColumn(
            "company", total_bucket_size
        )
    )
    pivots = collisions.groupBy("bucket").agg(
        F.max(F.struct("company", "node"))["node"].alias("pivot")
    )
    members = (
        skew_aware_join(collisions, pivots, ["bucket"], "inner")
        .select("pivot", "node", "weight")
        .distinct()
    )
    return skew_aware_join(
        members,
        members.groupBy("pivot").agg(F.sum("weight").alias("total")),
        ["pivot"],
        "inner",
    )


def _find_multi_component_neighbourhoods(members: DataFrame) -> DataFrame:
    """Return members of multi-component neighbourhoods, with the weight inside and outside the ``main`` component."""
    component_weights = members.groupBy("pivot", "component").agg(
        F.sum("weight").alias("weight")
    )
    pivot_stats = component_weights.groupBy("pivot").agg(
        F.max(F.struct("weight", "component"))["component"].alias("main"),
        F.max("weight").alias("inside"),
        (F.sum("weight") - F.max("weight")).alias("outside"),
    )
    return skew_aware_join(
        members, pivot_stats.filter("outside > 0"), ["pivot"], "inner"
    )


def _with_component_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _compute_shingle_sets(
    similarity: SimilarityConfig, texts: pa.Array
) -> list[np.ndarray]:
    lowercased = pc.ascii_lower(texts.view(pa.large_string())).view(pa.large_binary())
    return hyperminhash.compute_shingle_sets(lowercased, similarity.shingle_words)


def _decode_registers(serialized: pa.Array) -> np.ndarray:
    return (
        batches.flatten_bytes(serialized)
        .view("<u2")
        .reshape(-1, hyperminhash.NUM_BUCKETS)
    )


def _compute_sketches(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    shingle_sets = _compute_shingle_sets(similarity, texts)
    return batches.struct_array(
        set_digest=list(map(xxh3_128_digest, shingle_sets)),
        n_shingles=list(map(len, shingle_sets)),
        registers=[
            row.tobytes() for row in hyperminhash.sketch(shingle_sets).astype("<u2")
        ],
    )


def _compute_lsh_bands(similarity: SimilarityConfig, sketches: pa.Array) -> pa.Array:
    hashes = hyperminhash.compute_band_hashes(
        _decode_registers(sketches),
        hyperminhash.choose_band_width(similarity.min_percent / 100),
    )
    return batches.list_array(hashes.view(np.int64).ravel(), np.full(*hashes.shape))


def _iter_candidate_pairs(
    similarity: SimilarityConfig, tile: pa.Table, labels: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row index with its candidate matches among later rows, skipping those that currently share its label."""
    registers = _decode_registers(tile["registers"].combine_chunks())
    sizes = tile["n_shingles"].to_numpy()
    blocks = tile["block"].to_numpy()
    is_intra_block = tile["low"][0] == tile["high"][0]
    for row in range(len(tile) - 1):
        should_compare = (labels[row:] != labels[row]) & (
            is_intra_block | (blocks[row:] != blocks[row])
        )
        if len(other_rows := row + np.flatnonzero(should_compare)):
            estimate = hyperminhash.estimate_jaccard(
                registers[row], registers[other_rows], sizes[row], sizes[other_rows]
            )
            if len(
                candidates := other_rows[
                    hyperminhash.may_reach_threshold(
                        *estimate, similarity.min_percent / 100
                    )
                ]
            ):
                yield row, candidates


def _prefilter_tile(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    has_candidate = np.zeros(len(tile), bool)
    for row, candidates in _iter_candidate_pairs(
        similarity, tile, tile["component"].to_numpy()
    ):
        has_candidate[row] = has_candidate[candidates] = True
    return tile.filter(has_candidate)


def _verify_tile(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Return a spanning forest of the tile's verified matches. The pivot is checked first, as it usually matches most rows."""
    tile = tile.take(
        np.argsort(tile["node"].to_numpy() != tile["pivot"].to_numpy(), kind="stable")
    )
    shingle_sets = _compute_shingle_sets(
        similarity, tile["text"].cast(pa.large_binary()).combine_chunks()
    )
    sizes = tile["n_shingles"].to_numpy()
    initial_labels = tile["component"].to_numpy()
    labels = initial_labels.copy()
    for row, candidates in _iter_candidate_pairs(similarity, tile, labels):
        for candidate in candidates:
            if labels[candidate] != labels[row]:
                merged = np.sort(
                    np.concatenate([shingle_sets[row], shingle_sets[candidate]]),
                    kind="stable",
                )
                intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
                if 100 * intersection_size >= similarity.min_percent * (
                    sizes[row] + sizes[candidate] - intersection_size
                ):
                    min_label, max_label = sorted(labels[[row, candidate]])
                    labels[labels == max_label] = min_label
    return pa.table({"node": initial_labels, "partner": labels}).filter(
        labels != initial_labels
    )
