"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Collapse texts with identical shingle sets into one node, so exact duplicates add no further cost.
2. Index each node by every (coordinate, value) pair in its signature. A match requires t collisions, so two matching
   nodes must share a posting list other than the t - 1 longest of either. Joining only on that prefix (prefix
   filtering) keeps common passages out of the join.
3. Compare each node with the representative of each of its posting lists. This connects a large cluster of near
   duplicates with about one comparison per member.
4. Exhaustively merge the posting lists that still span several clusters, comparing only across clusters and in tiles
   of bounded size. This finds every remaining match, and is quadratic in the list length only for near misses.

Every edge is verified against the full shingle sets before it is accepted.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    greatest,
    inline,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from footfall.llm.batches import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    split_batch_by_bytes,
    configure_python_tasks,
)
from footfall.llm.documents import (
    document_key,
    filter_documents_by_key,
    disable_broadcast,
    materialize,
    sanitized_text,
)
from footfall.llm.expressions import index_range
from footfall.llm.minhash import MinHashConfig, meets_jaccard_threshold, skip_merge
from footfall.operators.graphs import connected_components
from footfall.operators.skew import skew_join, repartition_for_explode

# Target nodes per posting-list block. A block holds fewer if their total shingle count exceeds BLOCK_SHINGLES.
BLOCK_NODES = 256
BLOCK_SHINGLES = 2**21

_MAX_BATCH_BYTES = 2**21
_POSTING_LIST_KEYS = ["coordinate", "value"]
_TILE_KEYS = [*_POSTING_LIST_KEYS, "low_block", "high_block"]
_MATCHES_SCHEMA = "coordinate int, value long, low_block int, high_block int, node long, label long, partners array<long>"


def find_near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Texts are ASCII-lowercased and split on ASCII whitespace. ``component_id`` is the smallest id in the row's connected
    component, and rows with that id are kept. Null ids sort last. A text that is null or has no words has no shingles
    and matches nothing. Duplicate rows get the same result. ``block_nodes`` affects only performance.
    """
    groups = _group_duplicates(docs, config, block_nodes)
    is_kept = col("key.doc_id").eqNullSafe(col("keeper.doc_id")).alias("kept")
    return groups.select(
        "key.doc_id", "n_shingles", col("keeper.doc_id").alias("component_id"), is_kept
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep exactly one unchanged row per :func:`find_near_duplicates` component, even if its smallest id repeats."""
    groups = _group_duplicates(docs, config, BLOCK_NODES)
    return filter_documents_by_key(
        docs, groups.filter(col("key") == col("keeper")).select("key").distinct()
    )


def _group_duplicates(
    docs: DataFrame, config: MinHashConfig, block_nodes: int
) -> DataFrame:
    """Return each row's ``key`` and ``n_shingles``, with the key of its component's canonical row as ``keeper``."""
    configure_python_tasks(docs.sparkSession)
    texts = docs.select(document_key(), sanitized_text().alias("text"))
    min_key = min_by("key", struct(isnull("key.doc_id"), "key"))
    with materialize(_compute_signatures(texts, config)) as signatures:
        doc_digests = materialize(signatures.rows.drop("signature")).rows
        by_content = signatures.rows.filter(col("n_shingles") > 0).groupBy(
            "content", "n_shingles"
        )
        nodes = by_content.agg(
            min_key.alias("key"), first("signature").alias("signature")
        )
        nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))

    with nodes, materialize(_find_candidate_nodes(nodes.rows, config)) as shared:
        with materialize(
            _with_shingles(
                nodes.rows.join(disable_broadcast(shared.rows), "node"), texts, config
            )
        ) as candidates:
            components = _find_components(candidates.rows, config, block_nodes)
        labelled = _with_component_labels(
            nodes.rows.select("node", "content", "key"), components
        )
        canonical_keys = skew_join(
            labelled, labelled.groupBy("label").agg(min_key.alias("keeper")), ["label"]
        )
        groups = skew_join(
            doc_digests, canonical_keys.select("content", "keeper"), ["content"], "left"
        )
        return materialize(
            groups.select(
                "key", "n_shingles", coalesce("keeper", "key").alias("keeper")
            )
        ).rows


def _compute_signatures(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    """Compute each row's MinHash ``signature`` and ``content``, a 128-bit digest of its full shingle set."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch_by_bytes(batch["text"], _MAX_BATCH_BYTES):
                shingle_sets = config.shingle_sets(batch["text"][chunk])
                yield pa.record_batch(
                    {
                        "key": batch["key"][chunk],
                        "n_shingles": [len(shingles) for shingles in shingle_sets],
                        "content": [
                            xxhash.xxh3_128_digest(shingles.tobytes())
                            for shingles in shingle_sets
                        ],
                        "signature": pa.array(
                            list(config.signatures(shingle_sets)), pa.list_(pa.int64())
                        ),
                    }
                )

    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(
        hash_batches,
        f"key {key_type}, n_shingles long, content binary, signature array<long>",
    )


def _find_candidate_nodes(nodes: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return the nodes that share enough signature values with other nodes to have a possible match.

    ``shared`` lists the coordinates of those values, rarest value first. ``company`` is the total length of the node's
    shared posting lists, which is highest for the text that the others are variants of.
    """
    postings = nodes.select("node", posexplode("signature").alias(*_POSTING_LIST_KEYS))
    list_sizes = postings.groupBy(*_POSTING_LIST_KEYS).count().filter(col("count") > 1)
    rarest_first = sort_array(collect_list(struct("count", "coordinate")))[
        "coordinate"
    ].alias("shared")
    centrality = F.sum("count").alias("company")
    shared = (
        skew_join(postings, disable_broadcast(list_sizes), _POSTING_LIST_KEYS)
        .groupBy("node")
        .agg(rarest_first, centrality)
    )
    return shared.filter(size("shared") >= config.min_collisions)


def _with_shingles(
    candidates: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Add the full ``shingles`` set. It is larger than the text, so it is recomputed for candidate nodes only."""

    @arrow_udf("binary")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = (
            shingles
            for chunk in split_batch_by_bytes(texts, _MAX_BATCH_BYTES)
            for shingles in config.shingle_sets(texts[chunk])
        )
        return pa.array([shingles.tobytes() for shingles in shingle_sets], pa.binary())

    node_texts = (
        skew_join(texts, disable_broadcast(candidates.select("key", "node")), ["key"])
        .drop("key")
        .dropDuplicates(["node"])
    )
    return (
        candidates.drop("key", "content")
        .join(node_texts, "node")
        .withColumn("shingles", compute_shingles("text"))
        .drop("text")
    )


def _find_components(
    candidates: DataFrame, config: MinHashConfig, block_nodes: int
) -> DataFrame:
    """Return the connected ``component`` of each ``node``."""
    prefix = F.slice("shared", 1, size("shared") - (config.min_collisions - 1))
    entries = transform(
        prefix,
        lambda i: struct(i.alias("coordinate"), col("signature")[i].alias("value")),
    )
    with materialize(
        candidates.select("node", "n_shingles", "company", inline(entries))
    ) as postings:
        initial_components = materialize(
            connected_components(
                materialize(
                    _link_to_representatives(postings.rows, candidates, config)
                ).rows
            )
        ).rows
        with materialize(
            _with_component_labels(postings.rows.drop("company"), initial_components)
        ) as labelled:
            matches = _find_tile_matches(
                _build_tiles(labelled.rows, block_nodes), candidates, config
            )
            label_edges = materialize(
                _verify_tile_matches(matches, candidates, config)
            ).rows
    node_labels = _with_component_labels(candidates.select("node"), initial_components)
    merged = skew_join(
        node_labels,
        connected_components(label_edges).withColumnRenamed("node", "label"),
        ["label"],
        "left",
    )
    return materialize(
        merged.select("node", coalesce("component", "label").alias("component"))
    ).rows


def _with_component_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's component as ``label``. An isolated node is labelled with its own id."""
    return (
        df.join(components, "node", "left")
        .withColumn("label", coalesce("component", "node"))
        .drop("component")
    )


def _decode_shingles(shingles: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(shingles.as_py(), np.int64)


def _to_signature_matrix(signatures: pa.ListArray) -> np.ndarray:
    return signatures.flatten().to_numpy().reshape(len(signatures), -1)


def _link_to_representatives(
    postings: DataFrame, candidates: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return the verified edges from each node ``a`` to the representative ``b`` of each of its posting lists."""
    min_collisions = config.min_collisions
    threshold = config.exact_threshold

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            collisions = (
                _to_signature_matrix(batch["a_signature"])
                == _to_signature_matrix(batch["b_signature"])
            ).sum(axis=1)
            is_match = collisions >= min_collisions
            for row in np.flatnonzero(is_match):
                is_match[row] = meets_jaccard_threshold(
                    _decode_shingles(batch["a_set"][row]),
                    _decode_shingles(batch["b_set"][row]),
                    threshold,
                )
            yield batch.select(["a", "b"]).filter(is_match)

    representatives = postings.groupBy(*_POSTING_LIST_KEYS).agg(
        max_by("node", struct("company", "node")).alias("b")
    )
    pairs = (
        skew_join(postings, representatives, _POSTING_LIST_KEYS)
        .select(col("node").alias("a"), "b")
        .filter("a != b")
        .distinct()
    )
    for side in ("a", "b"):
        features = candidates.select("node", "signature", "shingles").toDF(
            side, f"{side}_signature", f"{side}_set"
        )
        pairs = skew_join(pairs, features, [side])
    return pairs.mapInArrow(verify_pairs, "a long, b long")


def _build_tiles(postings: DataFrame, block_nodes: int) -> DataFrame:
    """Split posting lists with multiple labels into blocks, and replicate each posting to its tiles (block pairs).

    A list's dominant label is assigned the last blocks, which are never paired with each other.
    """
    total_size = F.sum(
        greatest(lit(BLOCK_SHINGLES // block_nodes), "n_shingles")
    ).alias("room")
    by_label = postings.groupBy(*_POSTING_LIST_KEYS, "label").agg(total_size)
    block_counts = by_label.groupBy(*_POSTING_LIST_KEYS).agg(
        max_by("label", struct("room", "label")).alias("main_label"),
        ceil(F.max("room") / BLOCK_SHINGLES).cast("int").alias("main_blocks"),
        ceil((F.sum("room") - F.max("room")) / BLOCK_SHINGLES)
        .cast("int")
        .alias("other_blocks"),
    )
    n_main = col("main_blocks")
    n_other = col("other_blocks")
    in_main = col("label") == col("main_label")
    node_hash = F.hash("node")
    blocks = skew_join(
        postings, block_counts.filter(n_other > 0), _POSTING_LIST_KEYS
    ).select(
        *_POSTING_LIST_KEYS,
        "node",
        "label",
        when(in_main, n_other + pmod(node_hash, n_main))
        .otherwise(pmod(node_hash, n_other))
        .alias("block"),
        explode(index_range(when(in_main, n_other).otherwise(n_other + n_main))).alias(
            "opposite"
        ),
    )
    tile_columns = {
        "low_block": least("block", "opposite"),
        "high_block": greatest("block", "opposite"),
    }
    return blocks.withColumns(tile_columns).drop("opposite")


def _find_tile_matches(
    tiles: DataFrame, candidates: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Find cross-label signature matches within each tile. One node of each pair lists the other in ``partners``."""
    min_collisions = config.min_collisions

    def match_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, members = (
                batch["members"].value_lengths().to_numpy(),
                batch["members"].flatten(),
            )
            nodes, labels, blocks = (
                members.field(name).to_numpy() for name in ("node", "label", "block")
            )
            signatures = _to_signature_matrix(members.field("signature"))
            suffixes = members.field("remaining")
            remaining = np.zeros(signatures.shape, bool)
            remaining[
                lengths_to_segment_ids(suffixes.value_lengths().to_numpy()),
                suffixes.flatten().to_numpy(),
            ] = True

            partners, offsets = {}, lengths_to_offsets(sizes).tolist()
            diagonal_mask = (
                batch["low_block"].to_numpy() == batch["high_block"].to_numpy()
            )
            for start, end, is_diagonal in zip(offsets, offsets[1:], diagonal_mask):
                tile = slice(start, end)
                sides = nodes[tile] if is_diagonal else blocks[tile]
                eligible = (sides[:, None] < sides) & (
                    labels[tile, None] != labels[tile]
                )
                for member, matches in skip_merge(
                    signatures[tile], remaining[tile], eligible, min_collisions
                ):
                    partners[start + member] = start + matches
            if partners:
                matched = np.unique(
                    np.concatenate([list(partners), *partners.values()])
                )
                tile_keys = batch.select(_TILE_KEYS).take(
                    lengths_to_segment_ids(sizes)[matched]
                )
                partner_ids = pa.array(
                    [nodes[partners.get(member, [])] for member in matched],
                    pa.list_(pa.int64()),
                )
                columns = [
                    *tile_keys.columns,
                    nodes[matched],
                    labels[matched],
                    partner_ids,
                ]
                yield pa.record_batch(
                    columns, [*_TILE_KEYS, "node", "label", "partners"]
                )

    remaining = F.slice(
        "shared",
        array_position("shared", col("coordinate")).cast("int"),
        size("shared"),
    )
    member = struct("node", "label", "block", "signature", remaining.alias("remaining"))
    postings = tiles.join(
        candidates.select("node", "signature", "shared"), "node"
    ).select(*_TILE_KEYS, member.alias("member"))
    by_tile = (
        repartition_for_explode(postings, *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .agg(collect_list("member").alias("members"))
    )
    return by_tile.filter(size("members") > 1).mapInArrow(
        match_signatures, _MATCHES_SCHEMA
    )


def _verify_tile_matches(
    matches: DataFrame, candidates: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return verified edges between labels ``a`` and ``b``, skipping labels already connected within the tile."""
    threshold = config.exact_threshold

    def verify_tile(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_pylist()
        labels = tile["label"].to_numpy().copy()
        shingle_sets = [_decode_shingles(shingles) for shingles in tile["shingles"]]
        row_by_node = {node: row for row, node in enumerate(nodes)}
        edges = []
        for row, partners in enumerate(tile["partners"]):
            for other in map(row_by_node.get, partners.values.to_numpy().tolist()):
                if labels[row] != labels[other] and meets_jaccard_threshold(
                    shingle_sets[row], shingle_sets[other], threshold
                ):
                    edges.append((labels[row], labels[other]))
                    labels[labels == labels[other]] = labels[row]
        return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])

    with_shingles = repartition_for_explode(
        matches.join(candidates.select("node", "shingles"), "node"), *_TILE_KEYS
    )
    return with_shingles.groupBy(*_TILE_KEYS).applyInArrow(
        verify_tile, "a long, b long"
    )
