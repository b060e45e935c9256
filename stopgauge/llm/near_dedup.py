"""Group near-duplicate documents by the similarity of their word shingle sets.

Documents with identical sets are collapsed into one node. Nodes that match on a band of their SetSketch
share an LSH bucket and are candidates, but a bucket's pairs are never enumerated. Instead:

1. Each node is assigned to a pivot (``home``), the best-connected node that it shares a bucket with.
   A pivot's nodes are partitioned into blocks of bounded size, and one task finds the edges within a
   block and its pivot. This is linear work for a near-duplicate group of any size, and is usually
   sufficient.
2. Nodes that were not connected to their pivot are moved to separate blocks. Two blocks are then
   compared in a task only if some bucket contains nodes from both that are still not connected.

Every candidate pair therefore ends up either compared or connected. Both passes compare sketches first,
and a text is sent to a task only if it has a likely match there.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    first,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
)

from stopgauge.frames import prepare_skew_join
from stopgauge.llm.documents import (
    DOC_KEY,
    NULL_ID_SENTINEL,
    unwrap_documents,
    wrap_documents,
    select_keyed_texts,
    join_document_results,
)
from stopgauge.llm.intermediates import store
from stopgauge.llm.set_sketch import REGISTER_DTYPE, SetSketch
from stopgauge.llm.shingles import Similarity
from stopgauge.operators.graph import connected_components
from stopgauge.salting import SALTS, SaltedGroups
from stopgauge.sources.scratch import release

BLOCK_BYTES = 4 << 20
NODE_OVERHEAD_BYTES = 2048

_SKETCH_SCHEMA = (
    "doc long, variant long, weight long, size long, digest binary, registers binary"
)

_BY_DIGEST = SaltedGroups(["digest"], dealt_by=DOC_KEY)
_BY_BUCKET = SaltedGroups(["bucket"], dealt_by=["node"])
_BY_PRIMARY_BUCKET = SaltedGroups(["home"], dealt_by=["node"])
_BY_COMPONENT = SaltedGroups(["component"], dealt_by=["node"])


def group_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Label near-duplicate groups by adding ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the document's connected component, and ``kept`` is true if
    that is the document's own id. Words are split on ASCII whitespace, with ASCII letters lowercased.
    A text that is null or has no words has no shingles and matches nothing. ``component_id`` is null
    only if all ids in the group are null. See the ``documents`` module for other edge cases.
    """
    return unwrap_documents(
        join_document_results(
            documents, _find_duplicate_groups(documents, similarity, block_bytes)
        ),
        n_shingles=col("size"),
        component_id=nullif(col("leader.doc"), lit(NULL_ID_SENTINEL)),
        kept=col("leader.doc") == col("doc"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` group, even if its smallest id is duplicated."""
    representatives = _find_duplicate_groups(documents, similarity, block_bytes).filter(
        col("leader") == struct(*DOC_KEY)
    )
    row_number = F.row_number().over(Window.partitionBy(*DOC_KEY).orderBy("tiebreak"))
    wrapped = wrap_documents(documents).withColumn(
        "tiebreak", xxhash64(col("input").dropFields("text").cast("string"))
    )
    deduplicated = wrapped.withColumn("copy", row_number).filter("copy = 1")
    return unwrap_documents(
        deduplicated.join(representatives.hint("merge"), DOC_KEY, "left_semi")
    )


def _find_duplicate_groups(
    documents: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    """Return each ``DOC_KEY`` with its shingle set ``size`` and ``leader``, the smallest key in its group."""
    texts = select_keyed_texts(documents)
    weighted = texts.withColumn(
        "weight", octet_length("text").cast("long") + NODE_OVERHEAD_BYTES
    )
    sketches = store(
        weighted.mapInArrow(similarity.sketch_texts, _SKETCH_SCHEMA), "sketches"
    )
    unique_sets = _BY_DIGEST.aggregate(
        sketches.filter("size > 0"),
        first=F.min(struct(*DOC_KEY, "weight", "size", "registers")),
    )
    nodes = store(
        unique_sets.select(
            "digest", SALTS, "first.*", monotonically_increasing_id().alias("node")
        ),
        "nodes",
    )
    labelled = nodes.join(
        _find_components(nodes, texts, similarity, block_bytes), "node", "left"
    ).select(
        "digest",
        SALTS,
        "node",
        struct(*DOC_KEY).alias("first"),
        coalesce("component", "node").alias("component"),
    )
    representatives = _BY_COMPONENT.with_totals(labelled, leader=F.min("first"))
    joined = _BY_DIGEST.join(
        sketches.select(*DOC_KEY, "size", "digest").distinct(), representatives, "left"
    )
    groups = store(
        joined.select(
            *DOC_KEY, "size", coalesce("leader", struct(*DOC_KEY)).alias("leader")
        ),
        "groups",
    )
    release(sketches, nodes)
    return groups


def _find_components(
    nodes: DataFrame, texts: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that shares a bucket with another node."""
    members = store(_bucket_members(nodes, similarity.sketch), "buckets")
    blocks = store(_assign_blocks(members, nodes, block_bytes), "blocks")
    candidate_texts = texts.join(
        nodes.join(blocks, "node", "left_semi").select(*DOC_KEY, "node").hint("merge"),
        DOC_KEY,
    )
    candidate_texts = store(
        candidate_texts.groupBy("node").agg(first("text").alias("text")), "suspects"
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        with_sketches = tiles.join(nodes.select("node", "size", "registers"), "node")
        screened = with_sketches.groupBy("tile").applyInArrow(
            lambda tile: similarity.screen(tile), with_sketches.schema
        )
        candidates = store(screened, "tiles")
        texts_by_tile = candidates.join(candidate_texts, "node").groupBy("tile")
        edges = store(
            texts_by_tile.applyInArrow(
                lambda tile: similarity.link(tile), "src long, dst long"
            ),
            "links",
        )
        release(candidates)
        return edges

    pivot_tiles = blocks.selectExpr(
        "block AS tile", "explode(array(node, home)) AS node"
    ).distinct()
    first_pass_edges = find_edges(
        pivot_tiles.selectExpr("*", "node AS side", "node AS component")
    )
    labelled = store(
        _split_blocks_by_component(
            connected_components(blocks, first_pass_edges), block_bytes
        ),
        "labelled",
    )
    second_pass_edges = find_edges(_find_candidate_tiles(members, labelled))
    component_nodes = _BY_COMPONENT.aggregate(labelled).withColumnRenamed(
        "component", "node"
    )
    merged = connected_components(component_nodes, second_pass_edges).selectExpr(
        "component AS whole", "node AS component", SALTS
    )
    release(members, blocks, candidate_texts)
    return _BY_COMPONENT.join(labelled, merged).selectExpr("node", "whole AS component")


def _bucket_members(nodes: DataFrame, sketch: SetSketch) -> DataFrame:
    """Return a row per ``node`` and LSH ``bucket`` with the bucket's ``population``, excluding singleton buckets."""
    band_bytes = sketch.band_width * REGISTER_DTYPE.itemsize
    bands = nodes.selectExpr(
        "node", "registers", f"explode(sequence(0, {sketch.bands - 1})) AS band"
    ).selectExpr(
        "node",
        f"xxhash64(band, substring(registers, 1 + band * {band_bytes}, {band_bytes})) AS bucket",
    )
    return _BY_BUCKET.join(
        bands,
        _BY_BUCKET.aggregate(bands, population=count("*")).filter("population > 1"),
    )


def _assign_blocks(members: DataFrame, nodes: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each ``node`` to a pivot (``home``) and to a ``block`` of about ``block_bytes`` of text."""
    connectivity = members.groupBy("node").agg(F.sum("population").alias("reach"))
    bucket_pivots = _BY_BUCKET.aggregate(
        members.join(connectivity, "node"), pivot=F.max(struct("reach", "node"))
    )
    node_pivots = (
        _BY_BUCKET.join(members, bucket_pivots)
        .groupBy("node")
        .agg(F.max("pivot")["node"].alias("home"))
        .join(nodes.select("node", "weight"), "node")
    )
    return _hash_into_blocks(node_pivots, block_bytes, "home")


def _split_blocks_by_component(labelled: DataFrame, block_bytes: int) -> DataFrame:
    """Reassign blocks to separate each pivot's component from other nodes. The old block becomes ``side``."""
    pivots = labelled.selectExpr("node AS home", "component AS home_component")
    flagged = _BY_PRIMARY_BUCKET.join(
        labelled, _BY_PRIMARY_BUCKET.aggregate(labelled).join(pivots, "home")
    ).selectExpr(
        "node",
        "home",
        "weight",
        "component",
        "block AS side",
        "component != home_component AS is_stray",
    )
    return _hash_into_blocks(flagged, block_bytes, "home", "is_stray")


def _hash_into_blocks(
    nodes: DataFrame, block_bytes: int, *group_cols: str
) -> DataFrame:
    with_counts = SaltedGroups(group_cols, dealt_by=["node"]).with_totals(
        nodes, parts=ceil(F.sum("weight") / block_bytes)
    )
    return with_counts.withColumn(
        "block", xxhash64(*group_cols, pmod(xxhash64("node"), "parts"))
    ).drop("parts")


def _find_candidate_tiles(members: DataFrame, labelled: DataFrame) -> DataFrame:
    """Build a ``tile`` of nodes to compare for each pair of blocks that is still unconnected in some bucket.

    A block is ``settled`` in a bucket if all its nodes there belong to the bucket's largest component.
    Settled blocks need not be compared with each other, so a single-component bucket produces no join rows.
    """
    side_bounds = [
        F.min("first_side").alias("first_side"),
        F.max("last_side").alias("last_side"),
    ]
    bucket_blocks = store(
        members.join(
            labelled.selectExpr("*", "side AS first_side", "side AS last_side"), "node"
        )
        .groupBy("bucket", "block")
        .agg(
            collect_list("node").alias("nodes"),
            collect_set("component").alias("components"),
            *side_bounds,
        ),
        "held",
    )
    largest_components = (
        bucket_blocks.groupBy("bucket", array_min("components").alias("component"))
        .agg(F.sum(size("nodes")).alias("population"), *side_bounds)
        .groupBy("bucket")
        .agg(
            F.max(struct("population", "component"))["component"].alias("largest"),
            *side_bounds,
        )
        .filter("first_side != last_side")
    )
    candidate_blocks = bucket_blocks.join(
        prepare_skew_join(largest_components), "bucket"
    ).selectExpr("bucket", "block", "nodes", "components = array(largest) AS settled")
    return (
        candidate_blocks.filter("NOT settled")
        .selectExpr("bucket", "block AS open_block", "nodes AS open_nodes")
        .join(candidate_blocks, "bucket")
        .filter("settled OR open_block <= block")
        .selectExpr(
            "xxhash64(least(open_block, block), greatest(open_block, block)) AS tile",
            "explode(array_union(open_nodes, nodes)) AS node",
        )
        .distinct()
        .join(labelled.select("node", "side", "component"), "node")
    )
