"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

The join is exact, apart from 64-bit shingle hash collisions within a pair of documents:

1. Count shingle frequencies across distinct texts, and prune texts with too many unique shingles.
2. Index the remaining texts by their prefix signatures (see ``shingles``).
3. Verify candidates that share a signature, and compute connected components over the links.

Pairs are never materialized. Documents already in the same component are not compared, so the
cost of a near-duplicate group is linear in its size. Tiled all-pairs verification is only needed
for large groups whose members all fall just below the similarity threshold.
"""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    row_sums,
    run_offsets,
    unpack_binary,
)
from tillhouse.llm.blocks import Blocks, text_checksum
from tillhouse.llm.count_exchange import CountLookup
from tillhouse.llm.shingles import (
    min_required_overlap,
    build_shingle_sets,
    compute_signatures,
)
from tillhouse.llm.tables import store
from tillhouse.llm.tasks import map_groups
from tillhouse.llm.tiles import replicate_into_tiles
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import lookup_join

# When sizing tiles, a text with more shingles than this is weighted as multiple documents.
_TILE_SHINGLES_PER_DOC = 2048
# The first pass only needs to connect most of a large group, so it can use smaller tiles.
_FIRST_TILE_SHARE = 0.25


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    class_limits: Sequence[int] = (32, 1024),
    tile_docs: int = 128,
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the smallest id in its component.

    Two documents are linked if the Jaccard similarity of their ``width``-word shingle sets is at
    least ``percent`` percent (inclusive). Null and empty texts have no shingles and are never linked,
    even to each other. Rows with null ids are dropped, and the rest are deduplicated by id (see
    ``Blocks``). Texts are never truncated. Other columns are ignored. Empty input returns an empty
    result.

    ``class_limits`` are the frequencies above which shingles are indexed as pairs, triples and so on.
    ``tile_docs`` is the number of documents verified per tile. Neither setting affects the result.
    """
    if not 50 <= percent <= 100 or width < 1:
        raise ValueError("percent must be from 50 to 100, and width at least 1")
    blocks = Blocks.of(docs)
    shingle_sets = blocks.map_with_counts(
        lambda texts: build_shingle_sets(texts, width)[0],
        partial(
            _build_signature_index,
            width=width,
            percent=percent,
            class_limits=tuple(class_limits),
        ),
        "doc_id long, n_shingles long, n_shared long, shared binary, signatures array<long>, bounds array<long>",
    )
    shingle_sets = store(shingle_sets, "shingle-sets")
    roots = _find_components(
        shingle_sets.where("n_shared > 0"), percent, tile_docs * _TILE_SHINGLES_PER_DOC
    )
    distinct_docs = shingle_sets.select("doc_id", "n_shingles").join(
        roots, "doc_id", "left"
    )
    component_id = F.when(
        F.col("n_shingles") > 0, F.coalesce("root", "original")
    ).otherwise(F.col("doc_id"))
    return lookup_join(
        blocks.members,
        distinct_docs.withColumnRenamed("doc_id", "original"),
        "original",
    ).select("doc_id", "n_shingles", component_id.alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Rows are also deduplicated by id. Rows with null ids are never linked, so all of them are kept.
    """
    groups = find_near_duplicate_groups(docs, width, percent)
    rows = docs.select(
        "doc_id", text_checksum().alias("version"), F.struct("*").alias("row")
    )
    canonical_rows = rows.join(
        groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi"
    )
    deduplicated = (
        canonical_rows.groupBy("doc_id")
        .agg(F.min_by("row", "version").alias("row"))
        .select("row.*")
    )
    return deduplicated.union(docs.where(F.col("doc_id").isNull()))


def _build_signature_index(
    ids: np.ndarray,
    texts: pa.Array,
    count_of: CountLookup,
    width: int,
    percent: int,
    class_limits: Sequence[int],
) -> dict:
    """Return each text's shingle count, plus signatures and shared shingles for texts that could match."""
    shingles, offsets = build_shingle_sets(texts, width)
    frequencies = count_of(shingles)
    sizes = np.diff(offsets)
    n_shared = row_sums(frequencies > 1, offsets)
    n_shared[n_shared < min_required_overlap(sizes, percent)] = 0
    keep_mask = (frequencies > 1) & np.repeat(n_shared > 0, sizes)
    shingles = shingles[keep_mask]
    frequencies = frequencies[keep_mask]
    offsets = lengths_to_offsets(n_shared)
    empty_entry = shingles[:0], sizes[:0]
    entries = [empty_entry] * len(ids)
    for doc in np.flatnonzero(n_shared):
        doc_slice = slice(offsets[doc], offsets[doc + 1])
        entries[doc] = compute_signatures(
            shingles[doc_slice],
            frequencies[doc_slice],
            int(sizes[doc]),
            percent,
            class_limits,
        )
    signatures, bounds = map(np.concatenate, zip(empty_entry, *entries))
    signature_offsets = lengths_to_offsets(
        [len(doc_signatures) for doc_signatures, _ in entries]
    )
    return {
        "doc_id": ids,
        "n_shingles": sizes,
        "n_shared": n_shared,
        "shared": pack_binary(shingles, offsets),
        "signatures": to_list_array(signatures.view(np.int64), signature_offsets),
        "bounds": to_list_array(bounds, signature_offsets),
    }


def _find_components(
    shingle_sets: DataFrame, percent: int, tile_capacity: int
) -> DataFrame:
    """Return ``doc_id`` and component ``root`` for each document connected to one with a smaller id."""
    candidates = _find_candidate_groups(shingle_sets, percent)
    group_weights = candidates.groupBy("head").agg(F.sum("weight").alias("total"))
    large_groups = store(
        group_weights.where(F.col("total") > tile_capacity), "large-groups"
    )

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        rows = tiles.join(
            shingle_sets.select("doc_id", "n_shingles", "shared"), "doc_id"
        )
        return map_groups(
            rows,
            "tile",
            partial(_find_tile_links, percent=percent),
            "doc_id long, root long",
        )

    # Salt large groups: hash each member to two tiles and replicate the head to all, so components merge across tiles.
    tile_count = F.coalesce(
        F.ceil(2 * F.col("total") / (_FIRST_TILE_SHARE * tile_capacity)), F.lit(1)
    )
    tile_ids = (
        F.xxhash64(
            "head", F.pmod(F.xxhash64("head", "doc_id", F.lit(seed)), tile_count)
        )
        for seed in (0, 1)
    )
    tiles = (
        candidates.where("doc_id != head")
        .join(large_groups, "head", "left")
        .withColumn("tile", F.explode(F.array(*tile_ids)))
    )
    tiles = tiles.select(
        "tile", F.explode(F.array("doc_id", "head")).alias("doc_id")
    ).distinct()
    roots = connected_components(
        verify_tiles(tiles.withColumn("root", F.col("doc_id")))
    ).toDF("doc_id", "root")
    if large_groups.isEmpty():
        return roots

    # Any links still missing must involve a document outside the largest component of a large group.
    labelled_docs = candidates.join(large_groups, "head", "left_semi").join(
        roots, "doc_id", "left"
    )
    labelled_docs = labelled_docs.withColumn("root", F.coalesce("root", "doc_id"))
    largest_components = labelled_docs.groupBy("head", "root").count()
    largest_components = largest_components.groupBy("head").agg(
        F.max(F.struct("count", "root"))["root"].alias("main")
    )
    labelled_docs = lookup_join(labelled_docs, largest_components, "head").withColumn(
        "outside", F.col("root") != F.col("main")
    )
    tiles = replicate_into_tiles(
        store(labelled_docs, "placed"),
        ["head"],
        "doc_id",
        "outside",
        F.col("weight"),
        tile_capacity,
    )
    tiles = tiles.select(
        "doc_id", "root", F.xxhash64("head", "low", "high").alias("tile")
    )
    new_links = store(verify_tiles(tiles), "links")
    return (
        roots
        if new_links.isEmpty()
        else connected_components(roots.union(new_links)).toDF("doc_id", "root")
    )


def _find_candidate_groups(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Group candidate documents by signature so that every matching pair shares a ``head``.

    A posting list's head is its smallest set that could be the smaller side of a matching pair. Sets
    whose overlap bound is too low to match even the head are pruned, which avoids comparing pages
    that only share boilerplate. Near duplicates share hundreds of signatures, so posting lists with
    the same head are merged, leaving each document in only a few groups.
    """
    weight = F.greatest("n_shared", F.lit(_TILE_SHINGLES_PER_DOC)).alias("weight")
    entries = F.inline(F.arrays_zip("signatures", "bounds")).alias("signature", "bound")
    postings = shingle_sets.select("doc_id", "n_shingles", weight, entries)

    def can_meet_threshold(other_size_col: str) -> Column:
        return (100 + percent) * F.col("bound") >= percent * (
            F.col("n_shingles") + F.col(other_size_col)
        )

    head_agg = F.min(
        F.when(can_meet_threshold("n_shingles"), F.struct("n_shingles", "doc_id"))
    ).alias("head")
    heads = postings.groupBy("signature").agg(
        head_agg, (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
    )
    shared_postings = lookup_join(
        postings, heads.where("is_shared AND head IS NOT NULL"), "signature", "inner"
    )
    candidates = shared_postings.where(
        can_meet_threshold("head.n_shingles")
    ).selectExpr("doc_id", "weight", "head.doc_id AS head")
    return store(candidates.distinct(), "candidates")


def _find_tile_links(tiles: pa.RecordBatch, percent: int) -> dict:
    """Return links between each tile's known components that give the same connectivity as all matching pairs."""
    shingles, offsets = unpack_binary(tiles["shared"], np.uint64)
    sizes = tiles["n_shingles"].to_numpy()
    old_roots = tiles["root"].to_numpy()
    new_roots = old_roots.copy()
    for start, end in pairwise(run_offsets(tiles["tile"].to_numpy())):
        tile_shingles = shingles[offsets[start] : offsets[end]]
        _merge_similar(
            new_roots[start:end],
            tile_shingles,
            offsets[start : end + 1] - offsets[start],
            sizes[start:end],
            percent,
        )
    return {
        "doc_id": old_roots[old_roots != new_roots],
        "root": new_roots[old_roots != new_roots],
    }


def _merge_similar(
    roots: np.ndarray,
    shingles: np.ndarray,
    offsets: np.ndarray,
    sizes: np.ndarray,
    percent: int,
) -> None:
    encoded = pa.array(shingles).dictionary_encode()
    codes = encoded.indices.to_numpy()
    lengths = np.diff(offsets)
    last_doc_by_shingle = np.full(len(encoded.dictionary), -1, np.int32)

    def filter_by_jaccard(
        doc: int, candidates: np.ndarray, overlap: np.ndarray
    ) -> np.ndarray:
        return candidates[
            100 * overlap >= percent * (sizes[doc] + sizes[candidates] - overlap)
        ]

    for doc in range(len(roots) - 1):
        candidates = doc + np.flatnonzero(roots[doc:] != roots[doc])
        candidates = filter_by_jaccard(
            doc, candidates, np.minimum(lengths[doc], lengths[candidates])
        )
        if len(candidates):
            last_doc_by_shingle[codes[offsets[doc] : offsets[doc + 1]]] = doc
            in_doc = (
                last_doc_by_shingle[
                    codes[concat_ranges(offsets[candidates], lengths[candidates])]
                ]
                == doc
            )
            matches = filter_by_jaccard(
                doc,
                candidates,
                row_sums(in_doc, lengths_to_offsets(lengths[candidates])),
            )
            roots_to_merge = np.append(roots[matches], roots[doc])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
