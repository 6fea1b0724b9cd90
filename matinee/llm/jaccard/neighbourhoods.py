"""Candidate generation: build the initial regions for the metric-space join.

Unrelated texts are at distance 1 from each other and from every pivot, so pivots sampled from the whole corpus would
put every document into every window. Two filters, a unique-shingle bound and a prefix filter, first partition the
corpus into candidate regions in which distances do vary. Neither filter can drop a matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, posexplode

from matinee.llm.batches import build_binary_array, unpack_binary_array, slice_batches
from matinee.llm.documents import sanitize_text
from matinee.llm.jaccard.shingles import Shingler, shingle_set_digest
from matinee.operators.frames import summarize
from matinee.operators.skew import hot_keys_from_counts, join_lookup
from matinee.sources.scratch import materialize

# With fewer shingles than this, a block's size would be dominated by its header.
_MIN_BLOCK_SHINGLES = 32
# Cap on shuffle partitions. With more buckets than this, each task processes several.
_MAX_TASKS = 2**15
# Within a chunk of the corpus, each set is identified by a two-byte index.
_SET_INDEX_DTYPE = np.dtype("<u2")
_KEY_DTYPE = np.dtype("<u4")
_SET_METADATA_SCHEMA = "array<struct<digest string, n_shingles long>>"
_SET_METADATA_ARROW_TYPE = pa.list_(
    pa.struct([("digest", pa.string()), ("n_shingles", pa.int64())])
)


def find_isolated_sets(
    documents: DataFrame,
    shingler: Shingler,
    min_percent: int,
    total_shingles: int,
    task_shingles: int,
) -> DataFrame:
    """Return the ``digest`` of each set with too many unique shingles to match another set, typically most of a corpus.

    This is the only step that shuffles every shingle, so it packs them into six bytes each. Each chunk of documents
    emits one block of shingles per bucket, and each bucket returns those that occur exactly once. Truncating the hashes
    is safe: a collision can only make a shingle look shared, which keeps its set in the join.
    """
    chunk_shingles = chunk_size(total_shingles, task_shingles)
    num_buckets = total_shingles // chunk_shingles + 1

    def emit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, shingle_count = {}, 0
        for batch in slice_batches(batches):
            for shingles in filter(len, shingler.sets(batch["text"])):
                chunk[shingle_set_digest(shingles)] = shingles
                shingle_count += len(shingles)
                if (
                    shingle_count >= chunk_shingles
                    or len(chunk) > np.iinfo(_SET_INDEX_DTYPE).max
                ):
                    yield _build_bucket_blocks(chunk, num_buckets)
                    chunk, shingle_count = {}, 0
        if chunk:
            yield _build_bucket_blocks(chunk, num_buckets)

    def select_isolated(chunk_blocks: pa.Table) -> pa.Table:
        directories = chunk_blocks["directory"].drop_null()
        sets = (
            directories[0].values
            if len(directories)
            else pa.array([], _SET_METADATA_ARROW_TYPE.value_type)
        )
        n_unique = np.bincount(
            unpack_binary_array(chunk_blocks["owners"].combine_chunks())[0].view(
                _SET_INDEX_DTYPE
            ),
            minlength=len(sets),
        )
        sizes = sets.field("n_shingles").to_numpy()
        return pa.table(
            {
                "digest": sets.field("digest").filter(
                    100 * (sizes - n_unique[: len(sets)]) < min_percent * sizes
                )
            }
        )

    owners_schema = f"chunk string, owners binary, directory {_SET_METADATA_SCHEMA}"
    blocks = documents.select(sanitize_text().alias("text")).mapInArrow(
        emit_blocks, f"bucket int, keys binary, {owners_schema}"
    )
    by_bucket = blocks.repartitionById(min(num_buckets, _MAX_TASKS), "bucket").groupBy(
        "bucket"
    )
    return (
        by_bucket.applyInArrow(_keep_unique_shingles, owners_schema)
        .groupBy("chunk")
        .applyInArrow(select_isolated, "digest string")
    )


def chunk_size(total_shingles: int, task_shingles: int) -> int:
    """Return the target number of shingles per chunk and per bucket.

    There is one block per (chunk, bucket) pair, so with a fixed chunk size the block count would grow quadratically
    with the corpus. Scaling with the square root of the corpus size keeps the blocks full: 100 TB of text gives chunks
    of about 22 million shingles, or 1.3 GB per task.
    """
    return max(task_shingles, isqrt(_MIN_BLOCK_SHINGLES * total_shingles))


def assign_candidate_regions(sets: DataFrame, min_percent: int) -> DataFrame:
    """Assign sets to candidate regions, returning ``region``, ``digest``, ``n_shingles``, ``reach`` and ``marks``.

    Prefix filtering guarantees that matching sets share a region. With shingles ordered by ascending frequency, the
    overlap of two sets lies at or after their first common shingle. ``reach`` counts a set's shingles from that point
    on and must be large enough to meet the threshold, so the shingle is among the rarest few of both sets.

    A shingle's region is the smallest id among the sets that contain it, so a cluster of near-duplicates forms a few
    regions rather than one per shingle. ``marks`` lists a member's earlier regions and is used to deduplicate pairs:
    two members that share a mark also co-occur in that region.
    """
    keyed = sets.selectExpr(
        "digest", "xxhash64(digest) AS holder", "n_shingles", "shingles"
    )
    exploded = keyed.selectExpr("holder", "n_shingles", "explode(shingles) AS shingle")
    shared = summarize(
        exploded,
        ["shingle"],
        holders="count(1)",
        region="min(holder)",
        smallest="min(n_shingles)",
    )
    shared = materialize(shared.filter("holders > 1"), "shared-shingles")
    with_frequency = join_lookup(
        exploded,
        shared,
        "shingle",
        "inner",
        hot_keys_from_counts(shared, "shingle", "holders"),
        "holder",
    )

    shingle_groups = summarize(
        with_frequency,
        ["holder", "n_shingles", "holders", "region"],
        count="count(1)",
        smallest="min(smallest)",
    )
    suffix_length = expr(
        "sum(count) OVER (PARTITION BY holder ORDER BY holders DESC, region DESC)"
    )
    min_union_size = "greatest(n_shingles, n_shingles + smallest - reach)"
    prefixes = shingle_groups.withColumn("reach", suffix_length).filter(
        f"100 * reach >= {min_percent} * {min_union_size}"
    )
    reach_by_region = summarize(prefixes, ["holder", "region"], reach="max(reach)")
    regions = summarize(
        reach_by_region,
        ["holder"],
        regions="sort_array(collect_list(struct(region, reach)))",
    )
    members = keyed.join(regions, "holder").select(
        "*", posexplode("regions").alias("earlier", "own")
    )
    return members.selectExpr(
        "own.*", "digest", "n_shingles", "slice(regions.region, 1, earlier) AS marks"
    )


def _build_bucket_blocks(
    chunk: dict[str, np.ndarray], num_buckets: int
) -> pa.RecordBatch:
    """Pack a chunk's shingle keys and set indices into one block per non-empty bucket.

    The first block also carries the ``directory``, which maps each set index to its digest and size.
    """
    sizes = list(map(len, chunk.values()))
    hashes = np.concatenate(list(chunk.values()))
    shift = np.uint64(32)
    sort_keys = (hashes >> shift) % np.uint64(num_buckets) << shift | hashes.astype(
        _KEY_DTYPE
    )
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    set_indices = np.repeat(np.arange(len(chunk), dtype=_SET_INDEX_DTYPE), sizes)[order]
    # Two occurrences prove that a shingle is shared, so keep at most two per chunk, however frequent it is.
    keep_mask = np.ones(len(sort_keys), bool)
    keep_mask[2:] = sort_keys[2:] != sort_keys[:-2]
    sort_keys = sort_keys[keep_mask]
    set_indices = set_indices[keep_mask]

    bucket_ids, starts = np.unique(sort_keys >> shift, return_index=True)
    offsets = np.append(starts, len(sort_keys))
    directory = list(zip(chunk, sizes, strict=True))
    return pa.record_batch(
        {
            "bucket": bucket_ids.astype(np.int32),
            "keys": build_binary_array(
                sort_keys.astype(_KEY_DTYPE).view(np.uint8),
                offsets * _KEY_DTYPE.itemsize,
            ),
            "chunk": pa.repeat(
                xxhash.xxh3_128_hexdigest("".join(chunk).encode()), len(bucket_ids)
            ),
            "owners": build_binary_array(
                set_indices.view(np.uint8), offsets * _SET_INDEX_DTYPE.itemsize
            ),
            "directory": pa.array(
                [directory] + [None] * (len(bucket_ids) - 1), _SET_METADATA_ARROW_TYPE
            ),
        }
    )


def _keep_unique_shingles(blocks: pa.Table) -> pa.Table:
    """Reduce a bucket's blocks to the set indices of the shingles that occur exactly once in the bucket."""
    key_bytes, offsets = unpack_binary_array(blocks["keys"].combine_chunks())
    set_indices = unpack_binary_array(blocks["owners"].combine_chunks())[0].view(
        _SET_INDEX_DTYPE
    )
    _, codes, counts = np.unique(
        key_bytes.view(_KEY_DTYPE), return_inverse=True, return_counts=True
    )
    is_unique = counts[codes] == 1
    # Sort the set indices so that they compress well.
    packed_indices = [
        np.sort(set_indices[start:end][is_unique[start:end]]).tobytes()
        for start, end in pairwise(offsets // _KEY_DTYPE.itemsize)
    ]
    return pa.table(
        {
            "chunk": blocks["chunk"],
            "owners": pa.array(packed_indices),
            "directory": blocks["directory"],
        }
    )
