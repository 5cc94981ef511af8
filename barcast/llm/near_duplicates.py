"""Near-duplicate detection using an exact Jaccard self-join (PartEnum) and connected components."""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from barcast.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    run_offsets,
    to_binary,
    to_lists,
)
from barcast.llm.blocks import Blocks, MergeSpec, BlockAggregate, reduce_by_column
from barcast.llm.components import connected_components
from barcast.llm.partenum import (
    ShingleSets,
    Signatures,
    build_shingle_sets,
    cluster_similar_sets,
    find_similar_sets,
)
from barcast.llm.staging import Stage, workspace
from barcast.session import TaskRowLimits, estimate_num_partitions
from barcast.sources.scratch import materialize as stage_result

CHUNK_SHINGLES = 1 << 19
# Each set counts as at least 1/SETS_PER_CHUNK of a chunk, which bounds a task's overlap matrix.
SETS_PER_CHUNK = 1024

_ID_TASK_SIZE = TaskRowLimits(50_000, 5_000_000)
_SIGNATURES_PER_BYTE = 0.16
_SETS_DDL = "doc_id long, n_shingles long, buckets array<long>, shingles binary"


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` per row, with no false positives or negatives.

    Two documents are linked when the Jaccard similarity of their ``width``-word shingle sets is
    at least ``threshold``. ``component_id`` is the smallest id in the connected component.

    Sets that share one of their rarest signatures are candidates. Identical sets are deduplicated,
    and each connected cluster of candidates is verified in tasks of two chunks of about
    ``chunk_shingles`` shingles each. Tasks emit one link per set rather than all pairs.

    A null or blank text has no shingles and forms its own component. Duplicate rows are
    preserved, and rows with a null id are dropped. Rows with the same id but different texts are
    treated as one document with the union of their links.
    """
    with workspace(docs.sparkSession) as stage:
        join = _SimilarityJoin(docs, threshold, width, chunk_shingles, stage)
        sizes = join.sets.select("doc_id", "n_shingles")
        return stage_result(
            _with_component_ids(sizes, join.components(), "component_id")
        )


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Return similar pairs as ``doc_id``, ``to`` (the smaller id) and their ``jaccard`` similarity.

    Documents with identical sets link only to their representative, the one with the smallest id.
    Representatives keep all links to other sets, so unlike ``near_duplicate_groups`` the output
    is quadratic in the size of a near-duplicate cluster. Nulls, blank texts and duplicate ids are
    handled as in ``near_duplicate_groups``.
    """
    with workspace(docs.sparkSession) as stage:
        return stage_result(
            _SimilarityJoin(docs, threshold, width, chunk_shingles, stage).pairs()
        )


def link_counts(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id, n_links, component_id`` per row, where ``n_links`` counts similar rows.

    Tasks emit one count per set rather than pairs, but unlike ``near_duplicate_groups`` this
    compares all distinct sets in a cluster. Duplicate rows link to each other unless their text
    is blank. Other edge cases are handled as in ``near_duplicate_groups``.
    """
    with workspace(docs.sparkSession) as stage:
        join = _SimilarityJoin(docs, threshold, width, chunk_shingles, stage)
        return stage_result(
            _with_component_ids(join.link_counts(), join.components(), "component_id")
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """The document with the smallest id of each component, with all its columns.

    Of rows that share an id, one stays. Rows with a null id are not judged, and stay.
    """
    groups = near_duplicate_groups(docs, threshold, width)
    # Joining only the few ids with rows to drop lets Spark avoid shuffling text on larger corpora.
    is_first = F.col("doc_id") == F.col("component_id")
    id_counts = groups.groupBy("doc_id", is_first.alias("is_first")).count()
    duplicate_ids = stage_result(
        id_counts.filter("NOT is_first OR count > 1").drop("count")
    )
    unique_docs = docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "anti"
    )
    repeated_ids = duplicate_ids.filter("is_first")
    if repeated_ids.isEmpty():
        return unique_docs
    rows = docs.join(repeated_ids, "doc_id", "semi").select(
        "doc_id", F.struct("*").alias("row")
    )
    deduplicated = rows.groupBy("doc_id").agg(
        F.max_by("row", F.to_json("row")).alias("row")
    )
    return unique_docs.unionByName(deduplicated.select("row.*"))


def _sets_with_buckets(
    docs: DataFrame, threshold: Fraction, width: int, stage: Stage
) -> DataFrame:
    """Return each row's shingle count and, for candidates, the shingles, digest and buckets.

    Signatures are bucketed by the id of the first document that contains them.
    """
    with workspace(docs.sparkSession) as temp_stage:
        blocks = Blocks(docs, temp_stage)
        sign = partial(_compute_signatures, threshold, width, blocks.key_bits)
        merge = MergeSpec(reduce_by_column(np.add, np.minimum), _build_reply)
        totals = blocks.pool(
            partial(_aggregate_signatures, sign),
            merge,
            blocks.key_bits,
            _SIGNATURES_PER_BYTE,
        )
        sets = blocks.finish(partial(_assign_buckets, sign), _SETS_DDL, totals)
        digest = F.when(F.size("buckets") > 0, F.unhex(F.sha2("shingles", 256)))
        return stage(
            sets.withColumns({"digest": digest, "row": F.monotonically_increasing_id()})
        )


def _compute_signatures(
    threshold: Fraction, width: int, key_bits: int, block: pa.Table
):
    sets = build_shingle_sets(block["text"], width)
    signatures = Signatures(sets, threshold, key_bits)
    return sets, signatures, block["doc_id"].to_numpy()[signatures.first_holders()]


def _aggregate_signatures(sign, block: pa.Table) -> BlockAggregate:
    _, signatures, first_ids = sign(block)
    distinct = signatures.distinct
    return BlockAggregate(distinct.keys, np.column_stack([distinct.counts, first_ids]))


def _build_reply(own: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return each signature's count in other blocks and its first-id delta; both are mostly 0."""
    (local_count, local_first_id), (global_count, global_first_id) = own.T, totals.T
    return np.column_stack(
        [global_count - local_count, local_first_id - global_first_id]
    )


def _assign_buckets(sign, block: pa.Table, replies: np.ndarray) -> pa.Table:
    sets, signatures, first_ids = sign(block)
    other_counts, first_id_deltas = replies.reshape(-1, 2).T
    set_idx, sig_idx = signatures.shared_prefixes(
        signatures.distinct.counts + other_counts
    )
    bucket = (first_ids - first_id_deltas)[sig_idx]
    bucket = bucket[np.lexsort((bucket, set_idx))]
    distinct_idx = run_offsets(set_idx, bucket)[:-1]
    n_buckets = np.bincount(set_idx[distinct_idx], minlength=len(block))
    is_candidate = n_buckets > 0
    shingles = sets.shingles[np.repeat(is_candidate, sets.sizes)]
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_shingles": sets.sizes,
            "buckets": to_lists(bucket[distinct_idx], lengths_to_offsets(n_buckets)),
            "shingles": to_binary(
                shingles, lengths_to_offsets(sets.sizes * is_candidate)
            ),
        }
    )


def _with_component_ids(rows: DataFrame, components: DataFrame, name: str) -> DataFrame:
    joined = rows.join(components.toDF("doc_id", name), "doc_id", "left")
    return joined.withColumn(name, F.coalesce(name, "doc_id"))


class _SimilarityJoin:
    """A self-join that clusters candidate sets and verifies them in tasks of bounded size."""

    def __init__(
        self,
        docs: DataFrame,
        threshold: float,
        width: int,
        chunk_shingles: int,
        stage: Stage,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must lie above 0 and at most at 1")
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        valid_docs = docs.select(F.col("doc_id").cast("long"), "text").dropna(
            subset="doc_id"
        )
        self.sets = _sets_with_buckets(valid_docs, self._threshold, width, stage)
        candidates = self.sets.dropna(subset="digest")
        self._shingles = candidates.select("row", "doc_id", "shingles")
        self._stage_wide = stage
        self._tasks = estimate_num_partitions(
            docs.sparkSession, candidates.count(), _ID_TASK_SIZE
        )

        deduped = self._stage(
            candidates.groupBy("digest")
            .agg(
                F.min(F.struct("doc_id", "row", "n_shingles", "buckets")).alias("first")
            )
            .select("digest", "first.*")
        )
        copies = candidates.join(
            deduped.select("digest", F.col("doc_id").alias("to")), "digest"
        )
        self._copies = copies.select("doc_id", "to")

        clusters = connected_components(
            deduped.select("doc_id", F.explode("buckets")), self._stage
        )
        raw_weight = F.ceil(F.col("n_shingles") * SETS_PER_CHUNK / chunk_shingles)
        weighted = deduped.withColumn(
            "weight", F.least(raw_weight, F.lit(SETS_PER_CHUNK // 2))
        )
        members = self._stage(
            _with_component_ids(weighted.drop("digest"), clusters, "group")
        )
        sizes = members.groupBy("group").agg(
            _chunk_count(F.col("weight")), F.count("*")
        )
        self._sizes = self._stage(
            sizes.toDF("group", "chunks", "sets").filter(F.col("sets") > 1)
        )
        self._members = members.join(self._sizes, "group")

    def components(self) -> DataFrame:
        """Find components by comparing each cluster to its first chunk, then checking the rest.

        The first pass fully resolves single-chunk clusters, and connects large clusters of
        near-duplicates in linear time.
        """
        in_first_chunk = F.pmod(F.hash("doc_id"), "chunks") == 0
        members = self._members.withColumn("probe", in_first_chunk)
        links = self._spanning_links(members, self._shingles)
        is_oversized = F.col("chunks") > 1
        if not self._sizes.filter(is_oversized).isEmpty():
            initial = connected_components(links, self._stage)
            oversized = _with_component_ids(
                self._members.filter(is_oversized), initial, "component"
            )
            shingles = self._shingles.join(
                self._stage(oversized.select("row")), "row", "semi"
            )
            links = initial.union(
                self._spanning_links(self._open_groups(oversized), shingles)
            )
        return connected_components(links.union(self._copies), self._stage)

    def pairs(self) -> DataFrame:
        threshold = self._threshold

        def find_all_links(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("doc_id")
            ids = tile["doc_id"].to_numpy()
            src_idx, dst_idx, jaccard = _find_tile_links(tile, threshold)
            return pa.table(
                {"doc_id": ids[src_idx], "to": ids[dst_idx], "jaccard": jaccard}
            )

        tiles = self._tiles(
            self._members.withColumn("probe", F.lit(True)), self._shingles
        )
        links = tiles.applyInArrow(
            find_all_links, "doc_id long, to long, jaccard double"
        )
        all_links = links.unionByName(self._copies.withColumn("jaccard", F.lit(1.0)))
        non_self_links = all_links.filter(F.col("doc_id") != F.col("to"))
        return non_self_links.groupBy("doc_id", "to").agg(
            F.max("jaccard").alias("jaccard")
        )

    def link_counts(self) -> DataFrame:
        threshold = self._threshold

        def count_links(tile: pa.Table) -> pa.Table:
            src_idx, dst_idx, _ = _find_tile_links(tile, threshold)
            dup_counts = tile["copies"].to_numpy()
            n_links = np.zeros(len(tile), np.int64)
            np.add.at(n_links, src_idx, dup_counts[dst_idx])
            np.add.at(n_links, dst_idx, dup_counts[src_idx])
            return pa.table({"digest": tile["digest"], "linked": n_links})

        candidates = self.sets.dropna(subset="digest")
        dup_counts = self._stage(
            candidates.groupBy("digest").agg(F.count("*").alias("copies"))
        )
        weights = candidates.select("row", "digest").join(dup_counts, "digest")
        probes = self._members.withColumn("probe", F.lit(True))
        tiles = self._tiles(probes, self._shingles.join(weights, "row"))
        near_dup_counts = tiles.applyInArrow(count_links, "digest binary, linked long")
        counts = near_dup_counts.union(dup_counts.select("digest", F.col("copies") - 1))
        totals = self._stage_wide(
            counts.groupBy("digest").agg(F.sum("linked").alias("n_links"))
        )
        singletons = self.sets.filter(F.col("digest").isNull()).select(
            "doc_id", F.lit(0)
        )
        return (
            candidates.join(totals, "digest")
            .select("doc_id", "n_links")
            .union(singletons)
        )

    def _stage(self, ids: DataFrame) -> DataFrame:
        """Coalesce and stage a table without shingles, which is small and needs few write tasks."""
        return self._stage_wide(ids.coalesce(self._tasks))

    def _spanning_links(self, members: DataFrame, shingles: DataFrame) -> DataFrame:
        threshold = self._threshold

        def link_to_roots(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("doc_id")
            ids = tile["doc_id"].to_numpy()
            root_ids = ids[cluster_similar_sets(_decode_shingle_sets(tile), threshold)]
            return pa.table({"doc_id": ids, "to": root_ids}).filter(ids != root_ids)

        links = self._tiles(members, shingles).applyInArrow(
            link_to_roots, "doc_id long, to long"
        )
        return self._stage_wide(links)

    def _open_groups(self, members: DataFrame) -> DataFrame:
        """Return unresolved groups, marking members outside the largest component as probes.

        Each cluster becomes a single group or one group per bucket, whichever shuffles less data.
        The former suits near-duplicates of one text, and the latter long chains of different texts.
        """
        buckets = F.array_append("buckets", F.lit(None).cast("long"))
        exploded = self._stage(
            members.withColumn("bucket", F.explode(buckets)).select(
                "row",
                "weight",
                "component",
                F.struct(F.col("group").alias("cluster"), "bucket").alias("group"),
            )
        )
        components = exploded.groupBy("group", "component").agg(
            F.sum("weight").alias("weight")
        )
        probe_chunks = F.ceil((F.sum("weight") - F.max("weight")) / SETS_PER_CHUNK)
        groups = self._stage(
            components.groupBy("group")
            .agg(
                F.max_by("component", "weight").alias("largest"),
                (probe_chunks.cast("double") * F.sum("weight")).alias("cost"),
            )
            .select("*", "group.cluster", F.col("group.bucket").isNull().alias("whole"))
        )
        costs = groups.groupBy("cluster", "whole").agg(F.sum("cost").alias("cost"))
        strategy = costs.groupBy("cluster").agg(
            F.min_by("whole", "cost").alias("whole")
        )
        selected = groups.filter(F.col("cost") > 0).join(
            self._stage(strategy), ["cluster", "whole"]
        )
        is_probe = F.col("component") != F.col("largest")
        return exploded.join(selected, "group").withColumn("probe", is_probe)

    def _tiles(self, members: DataFrame, shingles: DataFrame) -> GroupedData:
        """Build tiles (chunk pairs) that pair each probe with every other member of its group."""
        # Stage first: Spark only splits a skewed join key if no step keyed by group follows.
        members = self._stage(members.select("group", "row", "weight", "probe"))
        is_probe, weight = F.col("probe"), F.col("weight")
        chunk_counts = members.groupBy("group").agg(
            _chunk_count(F.when(is_probe, weight)).alias("probe_chunks"),
            _chunk_count(F.when(~is_probe, weight)).alias("other_chunks"),
        )
        n_probe = F.col("probe_chunks")
        n_rest = F.col("other_chunks")
        chunk = F.col("chunk")
        salt = F.xxhash64("row")
        chunk_id = F.when(is_probe, F.pmod(salt, n_probe)).otherwise(
            n_probe + F.pmod(salt, n_rest)
        )
        partners = F.sequence(
            F.lit(0), F.when(is_probe, n_probe + n_rest).otherwise(n_probe) - 1
        )
        return (
            members.join(self._stage(chunk_counts), "group")
            .join(shingles, "row")
            .withColumn("chunk", chunk_id)
            .withColumn("partner", F.explode(F.array_remove(partners, chunk)))
            .select(
                "group",
                F.least(chunk, "partner").alias("low"),
                F.greatest(chunk, "partner").alias("high"),
                "chunk",
                *shingles.drop("row").columns,
            )
            .groupBy("group", "low", "high")
        )


def _decode_shingle_sets(tile: pa.Table) -> ShingleSets:
    return ShingleSets(*from_binary(tile["shingles"], np.uint64))


def _find_tile_links(
    tile: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both set indices and the similarity of each link owned exclusively by this tile."""
    chunk = tile["chunk"].to_numpy()
    src_idx, dst_idx, jaccard = find_similar_sets(_decode_shingle_sets(tile), threshold)
    # A chunk appears in many tiles, so emit intra-chunk links only when paired with the next chunk.
    is_owned = (chunk[src_idx] != chunk[dst_idx]) | (
        chunk[src_idx] + 1 == tile["high"][0].as_py()
    )
    return src_idx[is_owned], dst_idx[is_owned], jaccard[is_owned]


def _chunk_count(weight: Column) -> Column:
    return F.greatest(F.ceil(F.sum(weight) / SETS_PER_CHUNK), F.lit(1))
