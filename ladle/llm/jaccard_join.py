"""Exact near-duplicate detection: a Jaccard self-join on word shingles using signature trees.

A single tree over the whole corpus would prune nothing, as its upper bitmaps would be saturated.
The corpus is therefore partitioned into cells of bounded size, each with its own tree, so that
every similar pair shares at least one cell. This relies on prefix filtering: with shingles sorted
by ascending frequency, similar sets must share one of their first few (Bayardo, Ma and Srikant,
2007). All sets that share a prefix shingle go into one candidate *block*, keyed by their smallest
``text_id`` (``leader``). Small blocks are packed into shared cells, and large blocks are split
across many.

A document's set holds the 64-bit hashes of its distinct ``shingle_words``-word n-grams, with ASCII
letters lowercased. A shorter text yields one shingle. Null texts and texts without words never
match.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from ladle.llm import arrays, corpus
from ladle.llm.corpus import DOCUMENT_KEY_COLUMNS, store
from ladle.llm.frequencies import CountLookup, with_corpus_counts
from ladle.llm.signature_tree import SignatureTree
from ladle.llm.words import rolling_hashes, tokenize_on_whitespace
from ladle.operators.components import connected_components
from ladle.operators.joins import join_to_aggregate, union_by_name

# Target total weight per cell. A set's weight is its size plus a fixed overhead.
CELL_WEIGHT = 500_000
_PER_SET_OVERHEAD = 1000

_PASSTHROUGH_COLUMNS = ["text_id", "digest", "first_id", *DOCUMENT_KEY_COLUMNS]
_SHINGLE_SETS_SCHEMA = (
    "text_id bigint, digest binary, first_id bigint, sort_id bigint, text_hash bigint, "
    "n_shingles bigint, n_shared bigint, shingles binary, rarest array<bigint>"
)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.75,
    cell_weight: int = CELL_WEIGHT,
) -> DataFrame:
    """Group documents into connected components of pairs with Jaccard similarity >= ``threshold``.

    Adds ``n_shingles``, ``component_id`` (the group's smallest ``doc_id``, null if it has none)
    and ``is_first``, which is true for the group's earliest document. The cost of a group of
    near-duplicates scales with its size, not with its number of pairs.
    """
    groups = _assign_duplicate_groups(docs, shingle_words, threshold, cell_weight)
    docs = corpus.attach(docs, groups, "component_id", digest=corpus.text_digest())

    n_shingles = col("component_id.n_shingles")
    first = col("component_id.first")
    is_first = struct(*corpus.document_key()) == first.dropFields("first_id")
    return docs.withColumns(
        {
            "n_shingles": n_shingles,
            "component_id": when(n_shingles > 0, first["first_id"]).otherwise(
                col("doc_id")
            ),
            "is_first": (n_shingles == 0) | is_first,
        }
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep one row for the earliest document in each group, preserving the columns of ``docs``.

    A document without words forms its own group, so it is retained.
    """
    groups = _assign_duplicate_groups(docs, shingle_words, threshold, CELL_WEIGHT)
    first_docs = groups.select("component_id.first.*").select(
        *DOCUMENT_KEY_COLUMNS, lit(True).alias("is_first")
    )
    unique_docs = docs.groupBy(*corpus.document_key()).agg(
        F.first(struct("*")).alias("row")
    )
    has_words = coalesce(col("row.text").rlike(r"[^\x20\x09-\x0D]"), lit(False))
    flagged = unique_docs.join(
        first_docs.distinct().hint("merge"), DOCUMENT_KEY_COLUMNS, "left"
    )
    return flagged.filter(col("is_first") | ~has_words).select("row.*")


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.75,
    cell_weight: int = CELL_WEIGHT,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts and a mapping from documents to texts.

    The pairs have ``left_id``, ``right_id`` and ``jaccard``; each text is identified by the
    smallest id among its exact duplicates. The second DataFrame maps each row's ``doc_id`` to that
    ``representative_id``.
    """
    self_join = _SimilaritySelfJoin(docs, shingle_words, threshold, cell_weight)
    pairs = self_join.all_links()
    id_lookup = self_join.sets.select("text_id", "first_id")
    pairs = join_to_aggregate(pairs, id_lookup.toDF("a", "id_a"), "a")
    pairs = join_to_aggregate(pairs, id_lookup.toDF("b", "id_b"), "b")
    sorted_ids = array_sort(array("id_a", "id_b"))
    representatives = self_join.sets.select(
        "digest", col("first_id").alias("representative_id")
    )
    members = corpus.attach(
        docs, representatives, "representative_id", digest=corpus.text_digest()
    )
    return (
        pairs.select(
            sorted_ids[0].alias("left_id"), sorted_ids[1].alias("right_id"), "jaccard"
        ),
        members.select("doc_id", "representative_id"),
    )


@corpus.stored_step
def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, threshold: float, cell_weight: int
) -> DataFrame:
    """Map each text's ``digest`` to its ``n_shingles`` and the ``first`` document of its group."""
    self_join = _SimilaritySelfJoin(docs, shingle_words, threshold, cell_weight)
    matched = self_join.sets.join(self_join.components(), "text_id")
    own_key = struct(*DOCUMENT_KEY_COLUMNS, "first_id")
    first_docs = matched.groupBy("group").agg(F.min(own_key).alias("first"))
    first_docs = join_to_aggregate(
        matched.select("text_id", "group"), first_docs, "group"
    )
    assignment = struct("n_shingles", coalesce("first", own_key).alias("first"))
    return self_join.sets.join(first_docs, "text_id", "left").select(
        "digest", assignment.alias("component_id")
    )


class _SimilaritySelfJoin:
    """Jaccard self-join over the shingle ``sets`` of distinct texts.

    ``members`` assigns texts to candidate blocks, keyed by ``leader``.
    """

    def __init__(
        self, docs: DataFrame, shingle_words: int, threshold: float, cell_weight: int
    ):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingle_words must be at least 1, and threshold above 0 and up to 1"
            )
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        self.cell_weight = cell_weight
        self.sets = _sets(corpus.deduplicate_texts(docs), shingle_words, self.threshold)
        members = store(self._neighbours())
        block_sizes = members.groupBy("leader").agg(
            ceil(F.sum("weight") / cell_weight).alias("n_parts"),
            floor(log(4.0, F.max("weight") - _PER_SET_OVERHEAD)).alias("size_class"),
        )
        self.members = store(join_to_aggregate(members, block_sizes, "leader"))

    def components(self) -> DataFrame:
        """Return the connected component (``group``) of each ``text_id`` that has a match.

        Each large block is first hash-partitioned twice with different salts, which connects any
        dense cluster in it. Only the sets outside its largest component then need to be compared
        with all the others.
        """
        large_blocks = self.members.filter(col("n_parts") > 1)
        salted_keys = [
            xxhash64("leader", lit(salt), _hash_bucket("n_parts", salt))
            for salt in range(2)
        ]
        assignments = union_by_name(
            [
                self._packed(),
                large_blocks.withColumn("cell", explode(array(*salted_keys))),
            ]
        )
        edges = store(
            self._links(assignments.withColumn("group", col("text_id")), spanning=True)
        )
        groups = connected_components(edges).toDF("text_id", "group")
        if large_blocks.isEmpty():
            return groups

        large_blocks = join_to_aggregate(large_blocks, groups, "text_id", "left")
        large_blocks = store(
            large_blocks.withColumn("group", coalesce("group", "text_id"))
        )
        weights = large_blocks.groupBy("leader", "group").agg(
            F.sum("weight").alias("weight")
        )
        largest_groups = weights.groupBy("leader").agg(
            F.max(struct("weight", "group")).alias("main")
        )
        in_largest = col("group") == col("main.group")
        assignments = self._paired(
            join_to_aggregate(large_blocks, largest_groups, "leader").withColumn(
                "settled", in_largest
            )
        )
        if (new_edges := store(self._links(assignments, spanning=True))).isEmpty():
            return groups
        return connected_components(union_by_name([edges, new_edges])).toDF(
            "text_id", "group"
        )

    def all_links(self) -> DataFrame:
        """Return every similar pair of text ids (``a``, ``b``) exactly once."""
        large_blocks = self.members.filter(col("n_parts") > 1).withColumn(
            "settled", lit(False)
        )
        assignments = union_by_name(
            [self._packed(), self._paired(large_blocks)]
        ).withColumn("group", col("text_id"))
        return self._links(assignments, spanning=False)

    def _neighbours(self) -> DataFrame:
        p, q = self.threshold.as_integer_ratio()
        # Positional filter: if this is the first shingle two sets share, only later shingles can
        # add to the overlap, which bounds the size of a match (Xiao, Wang, Lin and Yu, 2008).
        max_match_size = expr(f"(n_shared - pos) * {p + q} div {p} - n_shingles").alias(
            "reach"
        )
        postings = self.sets.select("*", posexplode("rarest")).select(
            "text_id", "n_shingles", col("col").alias("shingle"), max_match_size
        )
        shingle_stats = postings.groupBy("shingle").agg(
            F.min("text_id").alias("leader"),
            F.min("n_shingles").alias("smallest"),
            F.max("reach").alias("widest_reach"),
            count("*").alias("n_sets"),
        )
        weight = least(col("n_shingles"), lit(self.cell_weight)) + _PER_SET_OVERHEAD
        return (
            join_to_aggregate(postings, shingle_stats.filter("n_sets > 1"), "shingle")
            .filter("smallest <= reach AND n_shingles <= widest_reach")
            .select("leader", "text_id", weight.alias("weight"))
            .distinct()
        )

    def _packed(self) -> DataFrame:
        """Pack small blocks into shared cells by size class, so bitmap widths suit their sets."""
        small_blocks = self.members.filter(col("n_parts") == 1)
        n_cells = math.ceil(
            (small_blocks.agg(F.sum("weight")).first()[0] or 1) / self.cell_weight
        )
        bucket = pmod(xxhash64("leader"), lit(n_cells))
        return small_blocks.withColumn("cell", xxhash64("size_class", bucket))

    def _paired(self, members: DataFrame) -> DataFrame:
        """Assign a cell to each pair of a block's partitions, unless both hold ``settled`` sets.

        ``settled`` marks sets that are already connected in the block's largest component.
        """
        is_settled = col("settled")
        n_open = col("n_open")
        n_settled = col("n_settled")
        partition_counts = members.groupBy("leader").agg(
            *(
                ceil(
                    F.sum(col("weight") * condition.cast("int")) / self.cell_weight
                ).alias(name)
                for name, condition in (
                    ("n_open", ~is_settled),
                    ("n_settled", is_settled),
                )
            )
        )
        partition_id = when(
            is_settled, n_open + _hash_bucket("n_settled", 2)
        ).otherwise(_hash_bucket("n_open", 2))
        last_partition_id = when(is_settled, n_open).otherwise(n_open + n_settled) - 1
        cell_id = xxhash64("leader", least("part", "other"), greatest("part", "other"))
        return (
            join_to_aggregate(members, partition_counts.filter(n_open > 0), "leader")
            .withColumn("part", partition_id)
            .withColumn("other", explode(sequence(lit(0), last_partition_id)))
            .withColumn("cell", cell_id)
        )

    def _links(self, assignments: DataFrame, spanning: bool) -> DataFrame:
        threshold = self.threshold

        def find_pairs_in_cell(cell: pa.Table) -> pa.Table:
            # Break ties on text_id so that a retried task selects the same pairs.
            sort_columns = "leader", "group", "n_shingles", "text_id"
            cell = cell.sort_by([(name, "ascending") for name in sort_columns])
            tokens, offsets = arrays.packed_view(cell["shingles"], np.uint64)
            tree = SignatureTree(tokens, offsets, cell["group"].to_numpy())
            pairs = np.fromiter(tree.links(threshold, spanning), "i8, i8, f8")
            text_ids = cell["text_id"].to_numpy()
            a, b = np.sort([text_ids[pairs["f0"]], text_ids[pairs["f1"]]], axis=0)
            return pa.table({"a": a, "b": b, "jaccard": pairs["f2"]})

        cell_members = assignments.groupBy("cell", "text_id", "group").agg(
            F.min("leader").alias("leader")
        )
        sets = self.sets.filter(length("shingles") > 0).select(
            "text_id", "n_shingles", "shingles"
        )
        cells = cell_members.join(sets, "text_id").groupBy("cell")
        return cells.applyInArrow(
            find_pairs_in_cell, "a bigint, b bigint, jaccard double"
        ).distinct()


def _hash_bucket(n_buckets_col: str, salt: int) -> Column:
    return pmod(xxhash64("text_id", lit(salt)), col(n_buckets_col))


def _sets(texts: DataFrame, shingle_words: int, threshold: Fraction) -> DataFrame:
    """Compute each text's shingle set and its prefix (``rarest``), which any match must overlap.

    Shingles unique to one text sort first and are excluded from the prefix. Most texts have so
    many of them that the prefix is empty, in which case the set is not stored.
    """

    def build_sets_batch(
        batch: pa.RecordBatch, lookup_counts: CountLookup
    ) -> pa.RecordBatch:
        shingles, offsets = _build_shingle_sets(batch["text"], shingle_words)
        sizes = np.diff(offsets)
        counts = lookup_counts(shingles)
        row_ids = arrays.offsets_to_segment_ids(offsets)
        n_shared = np.diff(arrays.lengths_to_offsets(counts > 1)[offsets])
        min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
        prefix_lengths = np.where(
            sizes > 0, np.maximum(n_shared - min_overlap + 1, 0), 0
        )
        is_candidate = prefix_lengths > 0

        shared_idx = np.flatnonzero((counts > 1) & is_candidate[row_ids])
        shared_idx = shared_idx[
            np.argsort(row_ids[shared_idx] << 32 | counts[shared_idx], kind="stable")
        ]
        prefix_idx = shared_idx[
            arrays.concat_ranges(
                arrays.lengths_to_offsets(n_shared * is_candidate)[:-1], prefix_lengths
            )
        ]
        candidate_sets = shingles[is_candidate[row_ids]], arrays.lengths_to_offsets(
            sizes * is_candidate
        )
        return pa.record_batch(
            {
                **{name: batch[name] for name in _PASSTHROUGH_COLUMNS},
                "n_shingles": sizes,
                "n_shared": n_shared,
                "shingles": arrays.packed_array(*candidate_sets),
                "rarest": arrays.list_array(
                    shingles[prefix_idx].view(np.int64),
                    arrays.lengths_to_offsets(prefix_lengths),
                ),
            }
        )

    def extract_shingles(values: pa.Array) -> np.ndarray:
        return _build_shingle_sets(values, shingle_words)[0]

    return store(
        with_corpus_counts(
            texts,
            extract_shingles,
            build_sets_batch,
            _SHINGLE_SETS_SCHEMA,
            bytes_per_key=6,
        )
    )


def _build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words = tokenize_on_whitespace(texts)
    n_words = np.diff(words.offsets)
    # Zero-pad each text so that a short text still yields one full shingle.
    starts = words.offsets + (shingle_words - 1) * np.arange(len(words.offsets))
    padded = np.zeros(starts[-1], np.uint64)
    padded[arrays.concat_ranges(starts[:-1], n_words)] = words.hashes()
    counts = np.maximum(n_words - shingle_words + 1, n_words > 0)
    shingles = arrays.mix64(
        rolling_hashes(padded, shingle_words)[arrays.concat_ranges(starts[:-1], counts)]
    )

    offsets = arrays.lengths_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_new = arrays.run_start_mask(shingles)
    is_new[offsets[:-1][counts > 0]] = True
    return shingles[is_new], arrays.lengths_to_offsets(is_new)[offsets]
