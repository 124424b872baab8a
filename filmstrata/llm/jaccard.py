"""Near-duplicate detection using an exact Jaccard join on word shingles with PPJoin+ filters.

Shingles are sorted by ascending document frequency. Sufficiently similar sets must share a shingle
in their prefixes, so only the prefixes are joined (Xiao et al., 2008). Candidates go through
length, positional and suffix filters, and each pair is verified once.

To avoid comparing all pairs in a cluster of near duplicates, identical sets are deduplicated and
the join runs in two passes. The first compares each set with the representatives of its prefix
shingles, which connects most of each cluster. The second compares the candidates that are still in
different components. No link that could change a component is missed. Use `find_links` to get every
link, at a cost proportional to their number.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from filmstrata.functions.aggregates import row_count
from filmstrata.llm import arrays
from filmstrata.llm.census import ChunkHashStats, map_with_hash_counts
from filmstrata.llm.frames import eager_shuffle_cleanup, select_texts, exclude_documents
from filmstrata.llm.shingles import shingle_sets
from filmstrata.operators.graph import connected_components
from filmstrata.operators.joins import left_enrich, splittable_join
from filmstrata.scratch import materialize, materialize_with_count

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TILE_SETS = 512

_WORDS_PER_BYTE = 1 / 6
_HASH_BITS = 52
_SUFFIX_FILTER_DEPTH = 2


@dataclass(frozen=True)
class Links:
    """The similarity graph of a corpus, with identical sets grouped into equivalence classes.

    A class ID is the smallest doc_id in the class. `members` has (doc_id, n_shingles, class_id)
    for every document, and `pairs` has (a, b), with a < b, for every pair of linked classes.
    """

    members: DataFrame
    pairs: DataFrame

    def per_document(self) -> DataFrame:
        """Return `members` with `n_links`, the count of other rows in its own or linked classes."""
        class_sizes = (
            self.members.filter("n_shingles > 0")
            .groupBy("class_id")
            .agg(row_count("rows"))
        )
        edges = self.pairs.selectExpr("stack(2, a, b, b, a) AS (class_id, other)")
        neighbour_sizes = splittable_join(
            edges, class_sizes.toDF("other", "rows"), ["other"]
        ).drop("other")
        link_counts = neighbour_sizes.unionByName(
            class_sizes.withColumn("rows", col("rows") - 1)
        )
        totals = link_counts.groupBy("class_id").agg(F.sum("rows").alias("n_links"))
        return left_enrich(self.members, totals, ["class_id"]).select(
            *self.members.columns, zeroifnull("n_links").alias("n_links")
        )


def near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) for every row of `docs`.

    Documents are linked if the Jaccard similarity of their `shingle_sets`, computed exactly on
    hashed shingles, is at least `threshold`. A connected component's ID is its smallest doc_id.

    Rows with null text or no words have no links. Rows with a null doc_id have no links and a null
    component. Rows with the same doc_id have separate shingle counts but share their links. Other
    columns are ignored, and empty input produces an empty result.
    """
    min_similarity = _threshold_as_fraction(words, threshold)
    with eager_shuffle_cleanup(docs.sparkSession):
        doc_sets, sets, memberships = _build_equivalence_classes(
            docs, words, min_similarity
        )
        components = _find_components(sets, memberships, min_similarity)
    return left_enrich(
        doc_sets, components.toDF("doc_id", "component"), ["doc_id"]
    ).selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(component, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose doc_id is null or the smallest in its component, preserving all columns."""
    duplicates = near_duplicates(docs, words, threshold).filter(
        "doc_id <> component_id"
    )
    return exclude_documents(docs, duplicates)


def find_links(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    tile_sets: int = TILE_SETS,
) -> Links:
    """Return every link defined by `near_duplicates`, with the same edge-case handling.

    Exact duplicates add no pairs, but n distinct, mutually similar texts produce n(n-1)/2. Sets
    that share a shingle are joined in tiles of about `tile_sets` per side, which distributes the
    work without affecting the result.
    """
    min_similarity = _threshold_as_fraction(words, threshold)
    with eager_shuffle_cleanup(docs.sparkSession):
        doc_sets, sets, memberships = _build_equivalence_classes(
            docs, words, min_similarity
        )
        candidates = _tiled_pairs(
            _prefix_postings(sets, min_similarity), min_similarity, tile_sets
        )
        matches = _verified(candidates, sets, min_similarity).filter("linked")
        pairs = materialize(matches.select("a", "b").distinct())
    classes = memberships.groupBy("doc_id").agg(F.min("id").alias("id"))
    members = left_enrich(doc_sets, classes, ["doc_id"]).selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(id, doc_id) AS class_id"
    )
    return Links(members, pairs)


def _threshold_as_fraction(words: int, threshold: float) -> Fraction:
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need a word or more, and the threshold must be in (0, 1]."
        )
    return Fraction(threshold).limit_denominator(10**6)


def _build_equivalence_classes(
    docs: DataFrame, words: int, least: Fraction
) -> tuple[DataFrame, ...]:
    """Return per-document sets, distinct candidate sets and their (doc_id, id) mapping."""
    doc_sets = materialize(_build_ordered_sets(select_texts(docs), words, least))
    eligible = doc_sets.filter("size(tokens) > 0 AND doc_id IS NOT NULL")
    dedup_aggs = F.min("doc_id").alias("id"), first("tokens").alias("tokens")
    sets = materialize(eligible.groupBy("digest", "size").agg(*dedup_aggs))
    return (
        doc_sets,
        sets,
        splittable_join(eligible, sets, ["digest"]).select("doc_id", "id"),
    )


def _build_ordered_sets(texts: DataFrame, words: int, least: Fraction) -> DataFrame:
    """Return each set's size, digest and sorted `tokens` (shingles shared with other documents).

    Shingles unique to one document sort first and can never match, so only their count is needed.
    A set with too many of them to reach the similarity threshold `least` gets no tokens.
    """

    def extract_hashes(chunk: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        hashes, _ = shingle_sets(chunk["text"], words)
        return hashes, np.zeros(len(hashes), np.uint8)

    def build_token_sets(chunk: pa.Table, hash_stats: ChunkHashStats) -> pa.Table:
        hashes, offsets = shingle_sets(chunk["text"], words)
        shared_indices, shared_stats = hash_stats.about(hashes)
        # Pack the log frequency into the bits above the hash so that tokens sort rarest first.
        log_frequency = (np.log2(shared_stats.counts) * 32).astype(np.int64)
        tokens = log_frequency << _HASH_BITS | (
            hashes[shared_indices] >> 64 - _HASH_BITS
        ).view(np.int64)
        sizes = np.diff(offsets)
        num_shared = np.diff(np.searchsorted(shared_indices, offsets))
        eligible = num_shared * least.denominator >= sizes * least.numerator
        tokens = tokens[np.repeat(eligible, num_shared)]
        bounds = arrays.lengths_to_offsets(num_shared * eligible)
        digests = [None] * len(sizes)
        for row in np.flatnonzero(eligible):
            tokens[bounds[row] : bounds[row + 1]].sort()
            digests[row] = xxhash.xxh3_128_digest(
                hashes[offsets[row] : offsets[row + 1]]
            )
        columns = {"size": sizes, "digest": pa.array(digests, pa.binary())}
        return pa.table(
            {
                "doc_id": chunk["doc_id"],
                **columns,
                "tokens": arrays.to_list_array(tokens, bounds),
            }
        )

    schema = "doc_id bigint, size bigint, digest binary, tokens array<bigint>"
    return map_with_hash_counts(
        texts, _WORDS_PER_BYTE, extract_hashes, build_token_sets, schema
    )


def _find_components(
    sets: DataFrame, memberships: DataFrame, least: Fraction
) -> DataFrame:
    postings = _prefix_postings(sets, least)
    checked_pairs = materialize(
        _verified(_pairs_with_representatives(postings, least), sets, least)
    )
    components = connected_components(
        checked_pairs.filter("linked").select("a", "b").union(memberships)
    )
    unchecked_pairs = _cross_component_pairs(postings, components, least).join(
        checked_pairs, ["a", "b"], "left_anti"
    )
    new_links, num_new_links = materialize_with_count(
        _verified(unchecked_pairs, sets, least).filter("linked").select("a", "b"),
        count("a"),
    )
    return (
        connected_components(components.union(new_links))
        if num_new_links
        else components
    )


def _prefix_postings(sets: DataFrame, least: Fraction) -> DataFrame:
    """Return a posting (token, id, size, rest, indexed) for each prefix token.

    `rest` counts the set's remaining tokens, including this one. For any two similar sets, the
    first common token is in the `indexed` prefix of the smaller set.
    """
    p, q = least.as_integer_ratio()
    prefix = f"slice(tokens, 1, int(size(tokens) - (size * {p} + {q - 1}) div {q} + 1))"
    return (
        sets.selectExpr(
            "id", "size", "size(tokens) AS n", f"posexplode({prefix}) AS (at, token)"
        )
        .selectExpr("token", "id", "size", "bigint(n - at) AS rest")
        .withColumn("indexed", expr(f"rest * {p + q} >= size * {2 * p}"))
    )


def _passes_candidate_filters(least: Fraction) -> Column:
    """Build the length and positional filter predicate for a posting and the `other` posting."""
    p, q = least.as_integer_ratio()
    return expr(
        f"least(size, other.size) * {q} >= greatest(size, other.size) * {p} AND "
        f"least(rest, other.rest) * {p + q} >= (size + other.size) * {p}"
    )


def _distinct_pairs(candidates: DataFrame, least: Fraction) -> DataFrame:
    filtered = candidates.filter(_passes_candidate_filters(least)).filter(
        "id <> other.id"
    )
    return filtered.selectExpr(
        "least(id, other.id) AS a", "greatest(id, other.id) AS b"
    ).distinct()


def _tiled_pairs(postings: DataFrame, least: Fraction, tile_sets: int) -> DataFrame:
    """Return all candidate pairs, hashing each token's sets into bands with a tile per band pair."""
    token_counts = postings.groupBy("token").agg(row_count("sets")).filter("sets > 1")
    num_bands = ceil(col("sets") / tile_sets)
    band = pmod(xxhash64("id"), num_bands)
    all_bands = explode(sequence(lit(0), num_bands - 1))
    shared_postings = materialize(splittable_join(postings, token_counts, ["token"]))
    probes = shared_postings.withColumn("down", band).withColumn("across", all_bands)
    index = shared_postings.filter("indexed").select(
        "token",
        all_bands.alias("down"),
        band.alias("across"),
        expr("struct(id, size, rest) AS other"),
    )
    candidates = splittable_join(probes, index, ["token", "down", "across"])
    return _distinct_pairs(
        candidates.filter("(size, id) > (other.size, other.id)"), least
    )


def _pairs_with_representatives(postings: DataFrame, least: Fraction) -> DataFrame:
    """Pair each posting with two representative sets for its token.

    One is the set with the smallest fraction of shingles before the token; the other is random.
    """
    central_rep = expr("min(struct(-rest / size AS rank, id, size, rest)) AS central")
    random_rep = expr("min(struct(double(hash(id)) AS rank, id, size, rest)) AS random")
    representatives = (
        postings.filter("indexed").groupBy("token").agg(central_rep, random_rep)
    )
    candidates = splittable_join(postings, representatives, ["token"])
    representative = explode(array("central", "random"))
    return _distinct_pairs(candidates.withColumn("other", representative), least)


def _cross_component_pairs(
    postings: DataFrame, components: DataFrame, least: Fraction
) -> DataFrame:
    """Return cross-component candidates without self-joining each token's largest component."""
    labelled = materialize(
        left_enrich(postings, components.toDF("id", "component"), ["id"]).withColumn(
            "component", coalesce("component", "id")
        )
    )
    multi_component_tokens = (
        labelled.groupBy("token", "component")
        .agg(row_count("sets"))
        .groupBy("token")
        .agg(
            F.max(struct("sets", "component"))["component"].alias("largest"),
            row_count("parts"),
        )
        .filter("parts > 1")
    )
    unresolved = splittable_join(labelled, multi_component_tokens, ["token"])
    unresolved = materialize(
        unresolved.withColumn("inside", expr("component = largest"))
    )
    index = unresolved.filter("indexed").selectExpr(
        "token", "inside AS meets_inside", "struct(id, size, rest, component) AS other"
    )
    probes = unresolved.withColumn(
        "meets_inside", expr("explode(if(inside, array(false), array(false, true)))")
    )
    candidates = splittable_join(probes, index, ["token", "meets_inside"]).filter(
        "component <> other.component AND (size, id) > (other.size, other.id)"
    )
    return _distinct_pairs(candidates, least)


def _verified(pairs: DataFrame, sets: DataFrame, least: Fraction) -> DataFrame:
    """Check each candidate pair against the similarity threshold and return (a, b, linked)."""
    for side in "ab":
        side_sets = sets.selectExpr(
            f"id AS {side}", f"size AS size_{side}", f"tokens AS tokens_{side}"
        )
        pairs = splittable_join(pairs, side_sets, [side])
    return pairs.mapInArrow(
        partial(_verify_candidates, least), "a bigint, b bigint, linked boolean"
    )


def _verify_candidates(
    least: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    p, q = least.as_integer_ratio()

    def iter_rows(list_array: pa.ListArray) -> Iterator[np.ndarray]:
        values = list_array.flatten().to_numpy()
        return (
            values[start:end]
            for start, end in pairwise(arrays.list_offsets(list_array))
        )

    for batch in arrays.split_batches(batches, "tokens_a"):
        total_sizes = batch["size_a"].to_numpy() + batch["size_b"].to_numpy()
        min_overlap = (total_sizes * p + p + q - 1) // (p + q)
        linked = map(
            has_overlap,
            iter_rows(batch["tokens_a"]),
            iter_rows(batch["tokens_b"]),
            min_overlap.tolist(),
        )
        yield batch.select(["a", "b"]).append_column(
            "linked", pa.array(linked, pa.bool_())
        )


def has_overlap(x: np.ndarray, y: np.ndarray, needed: int) -> bool:
    """Return whether two sorted arrays share at least `needed` tokens. Requires `needed` >= 1."""
    if min(len(x), len(y)) < needed:
        return False
    last_prefix_token = min(x[len(x) - needed], y[len(y) - needed])
    i = x.searchsorted(last_prefix_token, "right")
    j = y.searchsorted(last_prefix_token, "right")
    needed -= _intersection_size(x[:i], y[:j])
    x, y = x[i:], y[j:]
    if _hamming_lower_bound(x, y, _SUFFIX_FILTER_DEPTH) > len(x) + len(y) - 2 * needed:
        return False
    return _intersection_size(x, y) >= needed


def _intersection_size(x: np.ndarray, y: np.ndarray) -> int:
    return len(np.intersect1d(x, y, assume_unique=True))


def _hamming_lower_bound(x: np.ndarray, y: np.ndarray, depth: int) -> int:
    """Return a lower bound on the Hamming distance, for the suffix filter.

    Both arrays are split recursively at a pivot token, and the length differences are summed.
    """
    if not (depth and len(x) and len(y)):
        return abs(len(x) - len(y))
    middle = len(y) // 2
    low = x.searchsorted(y[middle])
    high = x.searchsorted(y[middle], "right")
    left_distance = _hamming_lower_bound(x[:low], y[:middle], depth - 1)
    return (
        left_distance
        + int(low == high)
        + _hamming_lower_bound(x[high:], y[middle + 1 :], depth - 1)
    )
