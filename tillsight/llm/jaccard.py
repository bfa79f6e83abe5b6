"""Near-duplicate document clustering using an exact Jaccard similarity join on word shingles.

The join uses adaptive prefix filtering (Wang, Li and Feng, "Can we beat the prefix filtering?",
2012). Candidate pairs come from the posting lists of each text's rarest shingles. A pair is verified
only if its prefixes share enough shingles: :mod:`tillsight.llm.shingles` extends prefixes based on
estimated cost, and longer prefixes require more matches.

To avoid quadratic cost on large groups of near-duplicates, each text is compared with only one
posting list leader per round while many candidate pairs remain. Texts in the same component need
no further comparison, and a final round checks all remaining cross-component pairs. The resulting
components are identical to those of the full join.
"""

import math
from fractions import Fraction
from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.components import connected_components, with_component
from tillsight.llm.corpus import materialize, sanitized_text
from tillsight.llm.shingles import LEVELS_PER_DOUBLING, build_ordered_sets
from tillsight.operators.joins import lookup_join
from tillsight.session import create_small_dataframe

# Split posting lists into slices of about this many texts, capped at enough slices to keep every task busy.
_SLICE_POSTINGS = 256
_SLICES_PER_PARTITION = 8

# At or below this many pairs per posting, checking all pairs is cheaper than another round of leader comparisons.
_SMALL_PAIR_LIMIT = 4


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``component_size`` and ``kept`` for each input row.

    Text is split on ASCII whitespace, with A to Z lowercased. Its shingle set contains the distinct
    sequences of ``shingle_words`` words; a shorter text forms a single shingle. Two documents are
    linked when the Jaccard similarity of their sets is at least ``threshold``, checked using integer
    arithmetic. Shingles are compared by 64-bit hashes.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and ``kept`` flags that document.
    A text without words has no links. Links depend only on text, not on ids.
    Null ids sort last, and ties between equal ids are broken by a hash of the text.
    """
    return _assign_duplicate_groups(docs, shingle_words, threshold).drop("fingerprint")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the kept row of each group with all its columns, deduplicating rows with the same id and text."""
    row_key = F.concat(
        "fingerprint",
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"),
    )
    kept_keys = (
        _assign_duplicate_groups(docs, shingle_words, threshold)
        .filter("kept")
        .select(row_key.alias("key"))
    )
    rows = docs.select(F.struct("*").alias("row"), "doc_id", _fingerprint()).select(
        "row", row_key.alias("key")
    )
    return (
        rows.dropDuplicates(["key"]).join(kept_keys, "key", "left_semi").select("row.*")
    )


class SimilarityJoin(NamedTuple):
    """Join result: ``links`` pairs distinct texts by ``text_id``, and ``members`` maps documents to texts."""

    links: DataFrame
    members: DataFrame


def similarity_join(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> SimilarityJoin:
    """Return every link defined by :func:`near_duplicate_groups`, for callers that need the individual pairs.

    ``links`` has ``text_id``, ``other_text_id`` and ``similarity`` once for each linked pair of distinct
    texts, so it grows quadratically with the size of a near-duplicate group. ``members`` has one row per input row:
    ``doc_id``, ``text_id``, ``n_shingles`` and ``n_links``, the number of other rows directly linked to it.
    """
    rows, sets, ratio = _build_shingle_sets(docs, shingle_words, threshold)
    eligible_sets = sets.filter("matches IS NOT NULL")
    posting_lists = materialize(
        _active_posting_lists(
            _build_prefix_postings(eligible_sets, ratio).withColumn(
                "class", F.col("node")
            ),
            attempt=0,
        )
    )
    candidates = materialize(
        _cross_component_pairs(
            posting_lists.filter(_is_outside_leader_component()), posting_lists
        )
    )
    links = materialize(_verify_candidates(candidates, eligible_sets, ratio))

    members = materialize(
        lookup_join(
            rows,
            sets.select("fingerprint", "node", "size"),
            "fingerprint",
            row_id="doc_id",
        )
    )
    copy_counts = materialize(members.filter("size > 0").groupBy("node").count())
    symmetric_links = links.select("node", "other").union(links.select("other", "node"))
    neighbor_counts = lookup_join(
        symmetric_links, copy_counts, "node", row_id="other"
    ).select("other", "count")
    link_counts = (
        copy_counts.union(neighbor_counts)
        .groupBy("node")
        .agg((F.sum("count") - 1).alias("n_links"))
    )
    member_stats = lookup_join(members, link_counts, "node", row_id="doc_id").select(
        "doc_id", "node", "size", F.zeroifnull("n_links")
    )
    return SimilarityJoin(
        links.toDF("text_id", "other_text_id", "similarity"),
        member_stats.toDF("doc_id", "text_id", "n_shingles", "n_links"),
    )


def _fingerprint() -> Column:
    return F.unhex(F.substring(F.sha2(sanitized_text(), 256), 1, 32)).alias(
        "fingerprint"
    )


def _build_shingle_sets(
    docs: DataFrame, shingle_words: int, threshold: float
) -> tuple[DataFrame, DataFrame, Fraction]:
    """Return row fingerprints, each distinct text's ordered set with a ``node`` id, and the threshold as a fraction."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    ratio = Fraction(threshold).limit_denominator(10**6)
    rows = materialize(
        docs.select(
            "doc_id", _fingerprint(), F.octet_length(sanitized_text()).alias("bytes")
        )
    )
    text_bytes = rows.agg(F.sum("bytes")).first()[0] or 0
    sets = build_ordered_sets(
        docs.select(_fingerprint(), sanitized_text().alias("text")),
        text_bytes,
        shingle_words,
        ratio,
    )
    return (
        rows.drop("bytes"),
        materialize(sets.withColumn("node", F.monotonically_increasing_id())),
        ratio,
    )


def _is_outside_leader_component() -> Column:
    return F.col("class") != F.col("leader.class")


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    rows, sets, ratio = _build_shingle_sets(docs, shingle_words, threshold)
    texts = with_component(
        sets.select("fingerprint", "node", "size"),
        _find_component_roots(sets.filter("matches IS NOT NULL"), ratio),
    )
    members = materialize(
        lookup_join(rows, texts.drop("node"), "fingerprint", row_id="doc_id")
    )
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("is_null"), "doc_id", "fingerprint"
    )
    groups = (
        members.filter("size > 0")
        .groupBy("class")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("rows"))
    )
    representative = F.coalesce("first", sort_key)
    return lookup_join(members, groups, "class", row_id="doc_id").select(
        "doc_id",
        "fingerprint",
        F.col("size").alias("n_shingles"),
        representative["doc_id"].alias("component_id"),
        F.coalesce("rows", F.lit(1)).alias("component_size"),
        (representative == sort_key).alias("kept"),
    )


def _find_component_roots(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute the connected components of the similarity graph over the shingle sets."""
    roots = create_small_dataframe(sets.sparkSession, [], "node long, root long")
    postings = _build_prefix_postings(sets, threshold)
    prev_pair_count = math.inf
    for attempt in count():
        posting_lists = materialize(
            _active_posting_lists(with_component(postings, roots), attempt)
        )
        posting_count, pair_count = posting_lists.agg(
            F.count("*"),
            F.sum(
                F.when(_is_outside_leader_component(), F.col("length").cast("double"))
            ),
        ).first()
        if not pair_count:
            break
        is_final_round = (
            pair_count <= _SMALL_PAIR_LIMIT * posting_count
            or pair_count > prev_pair_count / 2
        )
        probe_postings = posting_lists.filter(_is_outside_leader_component())
        candidates = materialize(
            _cross_component_pairs(probe_postings, posting_lists)
            if is_final_round
            else _leader_pairs(probe_postings, attempt)
        )
        roots = connected_components(
            _verify_candidates(candidates, sets, threshold)
            .drop("similarity")
            .union(roots)
        )
        if is_final_round:
            break
        postings = posting_lists.select(*postings.columns)
        prev_pair_count = pair_count
    return roots


def _build_prefix_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one posting per shingle in each base prefix.

    If a shingle is the first one two sets share, their overlap is bounded by the shingles remaining
    from that position. ``reach`` is the maximum size of the other set that could still meet the threshold.
    """
    exploded_prefix = F.posexplode(F.arrays_zip("prefix", "levels")).alias(
        "at", "entry"
    )
    entries = sets.select("node", "size", "n_shared", exploded_prefix)
    max_combined_size = F.expr(
        f"(n_shared - at) * {threshold.denominator + threshold.numerator} DIV {threshold.numerator}"
    )
    max_slices = _SLICES_PER_PARTITION * int(
        sets.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    estimated_frequency = F.pow(2.0, F.col("entry.levels") / LEVELS_PER_DOUBLING)
    slice_count = F.least(
        F.ceil(estimated_frequency / _SLICE_POSTINGS), F.lit(max_slices)
    )
    return entries.filter("entry.levels IS NOT NULL").select(
        F.col("entry.prefix").alias("shingle"),
        slice_count.alias("slices"),
        F.pmod(F.xxhash64("node"), slice_count).alias("slice"),
        "node",
        "size",
        (max_combined_size - F.col("size")).alias("reach"),
    )


def _replicate_across_slices(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    ).drop("slices")


def _active_posting_lists(postings: DataFrame, attempt: int) -> DataFrame:
    """Return postings that could still merge two components, with their list's ``length`` and ``leader``.

    The leader comes from the list's largest component. The first attempt picks the text with the fewest
    shingles unique to it, which is near the center of a near-duplicate group. Later attempts pick at random.
    """
    size, reach = F.col("size"), F.col("reach")
    leader_score = (
        F.xxhash64("node", "shingle", F.lit(attempt)) if attempt else reach / size
    )
    # The smaller set in a linked pair must have a ``reach`` of at least its own size.
    can_be_smaller = reach >= size
    component_stats = postings.groupBy("shingle", "slices", "class").agg(
        F.count("*").alias("members"),
        F.max(
            F.struct(leader_score.alias("merit"), "node", "class", "size", "reach")
        ).alias("best"),
        F.min(F.when(can_be_smaller, size)).alias("least_size"),
        F.max(F.when(can_be_smaller, reach)).alias("most_reach"),
    )
    list_stats = component_stats.groupBy("shingle", "slices").agg(
        F.count("*").alias("classes"),
        F.sum("members").alias("length"),
        F.max(F.struct("members", "best"))["best"].dropFields("merit").alias("leader"),
        F.min("least_size").alias("least_size"),
        F.max("most_reach").alias("most_reach"),
    )
    active_lists = _replicate_across_slices(
        list_stats.filter("classes > 1 AND least_size IS NOT NULL")
    )
    in_range = (reach >= F.col("least_size")) & (size <= F.col("most_reach"))
    return (
        postings.join(active_lists, ["shingle", "slice"])
        .filter(in_range)
        .select(*postings.columns, "length", "leader")
    )


def _within_reach(other: Column) -> Column:
    return (other["size"] <= F.col("reach")) & (F.col("size") <= other["reach"])


def _leader_pairs(probe_postings: DataFrame, attempt: int) -> DataFrame:
    """Pair each text with one randomly chosen leader from its posting lists."""
    sampled_leader = F.min_by(
        "leader.node", F.xxhash64("node", "shingle", F.lit(attempt))
    )
    return (
        probe_postings.filter(_within_reach(F.col("leader")))
        .groupBy("node")
        .agg(sampled_leader.alias("other"))
    )


def _cross_component_pairs(
    probe_postings: DataFrame, posting_lists: DataFrame
) -> DataFrame:
    """Return all cross-component candidate pairs without generating pairs within a list's largest component."""
    partners = posting_lists.select(
        "shingle", "slice", F.struct("node", "class", "size", "reach").alias("partner")
    )
    partner = F.col("partner")
    is_canonical_pair = (partner["class"] == F.col("leader.class")) | (
        partner["class"] < F.col("class")
    )
    pairs = (
        _replicate_across_slices(probe_postings)
        .join(partners, ["shingle", "slice"])
        .filter(is_canonical_pair & _within_reach(partner))
    )
    node_cols = "node", "partner.node"
    return pairs.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("other")
    ).distinct()


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return candidates that meet the threshold. Full sets are joined only for pairs that pass the prefix filter."""

    def join_sets(pairs: DataFrame, *fields: str) -> DataFrame:
        def join_side(df: DataFrame, node_cols: tuple[str, str]) -> DataFrame:
            lookup = sets.select(
                F.col("node").alias(node_cols[0]),
                F.struct(*fields).alias(f"{node_cols[0]}_set"),
            )
            return lookup_join(
                df, lookup, node_cols[0], "inner", row_id=node_cols[1], probe=candidates
            )

        return reduce(join_side, [("node", "other"), ("other", "node")], pairs)

    def intersection_size(get_shingles) -> Column:
        return F.size(
            F.array_intersect(
                get_shingles(F.col("node_set")), get_shingles(F.col("other_set"))
            )
        )

    divisor = threshold.numerator + threshold.denominator
    min_overlap = F.expr(
        f"((node_set.size + other_set.size) * {threshold.numerator} + {divisor - 1}) DIV {divisor}"
    )
    required_matches = F.least("node_set.matches", "other_set.matches")

    def slice_prefix(shingle_set: Column) -> Column:
        return F.slice(
            shingle_set["prefix"],
            1,
            F.greatest(
                shingle_set["n_shared"] - min_overlap + required_matches, F.lit(0)
            ).cast("int"),
        )

    filtered_pairs = join_sets(
        candidates, "size", "n_shared", "matches", "prefix"
    ).filter(intersection_size(slice_prefix) >= required_matches)
    pairs_with_sets = join_sets(
        filtered_pairs.select("node", "other"), "size", "prefix", "suffix"
    )
    overlap = intersection_size(
        lambda shingle_set: F.concat(shingle_set["prefix"], shingle_set["suffix"])
    )
    similarity = overlap / (F.col("node_set.size") + F.col("other_set.size") - overlap)
    return pairs_with_sets.filter(overlap >= min_overlap).select(
        "node", "other", similarity.alias("similarity")
    )
