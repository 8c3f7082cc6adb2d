"""Candidate pair generation with prefix filtering, which avoids an all-pairs comparison.

If all sets use the same token order, two sets that share ``k`` tokens must share one in their *prefixes*, which
exclude the last ``k - 1`` tokens (Chaudhuri, Ganti and Kaushik, 2006). The search then becomes an equi-join on
prefix tokens, whose condition prunes most pairs by size, position (Xiao et al., 2008) and signature.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    posexplode_outer,
)

from basketloom import settings
from basketloom.operators.common.sides import add_side_suffix
from basketloom.operators.common.skew import Crowds
from basketloom.operators.common.tuning import prefilter_by_keys
from basketloom.operators.similarity.measures import (
    Jaccard,
    Measure,
    ExtendedPrefixMeasure,
)
from basketloom.operators.similarity.sets import SetCollection

_SIZE_BANDS_PER_DOUBLING = 2


def _with_prefix(sets: DataFrame, min_overlap: Column) -> DataFrame:
    """Add a ``prefix`` column: the leading tokens whose remaining size or weight is at least ``min_overlap``.

    In an approximate join, the prefix is truncated to the set's ``min_hashes`` count.
    """
    if "rests" in sets.columns:
        prefix_length = F.size(
            F.filter("rests", lambda remaining: remaining >= min_overlap)
        )
    else:
        prefix_length = greatest(
            F.size("tokens") - ceil(min_overlap).cast("int") + 1, lit(0)
        )
    if "min_hashes" in sets.columns:
        prefix_length = least(prefix_length, "min_hashes").cast("int")
    return sets.withColumn("prefix", F.slice("tokens", 1, prefix_length))


def with_basket_prefixes(encoded: DataFrame, threshold: float) -> DataFrame:
    """Add the ``prefix`` of each encoded basket: the first ``n - ceil(threshold * n) + 1`` of its ``n`` tokens."""
    return _with_prefix(encoded, Jaccard(threshold).least_overlap(col("size")))


def prefix_index(prefixed_sets: DataFrame) -> DataFrame:
    """Return one narrow row per prefix ``token``, with its 0-based ``pos`` and remaining size or weight (``rest``)."""
    remaining = expr(
        "rests[pos]" if "rests" in prefixed_sets.columns else "size(tokens) - pos"
    )
    exploded = prefixed_sets.select(
        "*", posexplode_outer("prefix").alias("pos", "token")
    ).where(isnotnull("token"))
    return exploded.withColumn("rest", remaining).drop(
        "tokens", "prefix", "weights", "rests", "set_key"
    )


def passes_size_filter(measure: Measure) -> Column:
    """Return whether each set is large enough to meet the other's minimum overlap."""
    size1, size2 = col("size1"), col("size2")
    return (measure.least_overlap(size1, 1) <= size2) & (
        measure.least_overlap(size2, 2) <= size1
    )


def passes_positional_filter(measure: Measure) -> Column:
    """Return whether the required overlap is reachable if this is the first shared token. Implies the size filter."""
    return least("rest1", "rest2") >= measure.needed_overlap(col("size1"), col("size2"))


def cross_year_filter(pairs: DataFrame) -> DataFrame:
    """Keep the pairs of baskets that differ in both year and id."""
    return pairs.where("year1 != year2 AND id1 != id2")


def length_filter(pairs: DataFrame, threshold: float) -> DataFrame:
    """Keep the pairs whose smaller size is at least ``threshold`` times the larger."""
    return pairs.where(passes_size_filter(Jaccard(threshold)))


def positional_filter(matches: DataFrame, threshold: float) -> DataFrame:
    """Keep the token matches that occur early enough in both sets. A pair with any such match is a candidate."""
    return matches.where(passes_positional_filter(Jaccard(threshold)))


def signature_filter(matches: DataFrame, measure: Measure) -> DataFrame:
    """Keep the pairs whose 64-bit signatures do not rule out the required overlap.

    Every token sets one bit, so each bit set on only one side implies a token that is not shared. For short sets
    this prunes nearly all false positives inside the join, before they are shuffled.
    """

    def overlap_upper_bound(side: int, other_side: int) -> Column:
        unshared = f"bit_count(signature{side} & ~signature{other_side})"
        if "lightest1" in matches.columns:
            heavy_unshared = (
                f"bit_count(heavy_signature{side} & ~signature{other_side})"
            )
            unshared = f"lightest{side} * ({unshared} - {heavy_unshared}) + heavy{side} * {heavy_unshared}"
        return expr(f"size{side} - ({unshared})")

    required_overlap = measure.needed_overlap(col("size1"), col("size2"))
    return matches.where(
        least(overlap_upper_bound(1, 2), overlap_upper_bound(2, 1)) >= required_overlap
    )


def postings(sets: DataFrame, min_overlap: Column) -> DataFrame:
    """Return the inverted index rows for sets that need an overlap of at least ``min_overlap`` to match."""
    return prefix_index(_with_prefix(sets, min_overlap))


class TokenIndex:
    """An inverted index of a collection's postings, used as side 2 of a join on ``token``.

    Each token's postings are grouped by year and size band. Skewed groups are split across tasks, and a probe is
    sent only to the groups it could match, so even a token found in a third of all prefixes causes no all-pairs
    comparison out of proportion to its output. Pass ``crowded=False`` to skip the count used for skew detection
    when the postings are known not to be skewed.
    """

    def __init__(
        self, collection: SetCollection, index_postings: DataFrame, crowded: bool = True
    ):
        bucket_rows = settings.PAIR_BUCKET_ROWS.get(index_postings.sparkSession)
        banded = index_postings.withColumn(
            "band", floor(log2("size") * _SIZE_BANDS_PER_DOUBLING)
        )
        self._postings = add_side_suffix(banded, 2).withColumnRenamed("token2", "token")
        group_cols = ["year2", "band2"] if collection.cross_year else ["band2"]
        group_stats = (
            self._postings.where(collection.may_recur(col("token"), bucket_rows))
            .groupBy("token", *group_cols)
            .agg(
                count("*").alias("count"),
                F.min("size2").alias("size2"),
                F.max("rest2").alias("rest2"),
            )
        )
        self._crowds = (
            Crowds.find(group_stats, ["token"], bucket_rows, group_cols)
            if crowded
            else Crowds(["token"], group_cols, None)
        )

    def matches(
        self, probes: DataFrame, condition: Column, few_probes: bool = False
    ) -> DataFrame:
        """Join probes to postings on ``token`` and keep the rows that satisfy ``condition``.

        ``condition`` may reference ``year2``. It must be monotonic: once true, it stays true as ``size2`` decreases
        or ``rest2`` increases.
        """
        indexed = (
            prefilter_by_keys(self._postings, probes.select("token"), stored=False)
            if few_probes
            else self._postings
        )
        # Force a sort-merge join: Spark estimates postings from their pre-explode size and could broadcast too much.
        probes = (
            add_side_suffix(probes, 1)
            .withColumnRenamed("token1", "token")
            .hint("merge")
        )
        return self._crowds.join(indexed, probes, may_match=condition).where(condition)


def find_token_matches(
    collection: SetCollection, measure: Measure | ExtendedPrefixMeasure
) -> DataFrame:
    """Self-join a collection on prefix tokens, applying the year, size and positional filters.

    Side 2 is the smaller set. Because side 1 is at least as large, side 2 can use a shorter prefix.
    """
    size = col("size")
    may_be_shared = collection.may_recur(col("token"), 2)
    probes = postings(collection.sets, measure.least_overlap(size)).where(may_be_shared)
    index = TokenIndex(
        collection,
        postings(collection.sets, measure.needed_overlap(size, size)).where(
            may_be_shared
        ),
    )
    condition = passes_positional_filter(measure)
    if collection.cross_year:
        condition = (col("year1") != col("year2")) & condition
    return index.matches(probes, condition).where(
        "size1 > size2 OR (size1 = size2 AND node1 > node2)"
    )
