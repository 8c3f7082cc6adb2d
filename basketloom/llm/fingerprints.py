"""I-Match fingerprints, which are robust to edits that leave a document's informative terms unchanged.

Very common terms say nothing about a document, and very rare ones are mostly typos, numbers and timestamps. I-Match
keeps the terms in between, sorts them and hashes them (Chowdhury et al., 2002). A single changed term changes that
hash, so it is also computed over random subsets of the lexicon, some of which exclude the term (Kolcz, Chowdhury and
Alspector, 2004). Large subsets detect near-duplicates; small ones still match for texts that overlap only partially.
Everything runs in the JVM.
"""

import math
import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_remove,
    broadcast,
    col,
    collect_set,
    concat_ws,
    explode,
    explode_outer,
    expr,
    inline,
    lit,
    log,
    lower,
    posexplode,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from basketloom.llm.documents import text_digest, sanitized_text
from basketloom.operators.common.skew import lookup
from basketloom.operators.common.tuning import split_by_key_filter
from basketloom.sources.scratch import materialize

# Terms are stored as 32-bit hashes. Each mask selects two bits, which are both 0 for a random quarter of the lexicon.
_BIT_PAIRS = [0b11 << shift for shift in range(0, 30, 2)]

# Broadcast the lexicon if it has at most this many terms (eight bytes each).
_MAX_BROADCAST_TERMS = 2_000_000

# A text is assumed to be in a duplicate cluster if at least this fraction of its terms fall below the IDF range.
_CLUSTER_SHARE = 0.75


def _extract_terms(text: Column) -> Column:
    """Split a text into lowercase runs of letters, marks and digits. The result may contain empty strings."""
    return split(lower(text), r"[^\p{L}\p{M}\p{N}]+")


def _find_common_terms_outside_clusters(
    texts: DataFrame, common_terms: DataFrame, min_idf: float
) -> DataFrame:
    """Return ``(term)`` for the ``common_terms`` that stay below ``min_idf`` once duplicate clusters are excluded."""
    sql_literals = ", ".join(
        f"{term}L" for term in common_terms.toArrow()["term"].to_pylist()
    )
    if not sql_literals:
        return common_terms.select("term")
    # Emit the struct through a generator so that Spark does not tokenize each text again for the filter.
    stats = struct(
        size("terms").alias("size"),
        expr(f"filter(terms, term -> xxhash64(term) IN ({sql_literals}))"),
    )
    unclustered = texts.select(inline(array(stats))).toDF("size", "terms")
    unclustered = unclustered.where(size("terms") < _CLUSTER_SHARE * col("size"))
    # Append an empty sentinel term to every text, so that its count is the number of texts.
    terms = unclustered.select(explode(array_append("terms", "")).alias("term"))
    counts = materialize(terms.groupBy("term").count(), "common-terms")
    idf = log(lit(counts.agg(F.max("count")).first()[0] or 0) / col("count"))
    return counts.where((idf < min_idf) & (col("count") > 1)).select(
        xxhash64("term").alias("term")
    )


def build_lexicon(
    docs: DataFrame, min_idf: float = math.log(20), max_idf: float = math.log(5000)
) -> DataFrame:
    """Return a materialized ``(term, documents)`` table of the hashed terms with IDF in ``[min_idf, max_idf]``.

    Inverse document frequency (IDF) is ln(rows / rows with the term) over all of ``docs``, including duplicate and
    empty rows. The upper bound limits the lexicon to ``exp(max_idf)`` times the term count of an average document,
    regardless of corpus size, and the lower bound likewise limits the number of terms that are too common.

    A large cluster of exact or near-duplicates makes all of its own terms too common. Common terms are therefore
    recounted without the texts that consist mostly of them, and those that only such texts made common are retained.
    """
    texts = docs.select(
        array_remove(array_distinct(_extract_terms(sanitized_text())), "").alias(
            "terms"
        )
    )
    terms = texts.select(explode_outer("terms").alias("term")).where("term IS NOT NULL")
    counts = terms.groupBy(xxhash64("term")).count().toDF("term", "documents")
    idf = log(lit(docs.count()) / col("documents"))
    counts = materialize(counts.where(idf <= max_idf), "term-counts")
    common_terms = _find_common_terms_outside_clusters(
        texts, counts.where(idf < min_idf), min_idf
    )
    stop_terms = counts.where(idf < min_idf).join(common_terms, "term").select("term")
    return materialize(counts.join(stop_terms, "term", "left_anti"), "lexicon")


def _with_lexicon_subsets(
    texts: DataFrame, num_large_subsets: int, branching_factors: Sequence[int]
) -> DataFrame:
    """Add one column per random subset of the lexicon, holding the sorted ``terms`` that belong to it."""

    def filter_terms(column: str, mask: int, quarter: bool) -> Column:
        return F.filter(
            column,
            lambda term: (
                term.bitwiseAND(mask) == 0 if quarter else term.bitwiseAND(mask) != 0
            ),
        )

    def column_name(masks: tuple[int, ...]) -> str:
        return "_".join(["terms", *map(str, masks)])

    texts = texts.withColumns(
        {
            f"large{mask}": filter_terms("terms", mask, quarter=False)
            for mask in _BIT_PAIRS[:num_large_subsets]
        }
    )
    rng, subsets = random.Random(0), [()]
    for num_branches in branching_factors:
        subsets = [
            (*masks, mask)
            for masks in subsets
            for mask in rng.sample(
                [mask for mask in _BIT_PAIRS if mask not in masks], num_branches
            )
        ]
        texts = texts.withColumns(
            {
                column_name(masks): filter_terms(
                    column_name(masks[:-1]), masks[-1], quarter=True
                )
                for masks in subsets
            }
        )
    return texts


def _subset_hash(terms: Column, bits: int) -> Column:
    return when(
        size(terms) > 0, F.hex(shiftrightunsigned(xxhash64(terms), 64 - bits))
    ).otherwise("")


def _extract_lexicon_terms(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return ``(address, terms)`` with the sorted, distinct lexicon terms of each distinct text."""
    terms = texts.select(
        "address", posexplode(_extract_terms(col("text"))).alias("place", "term")
    )
    terms = terms.withColumn("term", xxhash64("term"))
    if lexicon.count() <= _MAX_BROADCAST_TERMS:
        joined = terms.join(broadcast(lexicon), "term", "left")
    else:
        joined = lookup(terms, lexicon, ["term"], "left")
    in_lexicon = col("documents").isNotNull()
    # Always keep the first row of each text, so that texts without lexicon terms are not dropped.
    return (
        joined.where(in_lexicon | (col("place") == 0))
        .select("address", when(in_lexicon, F.hash("term")).alias("term"))
        .groupBy("address")
        .agg(sort_array(collect_set("term")).alias("terms"))
    )


def _extract_all_terms(texts: DataFrame, digests: DataFrame) -> DataFrame:
    """Like ``_extract_lexicon_terms``, but return every term of the texts identified by ``digests``."""
    terms = transform(
        array_remove(_extract_terms(col("text")), ""),
        lambda term: F.hash(xxhash64(term)),
    )
    matched = (
        split_by_key_filter(texts, digests)[0]
        .dropDuplicates(["address"])
        .join(digests, "address")
    )
    # Emit the array through a generator so that Spark does not tokenize each text again for every subset.
    return matched.select(
        "address", explode(array(sort_array(array_distinct(terms)))).alias("terms")
    )


def _compute_fingerprints(
    terms: DataFrame,
    num_large_subsets: int,
    branching_factors: Sequence[int],
    min_terms: int,
) -> DataFrame:
    """Return a materialized ``(address, fingerprint)`` table, with null for texts under ``min_terms`` terms."""
    subsets = _with_lexicon_subsets(terms, num_large_subsets, branching_factors)
    full_hash = F.hex(
        when(size("terms") > 0, xxhash64("terms")).otherwise(xxhash64("address"))
    )
    # Small subsets are only used to compare two fingerprints, not as lookup keys, so 32 bits are enough.
    subset_hashes = (
        _subset_hash(col(name), bits=64 if name.startswith("large") else 32)
        for name in subsets.drop("address", "terms").columns
    )
    fingerprint = when(
        size("terms") >= min_terms, concat_ws("-", full_hash, *subset_hashes)
    )
    return materialize(
        subsets.select("address", fingerprint.alias("fingerprint")), "prints"
    )


def fingerprint_texts(
    texts: DataFrame,
    lexicon: DataFrame,
    num_large_subsets: int = 3,
    branching_factors: Sequence[int] = (6, 3, 1, 1, 1),
    min_terms: int = 5,
) -> DataFrame:
    """Return a materialized ``(address, fingerprint)`` table for the distinct values of ``text``; see ``text_digest``.

    A fingerprint is the hash over the full lexicon followed by one hash per subset, hex-encoded and joined by ``-``.
    A subset's hash is empty if the text has no term in it. There are ``num_large_subsets`` subsets that each hold three
    quarters of the lexicon. The small subsets form a tree: the first of the ``branching_factors`` is the number of
    quarters sampled from the lexicon, the next is the number of quarters sampled from each of those, and so on.

    A text with fewer than ``min_terms`` lexicon terms cannot be identified by them, so it falls back to all its terms,
    regardless of IDF. Only a text without any terms is hashed verbatim. Null and empty texts share one fingerprint.
    """
    texts = texts.select(sanitized_text().alias("text")).withColumn(
        "address", text_digest(col("text"))
    )
    fingerprints = _compute_fingerprints(
        _extract_lexicon_terms(texts, lexicon),
        num_large_subsets,
        branching_factors,
        min_terms,
    )
    fallback_digests = materialize(
        fingerprints.where("fingerprint IS NULL").select("address"), "unidentified"
    )
    if fallback_digests.isEmpty():
        return fingerprints
    fallback_fingerprints = _compute_fingerprints(
        _extract_all_terms(texts, fallback_digests),
        num_large_subsets,
        branching_factors,
        min_terms=0,
    )
    return fingerprints.where("fingerprint IS NOT NULL").unionByName(
        fallback_fingerprints
    )


def with_fingerprint(docs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column. Identical texts get identical fingerprints."""
    rows = docs.drop("fingerprint").select(
        text_digest(sanitized_text()).alias("address"), struct("*").alias("row")
    )
    return lookup(
        rows, fingerprint_texts(docs, lexicon), ["address"], wide=True
    ).select("row.*", "fingerprint")


def fingerprint_similarity(fingerprint1: Column, fingerprint2: Column) -> Column:
    """Return the fraction of matching hashes, from 0 to 1, over the subsets in which either text has a term."""
    matches = zip_with(
        split(fingerprint1, "-"),
        split(fingerprint2, "-"),
        lambda left, right: when((left != "") | (right != ""), left == right),
    )
    return size(F.filter(matches, lambda is_match: is_match)) / size(
        array_compact(matches)
    )
