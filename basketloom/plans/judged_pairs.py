"""Queries that score manually reviewed basket pairs and use their labels for evaluation and training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketloom.operators.baskets.building import BASKET_KEYS
from basketloom.operators.common.sides import add_side_suffix, join_sides
from basketloom.operators.common.skew import salted_join
from basketloom.operators.similarity import judgements, prefixes, scoring
from basketloom.operators.similarity.joins import PAIR_KEYS
from basketloom.plans.purchase_log import (
    MATCH_THRESHOLD,
    WITH_BASKETS,
    integer_sql,
    ranked_baskets,
    load_valid_lines,
)
from basketloom.sources.scratch import materialize
from basketloom.sources.tables import load_table

_WITH_REVIEWS = f"""{WITH_BASKETS}, named AS (
    SELECT *, {integer_sql("record_id1")} AS id1, {integer_sql("record_id2")} AS id2 FROM pair_reviews
), reviews AS (
    SELECT named.*, a.size AS size1, b.size AS size2,
        CASE WHEN a.size + b.size > 0 THEN len(list_intersect(a.basket, b.basket)) END AS overlap,
        overlap / (size1 + size2 - overlap) AS similarity
    FROM named
    LEFT JOIN baskets a ON a.year = year1 AND a.id = id1
    LEFT JOIN baskets b ON b.year = year2 AND b.id = id2
)"""


def judged_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pair reviews with the parsed ids of the baskets they reference."""
    return judgements.with_pair_ids(load_table(spark, data_dir, "pair_reviews"))


def _score_judged_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.jaccard_scores(
        judged_pairs(spark, data_dir), load_valid_lines(spark, data_dir)
    )


def jaccard_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basket sizes, overlap and Jaccard similarity of each reviewed pair."""
    return _score_judged_pairs(spark, data_dir).select(
        "review_id", "size1", "size2", "overlap", "similarity"
    )


JACCARD_SCORES_SQL = (
    f"{_WITH_REVIEWS} SELECT review_id, size1, size2, overlap, similarity FROM reviews"
)


def cross_year_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews whose baskets differ in both year and id, as the similarity join requires."""
    return prefixes.cross_year_filter(judged_pairs(spark, data_dir)).select(
        "review_id", *PAIR_KEYS
    )


CROSS_YEAR_FILTER_SQL = f"""{_WITH_REVIEWS}
SELECT review_id, year1, id1, year2, id2 FROM named WHERE year1 <> year2 AND id1 <> id2"""


def length_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews whose baskets are close enough in size to reach a similarity of 0.5."""
    return prefixes.length_filter(
        _score_judged_pairs(spark, data_dir), MATCH_THRESHOLD
    ).select("review_id", "size1", "size2")


LENGTH_FILTER_SQL = f"""{_WITH_REVIEWS}
SELECT review_id, size1, size2 FROM reviews WHERE size1 <= 2 * size2 AND size2 <= 2 * size1"""


def positional_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's shared prefix tokens that occur early enough to make the pair a join candidate."""
    encoded = materialize(ranked_baskets(spark, data_dir), "encoded")
    index = prefixes.prefix_index(
        prefixes.with_basket_prefixes(encoded, MATCH_THRESHOLD)
    ).drop("size")
    left_index, right_index = (
        add_side_suffix(index, side).withColumnRenamed(f"token{side}", "token")
        for side in (1, 2)
    )
    sizes = encoded.drop("tokens")
    pairs_with_sizes = join_sides(
        judged_pairs(spark, data_dir), sizes, sizes, BASKET_KEYS
    )
    probes = salted_join(
        prefixes.length_filter(pairs_with_sizes, MATCH_THRESHOLD),
        left_index,
        ["year1", "id1"],
    )
    matches = probes.join(right_index.hint("merge"), ["year2", "id2", "token"])
    return prefixes.positional_filter(matches, MATCH_THRESHOLD).select(
        "review_id", "token", "pos1", "pos2"
    )


POSITIONAL_FILTER_SQL = f"""{_WITH_REVIEWS}
SELECT review_id, a.token, a.pos AS pos1, b.pos AS pos2
FROM named
JOIN positions a ON a.year = year1 AND a.id = id1
JOIN positions b ON b.year = year2 AND b.id = id2 AND b.token = a.token
WHERE 3 * least(a.size - a.pos, b.size - b.pos) >= a.size + b.size"""


def threshold_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews with a similarity of at least 0.5, along with their labels."""
    similar_pairs = scoring.filter_by_threshold(
        _score_judged_pairs(spark, data_dir), MATCH_THRESHOLD
    )
    return similar_pairs.select("review_id", "similarity", "is_repeat")


THRESHOLD_PAIRS_SQL = f"{_WITH_REVIEWS} SELECT review_id, similarity, is_repeat FROM reviews WHERE similarity >= 0.5"


def unique_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the receipt id pairs labelled as repeats, keeping the highest similarity of each."""
    repeats = _score_judged_pairs(spark, data_dir).where(
        "is_repeat = 1 AND id1 != id2 AND similarity IS NOT NULL"
    )
    return scoring.deduplicate_pairs(repeats)


UNIQUE_PAIRS_SQL = f"""{_WITH_REVIEWS}
SELECT least(id1, id2) AS id1, greatest(reviews.id1, id2) AS id2, max(similarity) AS similarity
FROM reviews WHERE is_repeat = 1 AND id1 <> id2 AND similarity IS NOT NULL GROUP BY 1, 2"""


def sort_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the labelled repeats numerically by id, as in a similarity report."""
    return scoring.sort_pairs(unique_pairs(spark, data_dir))


SORT_PAIRS_SQL = f"{UNIQUE_PAIRS_SQL} ORDER BY 1, 2"


def format_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the labelled repeats as report lines, for comparison with the similarity join's report."""
    return scoring.format_pairs(sort_pairs(spark, data_dir))


FORMAT_PAIRS_SQL = f"SELECT concat('(', id1, ',', id2, '):', similarity) AS value FROM ({SORT_PAIRS_SQL})"


def missed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled repeats that the join misses (false negatives), with the rule that excludes each."""
    missed = judgements.find_missed_repeats(
        _score_judged_pairs(spark, data_dir), MATCH_THRESHOLD
    )
    return missed.select("review_id", "similarity", "reason")


MISSED_REPEATS_SQL = f"""{_WITH_REVIEWS}
SELECT review_id, similarity, CASE
    WHEN similarity IS NULL THEN 'unknown_basket' WHEN id1 = id2 THEN 'same_id' WHEN year1 = year2 THEN 'same_year'
    WHEN size1 > 2 * size2 OR size2 > 2 * size1 THEN 'sizes_differ' WHEN similarity < 0.5 THEN 'items_differ'
END AS reason
FROM reviews WHERE is_repeat = 1 AND reason IS NOT NULL"""


def tune_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate similarity thresholds against the review labels, in steps of five percent."""
    return judgements.tune_threshold(
        _score_judged_pairs(spark, data_dir), range(5, 101, 5)
    )


TUNE_THRESHOLD_SQL = f"""{_WITH_REVIEWS}, flags AS (
    SELECT t, is_repeat, 100 * overlap >= t * (size1 + size2 - overlap) AS flagged
    FROM range(5, 101, 5) levels(t) LEFT JOIN reviews ON true
), tallies AS (
    SELECT t AS "percent", count(*) FILTER (flagged AND is_repeat = 1) AS tp,
        count(*) FILTER (flagged AND is_repeat = 0) AS fp, count(*) FILTER (NOT flagged AND is_repeat = 1) AS fn,
        CASE WHEN tp = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
    FROM flags GROUP BY t
)
SELECT *, row_number() OVER (ORDER BY f1 DESC, "percent" DESC) = 1 AS best FROM tallies"""


def repeat_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a repeat order for unlabelled pairs and a 20% holdout of the labelled pairs."""
    predictions = judgements.repeat_classifier(
        _score_judged_pairs(spark, data_dir), trainable=col("review_id") % 5 != 0
    )
    return predictions.select("review_id", "probability")
