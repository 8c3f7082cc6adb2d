"""Predict the missing item of a basket from item co-occurrence in other baskets."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    inline,
    isnull,
    sort_array,
    struct,
    xxhash64,
)

from basketloom.operators.baskets.building import BASKET_KEYS, explode_baskets
from basketloom.operators.common.ranking import top_n_per_group, with_position
from basketloom.operators.common.sides import symmetrize_pairs
from basketloom.operators.common.skew import lookup
from basketloom.operators.similarity.items import count_co_occurrences, item_counts
from basketloom.operators.similarity.sets import (
    collect_sets,
    min_token_for_frequency,
    build_item_dictionary,
    token_serial_number,
)
from basketloom.sources.scratch import materialize

# Smoothing pseudo-count added to each item's frequency, so a rule seen in two of two baskets is not treated as certain.
_PRIOR_BASKETS = 2

# Confidences are stored as integer millionths. Integer sums are order-independent, so ties and results are deterministic.
_CONFIDENCE_SCALE = 1_000_000


def hold_out_one_item(baskets: DataFrame) -> DataFrame:
    """Move the item with the smallest MD5 hash from each ``basket`` to a ``hidden`` column."""
    held_out_item = expr(
        "array_min(transform(basket, item -> struct(md5(item), item))).item"
    )
    return baskets.withColumn("hidden", held_out_item).withColumn(
        "basket", array_remove("basket", col("hidden"))
    )


def _build_keyed_dictionary(item_rows: DataFrame) -> DataFrame:
    """Build the item dictionary with a compact ``key`` embedded in each token, so rules need no item name lookup."""
    indexed = with_position(
        build_item_dictionary(item_rows).drop("token"), [xxhash64("item"), "item"]
    )
    key = col("position").cast(
        "int" if indexed.where(col("total") >= 2**31).isEmpty() else "bigint"
    )
    token = min_token_for_frequency(col("uses")) + col("position")
    return materialize(
        indexed.select("item", "uses", token.alias("token"), key.alias("key")),
        "dictionary",
    )


@dataclass(frozen=True)
class AssociationRules:
    """Pairwise association rules between items. Both tables grow with the item catalogue and stay distributed.

    ``items`` has ``(key, item, freq)``, with keys assigned in order of the item name's hash. ``rules`` maps each
    antecedent ``key`` to its ``votes``: the consequent keys and their ``confidence``. The minimum confidence bounds
    the number of consequents per key.
    """

    items: DataFrame
    rules: DataFrame

    @classmethod
    def learn(
        cls, baskets: DataFrame, min_pair_count: int = 2, min_confidence: float = 0.05
    ) -> "AssociationRules":
        """Learn rules from exact pairwise co-occurrence counts, for baskets of any size."""
        item_rows = explode_baskets(baskets)
        dictionary = _build_keyed_dictionary(item_rows)
        sets = collect_sets(
            item_rows,
            apart=(),
            dictionary=dictionary.drop("key"),
            whole=min_pair_count < 2,
        )
        pairs = count_co_occurrences(
            sets,
            item_counts(sets, min_pair_count),
            min_pair_count,
            min_confidence=min_confidence,
        )
        antecedent, consequent = (
            token_serial_number(col(f"token{side}")).cast(
                dictionary.schema["key"].dataType
            )
            for side in (1, 2)
        )
        confidence = expr(
            f"int(together * {_CONFIDENCE_SCALE} div (freq1 + {_PRIOR_BASKETS}))"
        )
        rules = (
            symmetrize_pairs(pairs)
            .select(
                antecedent.alias("key"),
                consequent.alias("other"),
                confidence.alias("confidence"),
            )
            .where(col("confidence") >= min_confidence * _CONFIDENCE_SCALE)
            .repartition("key")
            .groupBy("key")
            .agg(sort_array(collect_list(struct("confidence", "other"))).alias("votes"))
            .selectExpr(
                "key",
                "transform(votes, vote -> struct(vote.other AS key, vote.confidence)) AS votes",
            )
        )
        return cls(
            dictionary.selectExpr("key", "item", "uses AS freq"),
            materialize(rules, "rules"),
        )

    def suggest(self, baskets: DataFrame, count: int) -> DataFrame:
        """Add up to ``count`` ``suggestions`` per basket: items not already in it, ranked by total confidence."""
        known_items = lookup(
            explode_baskets(baskets), self.items, ["item"], uses="freq"
        )
        known_items = materialize(known_items.select(*BASKET_KEYS, "key"), "known")
        # Two flat arrays, with equal confidences adjacent, compress much better than one array of structs.
        rules = self.rules.selectExpr(
            "key", "votes.key AS others", "votes.confidence AS confidences"
        )
        # Each item in the basket adds a null-confidence vote for itself, which excludes it from the suggestions.
        candidate_keys = array_append(coalesce("others", array()), col("key")).alias(
            "key"
        )
        votes = arrays_zip(
            candidate_keys, coalesce("confidences", array()).alias("confidence")
        )
        scores = (
            lookup(known_items, rules, ["key"], "left")
            # Shuffle the votes as arrays before exploding, so aggregation and ranking need no further shuffle.
            .repartition(*BASKET_KEYS)
            .select(*BASKET_KEYS, inline(votes))
            .groupBy(*BASKET_KEYS, "key")
            .agg(
                F.sum("confidence").alias("score"),
                bool_or(isnull("confidence")).alias("held"),
            )
            .where("NOT held")
        )
        top_candidates = top_n_per_group(
            scores, count, BASKET_KEYS, [desc("score"), "key"]
        )
        suggestions = (
            lookup(top_candidates, self.items, ["key"], uses="freq")
            .groupBy(*BASKET_KEYS)
            .agg(
                sort_array(collect_list(struct("rank", "item")))["item"].alias(
                    "suggestions"
                )
            )
        )
        baskets_with_suggestions = baskets.join(suggestions, list(BASKET_KEYS), "left")
        return baskets_with_suggestions.withColumn(
            "suggestions", coalesce("suggestions", array())
        )
