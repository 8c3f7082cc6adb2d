"""Normalize item names and group the spelling variants of each product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, min_by, struct

from basketloom.functions.text import clean_name
from basketloom.operators.common.graph import connected_components
from basketloom.operators.common.skew import lookup
from basketloom.operators.similarity.joins import similar_sets
from basketloom.operators.similarity.measures import Jaccard
from basketloom.operators.similarity.sets import collect_sets, with_tokens
from basketloom.sources.scratch import materialize


def _count_name_variants(lines: DataFrame) -> DataFrame:
    """Return ``(item, uses, cleaned)`` per distinct name, aggregating first so that each name is cleaned only once."""
    counts = (
        lines.where(isnotnull("item")).groupBy("item").agg(count("*").alias("uses"))
    )
    return materialize(
        counts.withColumn("cleaned", clean_name(col("item"))), "spellings"
    )


def build_cleaned_dictionary(lines: DataFrame) -> DataFrame:
    """Build an item dictionary in which names that differ only in case, spacing or Unicode form share a token.

    Whitespace-only names get no token and are therefore dropped from their baskets.
    """
    variants = _count_name_variants(lines).where("cleaned != ''")
    cleaned_counts = variants.groupBy("cleaned").agg(
        F.sum("uses").alias("uses"), count("*").alias("spellings")
    )
    tokens = materialize(with_tokens(cleaned_counts).drop("uses"), "tokens")
    dictionary = lookup(variants, tokens, ["cleaned"], uses="spellings")
    return materialize(dictionary.select("item", "uses", "token"), "dictionary")


def canonical_item_names(lines: DataFrame, threshold: float) -> DataFrame:
    """Map each item to the most frequent name in its connected component of names with similar word sets."""
    # Give a name without words a unique placeholder word so that it matches no other name.
    words_expr = "if(cleaned = '', array(concat(' ', item)), split(cleaned, ' '))"
    word_rows = _count_name_variants(lines).selectExpr(
        "item AS name", "uses AS lines", f"explode({words_expr}) AS item"
    )
    collection = collect_sets(word_rows, ["name", "lines"], apart=())

    components = connected_components(similar_sets(collection, Jaccard(threshold)))
    labeled_sets = collection.sets.join(components, "node", "left")
    names = collection.unfold(
        labeled_sets.select("set_key", coalesce("component", "node").alias("component"))
    )
    canonical_names = names.groupBy("component").agg(
        min_by("name", struct(-col("lines"), "name")).alias("canonical"),
        count("*").alias("spellings"),
    )
    name_mapping = lookup(
        names, materialize(canonical_names, "groups"), ["component"], uses="spellings"
    )
    return name_mapping.select(
        col("name").alias("item"), "lines", "canonical", "spellings"
    )
