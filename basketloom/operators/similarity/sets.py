"""Set collections, encoded and deduplicated for similarity joins.

Preparation has two steps. Items are dictionary-encoded as 64-bit *tokens* that sort rarest first, so later shuffles
move integers instead of strings. Identical sets are then deduplicated into one row with a ``copies`` count, so a
join processes each distinct basket once, however many times it was bought.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode_outer,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    log2,
    md5,
    monotonically_increasing_id,
    octet_length,
    shiftleft,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from basketloom import settings
from basketloom.operators.baskets.building import BASKET_KEYS
from basketloom.operators.common.sides import add_side_suffix
from basketloom.operators.common.skew import Crowds, lookup
from basketloom.operators.common.tuning import (
    fits_broadcast,
    prefilter_by_keys,
    split_by_key_filter,
)
from basketloom.sources.scratch import materialize

# A token stores the item's frequency class in the high bits and a serial number in the low bits.
_CLASSES_PER_DOUBLING = 8
_SERIAL_BITS = 54

# An item is frequent if its share of all occurrences exceeds 1 / _FREQUENT_ITEMS, which bounds the number of them.
_FREQUENT_ITEMS = 1 << 19

_HASH_BYTES = 8


def min_token_for_frequency(uses: Column) -> Column:
    """Return the lowest token that can be assigned to an item that occurs ``uses`` times."""
    return shiftleft(floor(log2(uses) * _CLASSES_PER_DOUBLING), _SERIAL_BITS)


def token_serial_number(token: Column) -> Column:
    """Return a token's serial number by masking out its frequency class."""
    return token.bitwiseAND((1 << _SERIAL_BITS) - 1)


@dataclass(frozen=True)
class SetCollection:
    """Distinct sets, and the members (baskets, carts, documents) that map to them.

    ``sets`` has ``set_key``, ``node``, ``size``, ``tokens``, ``signature``, ``copies`` and the ``apart`` columns.
    ``members`` has ``set_key``, ``node`` and the members' own keys. ``node`` is a unique numeric member id; a set
    uses the id of one representative member as both its ``node`` and its ``set_key``. Identical sets are deduplicated
    only when their ``apart`` columns also match; if these include ``year``, joins produce cross-year pairs only.
    ``dictionary`` is the table from :func:`with_tokens` that was used to encode the tokens, if any.
    """

    sets: DataFrame
    members: DataFrame
    apart: Sequence[str]
    dictionary: DataFrame | None = None
    whole: bool = True

    @property
    def cross_year(self) -> bool:
        return "year" in self.apart

    def require(self, cross_year: bool | None = None, whole: bool = False) -> None:
        """Raise ``ValueError`` if the collection was not prepared with the required options."""
        if cross_year not in (None, self.cross_year):
            raise ValueError(
                f"this needs a collection {'with' if cross_year else 'without'} 'year' in apart"
            )
        if whole and not self.whole:
            raise ValueError("this needs a collection of whole sets")

    def may_recur(self, token: Column, min_count: int) -> Column:
        """Return a predicate that is false for tokens known to occur in fewer than ``min_count`` members."""
        if self.dictionary is None:
            return lit(True)
        return token >= min_token_for_frequency(lit(min_count))

    @cached_property
    def _crowds(self) -> Crowds:
        counts = self.sets.select("set_key", col("copies").alias("count"))
        return Crowds.find(
            counts, ["set_key"], settings.PAIR_BUCKET_ROWS.get(counts.sparkSession)
        )

    def unfold(
        self,
        set_rows: DataFrame,
        side: int | None = None,
        how: str = "inner",
        members: DataFrame | None = None,
    ) -> DataFrame:
        """Expand set-level rows to one row per member, optionally for the given ``members`` only.

        ``side`` selects which side of a pair table to expand. Sets with many copies are split across tasks to
        avoid skew.
        """
        members = self.members if members is None else members
        join_key = f"set_key{side or ''}"
        members = add_side_suffix(members, side) if side else members
        set_rows = set_rows.drop(
            *(name for name in members.columns if name != join_key)
        )
        return replace(self._crowds, on=[join_key]).join(members, set_rows, how)

    def with_items(
        self, rows: DataFrame, token_col: str = "token", item_col: str = "item"
    ) -> DataFrame:
        """Add the item for each row's token by looking it up in the dictionary."""
        item_lookup = self.dictionary.select("token", "item", "uses").toDF(
            token_col, item_col, "_uses"
        )
        return lookup(rows, item_lookup, [token_col], uses="_uses").drop("_uses")


def with_tokens(counts: DataFrame) -> DataFrame:
    """Assign each row a unique ``token`` that increases with ``uses``. Materialize the result before reading it.

    Pruning is exact under any fixed item order; rarest first only makes it more effective. Coarse frequency classes
    are therefore enough, and no global sort is needed.
    """
    return counts.withColumn(
        "token", min_token_for_frequency(col("uses")) + monotonically_increasing_id()
    )


def build_item_dictionary(rows: DataFrame) -> DataFrame:
    """Return ``(item, uses, token)`` for the non-null items of ``rows``, which may be a superset of those encoded."""
    counts = rows.where(isnotnull("item")).groupBy("item").agg(count("*").alias("uses"))
    return materialize(with_tokens(counts), "dictionary")


def _signature_sql(tokens: str) -> str:
    """Return SQL for a 64-bit signature in which each token sets one bit."""
    return f"aggregate({tokens}, 0L, (bits, token) -> bits | shiftleft(1L, hash(token) & 63))"


def deduplicate_sets(
    encoded: DataFrame,
    keys: Sequence[str] = BASKET_KEYS,
    apart: Sequence[str] = ("year",),
    dictionary: DataFrame | None = None,
) -> SetCollection:
    """Deduplicate rows with ``keys``, ``size``, sorted ``tokens`` and optional weights into a collection."""
    content_cols = [*apart, *(name for name in encoded.columns if name not in keys)]
    # Detect duplicates by content digest. Pairs are far more numerous, so they carry only a compact numeric id.
    digest = unhex(md5(to_json(struct(*content_cols))))
    numbered = materialize(
        encoded.withColumns({"_digest": digest, "node": monotonically_increasing_id()}),
        "encoded",
    )
    duplicates = numbered.groupBy("_digest").agg(
        F.min("node").alias("set_key"), count("*").alias("copies")
    )
    duplicates = materialize(duplicates.where("copies > 1"), "copied")
    possible_duplicates, unique_rows = split_by_key_filter(
        numbered, duplicates.select("_digest")
    )
    members = (
        lookup(possible_duplicates, duplicates, ["_digest"], "left", uses="copies")
        .unionByName(unique_rows, allowMissingColumns=True)
        .withColumns(
            {
                "set_key": coalesce("set_key", "node"),
                "copies": coalesce("copies", lit(1)),
            }
        )
        .withColumn("signature", expr(_signature_sql("tokens")))
    )
    members = materialize(members.drop("_digest"), "members")
    representatives = members.where("node = set_key")
    sets = representatives.select(
        col("node").alias("set_key"), *content_cols, "node", "copies", "signature"
    )
    return SetCollection(
        sets, members.select("set_key", "node", *keys), apart, dictionary
    )


def _name_hash() -> Column:
    return xxhash64("item")


def _should_hash_items(dictionary: DataFrame) -> bool:
    """Return whether the items are strings that hashing would shrink overall, with no hash collisions."""
    if dict(dictionary.dtypes)["item"] != "string":
        return False
    bytes_saved = (
        dictionary.agg(
            F.sum(col("uses") * (octet_length("item") - _HASH_BYTES))
        ).first()[0]
        or 0
    )
    return (
        bytes_saved > 0
        and dictionary.groupBy(_name_hash()).count().where("count > 1").isEmpty()
    )


def _lookup_tokens(
    rows: DataFrame,
    keys: Sequence[str],
    dictionary: DataFrame,
    token: Column,
    complete: bool,
) -> DataFrame:
    """Return ``(*keys, token)`` for the rows whose item is in the dictionary, ready to be grouped by ``keys``.

    If frequent items account for most rows, as words do in text, they use a broadcast join and only the remaining
    rows are shuffled for the lookup.
    """
    rows, token = rows.select(*keys, "item"), token.alias("token")
    if fits_broadcast(dictionary):
        return rows.join(broadcast(dictionary), "item").select(*keys, token)
    if complete and _should_hash_items(dictionary):
        rows, dictionary = (
            df.where(isnotnull("item")).withColumn("item", _name_hash())
            for df in (rows, dictionary)
        )
    total_uses = dictionary.agg(F.sum("uses")).first()[0] or 0
    is_frequent = col("uses") > total_uses / _FREQUENT_ITEMS
    frequent_items = dictionary.where(is_frequent)
    if 2 * (frequent_items.agg(F.sum("uses")).first()[0] or 0) <= total_uses:
        # The join spreads each set across partitions. Repartition first, or partial aggregation would only add
        # overhead by wrapping single tokens in arrays.
        return (
            lookup(rows, dictionary, ["item"], uses="uses")
            .select(*keys, token)
            .repartition(*keys)
        )
    infrequent_rows = rows.join(broadcast(frequent_items), "item", "left_anti")
    infrequent_rows = lookup(
        infrequent_rows, dictionary.where(~is_frequent), ["item"], uses="uses"
    )
    return (
        rows.join(broadcast(frequent_items), "item")
        .unionByName(infrequent_rows)
        .select(*keys, token)
    )


def encode_sets(
    rows: DataFrame,
    keys: Sequence[str],
    dictionary: DataFrame,
    whole: bool = True,
    complete: bool = False,
) -> DataFrame:
    """Encode ``(*keys, item)`` rows as ``(*keys, size, tokens)``, ignoring duplicates and items without a token.

    With ``whole=False``, an item that occurs only once counts towards ``size`` but is omitted from ``tokens``.
    A ``complete`` dictionary contains every item in ``rows``. It can be used to rule out hash collisions, so that
    item hashes are shuffled instead of item names.
    """
    keep_token = lit(True) if whole else col("uses") > 1
    return (
        _lookup_tokens(rows, keys, dictionary, when(keep_token, col("token")), complete)
        .groupBy(*keys)
        .agg(
            sort_array(collect_set("token")).alias("tokens"),
            count_if(isnull("token")).alias("one_offs"),
        )
        .select(*keys, expr("int(size(tokens) + one_offs) AS size"), "tokens")
    )


def collect_sets(
    rows: DataFrame,
    keys: Sequence[str] = BASKET_KEYS,
    apart: Sequence[str] = ("year",),
    dictionary: DataFrame | None = None,
    whole: bool = True,
    complete: bool = False,
) -> SetCollection:
    """Build a collection of non-empty sets from ``(*keys, item)`` rows, ignoring duplicates and null items.

    An item that occurs only once cannot be shared, so scoring within a collection needs only the count of such items.
    With ``whole=False``, members that differ only in those items are also deduplicated, such as standard orders that
    each have a serial number. Such a collection cannot be searched with external queries or list its items, and
    requires one token per item name. Set ``complete`` only if the given ``dictionary`` contains every item in ``rows``.
    """
    if dictionary is None:
        dictionary = build_item_dictionary(rows)
        complete = True
    encoded = encode_sets(rows, keys, dictionary, whole, complete)
    return replace(deduplicate_sets(encoded, keys, apart, dictionary), whole=whole)


def collect_weighted_sets(weights: DataFrame, dictionary: DataFrame) -> SetCollection:
    """Build a collection from distinct ``(year, id, token)`` rows with a positive ``weight``.

    A weighted set's ``size`` is its total weight, and ``rests`` holds the suffix sums of its weights. Tokens at or
    above the mean weight get a separate ``heavy_signature``, and ``heavy`` is their minimum weight.
    """
    suffix_window = Window.partitionBy(*BASKET_KEYS).orderBy(desc("token"))
    entries = (
        weights.select(*BASKET_KEYS, "token", col("weight").cast("double"))
        .withColumn("rest", F.sum("weight").over(suffix_window))
        .groupBy(*BASKET_KEYS)
        .agg(
            sort_array(collect_list(struct("token", "weight", "rest"))).alias(
                "entries"
            ),
            F.min("weight").alias("lightest"),
            avg("weight").alias("mean"),
        )
        .withColumn("heavier", expr("filter(entries, entry -> entry.weight >= mean)"))
    )
    encoded = entries.selectExpr(
        *BASKET_KEYS,
        "aggregate(entries.weight, 0D, (total, weight) -> total + weight) AS size",
        "entries.token AS tokens",
        "entries.weight AS weights",
        "entries.rest AS rests",
        "lightest",
        "coalesce(array_min(heavier.weight), lightest) AS heavy",
        f"{_signature_sql('heavier.token')} AS heavy_signature",
    )
    return deduplicate_sets(encoded, dictionary=dictionary)


def collect_queries(
    queries: DataFrame, id_col: str, items_col: str, dictionary: DataFrame
) -> SetCollection:
    """Build a query collection from item lists, for searching the collection encoded with ``dictionary``.

    Unknown items count towards a set's size but get no token. Queries without items are kept as empty sets. Rows
    with the same id are merged into one set.
    """
    items = queries.select(
        id_col, explode_outer(array_distinct(items_col)).alias("item")
    )
    encoded = (
        lookup(
            items,
            prefilter_by_keys(dictionary, items.select("item"), stored=False),
            ["item"],
            "left",
        )
        .groupBy(id_col)
        .agg(
            size(collect_set("item")).alias("size"),
            sort_array(collect_set("token")).alias("tokens"),
        )
    )
    return deduplicate_sets(encoded, [id_col], apart=())
