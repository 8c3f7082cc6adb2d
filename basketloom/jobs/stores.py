"""Basket and match tables that are updated incrementally as purchase lines arrive."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    row_number,
    sort_array,
    when,
    xxhash64,
)

from basketloom.operators.baskets.building import (
    BASKET_KEYS,
    build_baskets,
    explode_baskets,
)
from basketloom.operators.common.ranking import top_n_per_group
from basketloom.operators.common.sides import add_side_suffix
from basketloom.operators.common.skew import lookup
from basketloom.operators.common.tuning import prefilter_by_keys, split_by_key_filter
from basketloom.operators.similarity.joins import (
    PAIR_KEYS,
    find_matching_pairs,
    expand_to_member_pairs,
)
from basketloom.operators.similarity.measures import Jaccard
from basketloom.operators.similarity.search import BasketSearch
from basketloom.operators.similarity.sets import collect_sets
from basketloom.sources.keyed import KeyedTable
from basketloom.sources.scratch import materialize, scratch_scope

PAIRS_SCHEMA = "year1 int, id1 bigint, year2 int, id2 bigint, similarity double"

# If an item has fewer incoming index entries than this, a stored entry is compared with each of them.
# Otherwise it is only checked against their upper bound.
_COMPARED_ENTRIES = 128


class BasketStore:
    """Stores the non-empty baskets of all lines merged so far. Merging is a set union, so it is idempotent."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        schema = "year int, id bigint, basket array<string>, gained int"
        self.table = KeyedTable(spark, path, BASKET_KEYS, schema, cluster_by="id")

    def merge(self, lines: DataFrame) -> int:
        """Upsert prepared lines, writing only the baskets that gain items. Return the store's new version."""
        lines = lines.where(isnotnull("item")).select(*BASKET_KEYS, "item")
        keys = list(BASKET_KEYS)
        if not self.table.version:
            # The table is sorted by id, so one range shuffle serves both the aggregation and the file layout.
            return self.table.commit(
                build_baskets(lines.repartitionByRange("id")).withColumnRenamed(
                    "size", "gained"
                )
            )
        with scratch_scope(self._spark):
            incoming = materialize(build_baskets(lines), "arriving")
            # Find the baskets on both sides by key only, so few of the others shuffle their items into the join.
            common = prefilter_by_keys(
                self.table.read(near=incoming.select("id")).select(*keys),
                incoming.select(*keys),
            )
            common = materialize(common.join(incoming, keys, "left_semi"), "known")
            stored = self.table.read(near=common.select("id"), keys=common).selectExpr(
                *keys, "basket AS stored"
            )
            incoming, inserts = split_by_key_filter(incoming, common)
            merged = (
                incoming.join(stored, keys, "left")
                .unionByName(inserts, allowMissingColumns=True)
                .withColumn("stored", coalesce("stored", array()))
                .withColumn("basket", sort_array(array_union("stored", "basket")))
                .withColumn("gained", F.size("basket") - F.size("stored"))
            )
            return self.table.commit(merged.where("gained > 0"))

    def report(self, version: int) -> DataFrame:
        """Return all baskets at a version, with their ``change`` type and the number of items ``gained`` in it."""
        changed = self.table.changes(version)
        unchanged = self.table.read(version - 1).join(
            changed, list(BASKET_KEYS), "left_anti"
        )
        change = "CASE gained WHEN 0 THEN 'unchanged' WHEN size(basket) THEN 'inserted' ELSE 'updated' END AS change"
        baskets = changed.unionByName(unchanged.withColumn("gained", lit(0)))
        return baskets.selectExpr(*BASKET_KEYS, "basket", change, "gained")


class PrefixStore:
    """An inverted index from prefix items to stored baskets, used to find match candidates without a full scan.

    Prefix filtering needs a global item order that never changes, so an item's rank is fixed by its count in the first
    batch that contains it. Stale entries of a basket that has grown are not deleted, since they only add candidates.
    """

    def __init__(self, spark: SparkSession, path: str, measure: Jaccard):
        self._measure = measure
        self.order = KeyedTable(
            spark, f"{path}/order", ["key"], "key bigint, uses bigint", cluster_by="key"
        )
        schema = "key bigint, year int, id bigint, size int, rest int, signature bigint"
        self.entries = KeyedTable(
            spark, f"{path}/entries", ["key", *BASKET_KEYS], schema, cluster_by="key"
        )

    def add(self, changed: DataFrame, version: int) -> None:
        """Index the baskets changed in a version, unless that version is already indexed."""
        items = changed.select(
            *BASKET_KEYS,
            F.size("basket").alias("size"),
            explode("basket").alias("item"),
        )
        items = items.select(*BASKET_KEYS, "size", xxhash64("item").alias("key"))
        counts = materialize(
            items.groupBy("key").agg(count("*").alias("arriving")), "items"
        )
        stored_order = self.order.read(version - 1, near=counts.select("key"))
        item_order = materialize(counts.join(stored_order, "key", "left"), "places")
        if self.order.version < version:
            self.order.commit(
                item_order.where("uses IS NULL").selectExpr("key", "arriving AS uses")
            )
        if self.entries.version < version:
            by_frequency = Window.partitionBy(*BASKET_KEYS).orderBy(
                coalesce("uses", "arriving").desc(), "key"
            )
            ranked = lookup(items, item_order, ["key"], uses="arriving")
            full_frame = by_frequency.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            signature = bit_or(expr("shiftleft(1L, int(key & 63))")).over(full_frame)
            ranked = ranked.withColumns(
                {"rest": row_number().over(by_frequency), "signature": signature}
            )
            self.entries.commit(
                ranked.where(col("rest") >= self._measure.least_overlap(col("size")))
            )

    def partners(self, version: int) -> DataFrame:
        """Return ``(year, id)`` of earlier baskets that share a prefix item with a changed basket and may match it."""
        min_overlap = self._measure.needed_overlap

        def may_match(probe: Column) -> Column:
            """Bound the overlap: each bit set in only one signature implies an unshared item. Signatures may be null."""
            size = col("size")
            signature = col("signature")
            stored_bound = size - bit_count(
                signature.bitwiseAND(bitwise_not(probe["signature"]))
            )
            probe_bound = probe["size"] - bit_count(
                probe["signature"].bitwiseAND(bitwise_not(signature))
            )
            max_overlap = least("rest", probe["rest"], stored_bound, probe_bound)
            return (probe["year"] != col("year")) & (
                max_overlap >= min_overlap(probe["size"], size)
            )

        incoming = self.entries.changes(version).withColumn(
            "room", col("rest") - min_overlap(col("size"), lit(0))
        )
        probes = (
            top_n_per_group(incoming, _COMPARED_ENTRIES, ["key"], [desc("room")])
            .groupBy("key")
            .agg(
                F.max("room").alias("room"),
                expr("collect_list(struct(year, size, rest, signature)) AS probes"),
            )
        )
        probes = materialize(probes, "probes")
        candidates = lookup(
            self.entries.read(version - 1, near=probes.select("key")), probes, ["key"]
        )
        candidates = candidates.where(min_overlap(lit(0), col("size")) <= col("room"))
        candidates = candidates.where(
            (F.size("probes") == _COMPARED_ENTRIES) | exists("probes", may_match)
        )
        return materialize(candidates.select(*BASKET_KEYS).distinct(), "partners")


class MatchStore:
    """Stores baskets and all matches among them as ``(year1, id1, year2, id2, similarity)`` with ``id1 < id2``.

    A merge reads only the stored rows near the changed keys: a prefix index supplies the candidates, and the pairs are
    stored twice, clustered by each id. Version ``n`` of each table corresponds to version ``n`` of the baskets. If a
    run stops between commits, the next run catches up. Each threshold has its own index and pair tables.
    """

    def __init__(self, spark: SparkSession, path: str, threshold: float):
        self._spark = spark
        self._measure = Jaccard(threshold)
        self.baskets = BasketStore(spark, f"{path}/baskets")
        self.pairs = KeyedTable(
            spark, f"{path}/pairs-{float(threshold)}", PAIR_KEYS, PAIRS_SCHEMA, "id1"
        )
        self._mirror = KeyedTable(
            spark, f"{path}/mirror-{float(threshold)}", PAIR_KEYS, PAIRS_SCHEMA, "id2"
        )
        self._index = PrefixStore(
            spark, f"{path}/index-{float(threshold)}", self._measure
        )

    def merge(self, lines: DataFrame) -> int:
        """Upsert prepared lines and recompute the matches of the changed baskets. Return the new version."""
        latest_version = self.baskets.merge(lines)
        for version in range(self._mirror.version + 1, latest_version + 1):
            if self.pairs.version < version:
                with scratch_scope(self._spark):
                    self._update_pairs(version)
            self._mirror.commit(
                self.pairs.changes(version), deleted="similarity IS NULL"
            )
        return latest_version

    def _update_pairs(self, version: int) -> None:
        changed = self.baskets.table.changes(version)
        self._index.add(changed, version)

        def read_affected_pairs(table: KeyedTable, side: int) -> DataFrame:
            keys = add_side_suffix(changed.select(*BASKET_KEYS), side)
            return table.read(near=changed.select("id")).join(
                keys, keys.columns, "left_semi"
            )

        stale_pairs = (
            read_affected_pairs(self.pairs, 1)
            .unionByName(read_affected_pairs(self._mirror, 2))
            .distinct()
        )
        pair_changes = (
            materialize(
                self._matches_of(changed, version).select(*PAIR_KEYS, "similarity"),
                "matches",
            )
            .join(
                stale_pairs.withColumnRenamed("similarity", "stored"),
                list(PAIR_KEYS),
                "full",
            )
            .where("similarity IS DISTINCT FROM stored")
        )
        self.pairs.commit(pair_changes, deleted="similarity IS NULL")

    def _matches_of(self, changed: DataFrame, version: int) -> DataFrame:
        """Return matches with at least one changed basket. Unchanged baskets are never compared with each other."""

        def explode_items(baskets: DataFrame, is_changed: bool) -> DataFrame:
            return explode_baskets(baskets).withColumn("changed", lit(is_changed))

        if version == 1:
            return find_matching_pairs(
                collect_sets(explode_items(changed, True), whole=False), self._measure
            )
        candidate_keys = self._index.partners(version)
        candidates = (
            self.baskets.table.read(
                version - 1, near=candidate_keys.select("id"), keys=candidate_keys
            )
            .join(candidate_keys, list(BASKET_KEYS), "left_semi")
            .join(changed.select(*BASKET_KEYS), list(BASKET_KEYS), "left_anti")
        )
        items = explode_items(changed, True).union(
            explode_items(materialize(candidates, "others"), False)
        )
        collection = collect_sets(
            items, [*BASKET_KEYS, "changed"], ["year", "changed"], whole=False
        )
        search = BasketSearch(collection, self._measure)
        matches = search.similar_sets(
            collection.sets.where("changed"), col("year1") != col("year2")
        )
        matches = matches.where("NOT changed2 OR node1 < node2").select(
            "set_key1", "set_key2", "similarity"
        )
        return expand_to_member_pairs(collection, matches)

    def report(self, version: int) -> DataFrame:
        """Return id pairs whose highest score changed in a version, with old and new scores and the ``change`` type."""
        changes = self.pairs.changes(version)
        before, after = (
            self.pairs.read(v, near=changes.select("id1"))
            for v in (version - 1, version)
        )
        scores = (
            before.withColumnRenamed("similarity", "old")
            .unionByName(
                after.withColumnRenamed("similarity", "new"), allowMissingColumns=True
            )
            .join(changes, ["id1", "id2"], "left_semi")
            .groupBy("id1", "id2")
            .agg(
                F.max("old").alias("old_similarity"),
                F.max("new").alias("new_similarity"),
            )
            .where("old_similarity IS DISTINCT FROM new_similarity")
        )
        change = when(isnull("old_similarity"), "inserted").when(
            isnull("new_similarity"), "deleted"
        )
        return scores.withColumn("change", change.otherwise("updated"))
