"""Session settings that tune the amount of work per task. They never affect results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be positive, got {value}")
        return value


# Maximum rows per key in one task before the key is salted, for many-to-many joins and joins of images or texts.
PAIR_BUCKET_ROWS = Setting("spark.basketloom.pairLaneRows", 512)

# Maximum rows per key in one task before the key is salted, for many-to-one joins.
LOOKUP_BUCKET_ROWS = Setting("spark.basketloom.lookupLaneRows", 1_000_000)

# Sets with more items than this are intersected item by item instead of being copied in full to each candidate pair.
LONG_SET_ITEMS = Setting("spark.basketloom.longSetItems", 2_048)

# Baskets with more items than this generate only the item pairs that could still qualify.
LARGE_BASKET_ITEMS = Setting("spark.basketloom.largeBasketItems", 48)

# Number of item pairs that one task generates and counts.
PAIRS_PER_TASK = Setting("spark.basketloom.taskPairs", 1_000_000)

# Number of edges that one task of a graph algorithm processes at a time.
EDGES_PER_TASK = Setting("spark.basketloom.taskEdges", 500_000)
