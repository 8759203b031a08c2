"""Turn a counted row back into that many repeated rows without piling a hot group on one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_CHUNK = 50_000
#: Rows with counts up to this are repeated where they are.
FEW = 100


def expand_counts(
    df: DataFrame,
    count_col: str,
    *,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
    partitions: int | None = None,
) -> DataFrame:
    """Repeat every row ``count_col`` times and drop that column.

    Most rows are repeated where they are. A row whose count is large (one member holding a third of all lapsed
    rows, say) is first cut into chunks of at most ``rows_per_chunk`` repeats, and only these few chunks are
    hash-partitioned, so that many tasks repeat a single hot row instead of one.
    """
    if rows_per_chunk < 1:
        raise ValueError("rows_per_chunk must be positive")
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keep = [c for c in df.columns if c != count_col]
    n = F.col(count_col).cast("long")
    size = F.lit(rows_per_chunk).cast("long")
    few = df.filter((n > 0) & (n <= FEW)).withColumn("_rep", F.explode(F.sequence(F.lit(1), n.cast("int")))).select(*keep)
    chunks = (
        df.filter(n > FEW)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / size))))
        .withColumn("_size", F.least(size, n - F.col("_chunk") * size).cast("int"))
    )
    spread = chunks.repartition(partitions, *[F.col(c) for c in keep], F.col("_chunk"))
    return few.union(spread.withColumn("_rep", F.explode(F.sequence(F.lit(1), F.col("_size")))).select(*keep))
