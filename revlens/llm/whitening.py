"""Whiten vectors: centre them, turn them to their main directions, and give each the variance 1.

The vectors have whole-number coordinates (see ``on_grid``), so that sums are exact and every
partitioning gives the same result. One pass adds up the coordinates, a second one the products
of coordinates centred at the nearest whole number to the mean, whose small rest is settled exactly
afterwards. Tasks send one row for each row of the covariance, and Spark adds these up; only
the finished matrix, of the vectors' length squared, reaches the driver. There its leading
eigenpairs are found by contour integration (``spectrum``). A third pass measures the
covariance of the whitened vectors, and the last one returns them.

Defined cases: vectors that are missing, empty, or hold missing, non-finite or unrepresentable
coordinates are left out; of vectors of different lengths the most frequent length counts (the
longer one if equally frequent) and the others are left out; directions without variance have
no component, so equal vectors, a single vector or an empty table give an empty result; repeated
rows count each time and keep their rows; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.spectrum import leading_pairs
from revlens.session import read_table, ship_package

MOST = 32
GRID, SHIFT = 64, 1_000_000
RESULT = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def on_grid(vector: Column, grid: int = GRID, shift: int = SHIFT) -> Column:
    """Coordinates as whole numbers, ``floor(grid * c) + shift``; NULL if one is missing, not finite or too large."""
    numbers = F.transform(vector.cast("array<double>"), lambda c: F.when(F.abs(c) < float(1 << 40), F.floor(c * grid) + shift))
    return F.when(~F.exists(numbers, lambda x: x.isNull()), numbers)


def _added(points: DataFrame, rows_of: Callable[[np.ndarray], list[np.ndarray]], kind: str) -> dict[int, np.ndarray]:
    """Sums over all points of the matrix that ``rows_of`` makes of a block of points.

    The result has as many numbers as the matrix, whatever the number of points or tasks.
    """
    def of_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: list[np.ndarray] = []
        for batch in batches:
            rows = rows_of(np.stack(batch["x"])) if len(batch) else []
            total = [a + b for a, b in zip(total, rows)] if total else rows
        if total:
            yield pd.DataFrame({"row": range(len(total)), "sums": total})

    def add(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": group["row"][:1], "sums": [np.sum(np.stack(group["sums"]), axis=0)]})

    schema = f"row int, sums array<{kind}>"
    parts = points.select("x").mapInPandas(of_task, schema)
    return {r["row"]: np.array(r["sums"]) for r in parts.groupBy("row").applyInPandas(add, schema).collect()}


def whiten(vectors: DataFrame, most: int = MOST, vector: str = "x", ident: str = "vec_id") -> DataFrame:
    """Rows (vec_id, component, n, deviation, whitened, explained, identity_error) of all usable
    vectors and up to ``most`` components, from the largest eigenvalue down.

    ``vector`` holds whole numbers. ``deviation`` is the squared distance from the mean times
    n squared, exactly; ``explained`` the component's share of the variance; ``identity_error``
    the largest difference between the covariance of the result and the identity.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    points = vectors.select(F.col(ident).alias("vec_id"), F.col(vector).alias("x")).where("x is not null and size(x) > 0")
    lengths = points.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return spark.createDataFrame([], RESULT)
    size, n = lengths
    points = points.where(F.size("x") == size)

    sums = _added(points, lambda x: [x.sum(axis=0)], "long")[0]
    centre = np.array([round(int(s) / n) for s in sums], np.int64)
    rest = np.array([int(s) - n * int(c) for s, c in zip(sums, centre)], np.int64)  # n times the mean, from the centre

    def products(x: np.ndarray) -> list[np.ndarray]:
        y = (x - centre).astype(float)  # whole numbers, whose sums of products are exact below 2**53
        return list(y.T @ y)

    rows = _added(points, products, "double")
    mean = rest / n
    covariance = np.stack([rows[i] for i in range(size)]) / n - np.outer(mean, mean)
    values, turn = leading_pairs(covariance, most)
    real = values > values[0] * size * 1e-14 if values[0] > 0 else values > 0
    values, turn = values[real], turn[:, real]
    if not len(values):
        return spark.createDataFrame([], RESULT)
    explained, turn = values / np.trace(covariance), turn / np.sqrt(values)

    def turned(x: np.ndarray) -> np.ndarray:
        return ((x - centre) - mean) @ turn

    def moments(x: np.ndarray) -> list[np.ndarray]:
        w = turned(x)
        return [w.sum(axis=0), *(w.T @ w)]

    found = _added(points, moments, "double")
    spread = np.stack([found[i + 1] for i in range(len(values))]) / n - np.outer(found[0], found[0]) / n**2
    error = float(np.abs(spread - np.eye(len(values))).max())

    def result(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = np.stack(batch["x"])
                y = x - centre
                yield pd.DataFrame({"vec_id": batch["vec_id"], "squares": (y * y).sum(axis=1), "cross": y @ rest, "whitened": list(turned(x))})

    count = F.lit(n).cast("decimal(15,0)")
    deviation = count * count * F.col("squares") - 2 * count * F.col("cross") + F.lit(str(sum(int(r) ** 2 for r in rest))).cast("decimal(38,0)")
    share = F.element_at(F.lit(explained.tolist()), F.col("component"))
    return (points.mapInPandas(result, "vec_id long, squares long, cross long, whitened array<double>")
            .select("vec_id", deviation.cast("decimal(38,0)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
            .withColumn("component", F.col("at") + 1)
            .select("vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", share.alias("explained"), F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings on a grid of 1/64, whitened."""
    embeddings = read_table(spark, sf_dir, "embeddings").select("vec_id", on_grid(F.col("embedding")).alias("x"))
    return whiten(embeddings).withColumn("deviation", F.col("deviation").cast("long"))
