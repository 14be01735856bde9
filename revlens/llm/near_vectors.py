"""Near-duplicate vectors by lattice hashing and exact cosine.

Unit vectors are projected at random to pairs of eight dimensions and decoded to the
nearest points of the E8 lattice; a vector's cell in a table is its pair of points. In
each of ``TABLES`` tables a vector is also entered in two neighbouring cells, those of
the second-nearest point of either half. The vectors of each cell are compared by cosine
in double precision, block by block, and a pair that shares several cells counts in the
lowest of them only; pairs never become rows. Equal vectors take part once, with their number.

Of pairs at a cosine of exactly 0.95, about 99.8% share a cell in the default tables.

Defined cases: vectors that are null, empty, zero or hold null or non-finite components
link with nothing; vectors of different lengths do not link; repeated ids keep their
rows; a vector whose rows all lack an id links with its copies only; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.graph import components, merge_labels, shared_keys, sorted_groups
from revlens.session import read_table, ship_package, store_table

COSINE = 0.95
TABLES = 16
#: Scale of the projections: smaller means larger cells.
SCALE = 0.6
#: About the most vectors in one block of a cell, and the most pairs compared at once.
BLOCK, PAIRS = 2048, 1 << 20


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest integer points whose coordinates add up to an even number."""
    near = np.rint(x)
    off = x - near
    row = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(off[row]).argmax(axis=1)
    near[row, worst] += np.where(off[row, worst] >= 0, 1, -1)
    return near


def lattice_points(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest E8 point of each row and the nearest one of the lattice's other half, doubled."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    closer = (((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1))[:, None]
    return (2 * np.where(closer, whole, half)).astype(np.int64), (2 * np.where(closer, half, whole)).astype(np.int64)


def cells(unit: np.ndarray, tables: int = TABLES, scale: float = SCALE) -> np.ndarray:
    """Hashed cells of unit vectors: three for each table."""
    rng = np.random.default_rng(unit.shape[1])
    out = []
    for table in range(tables):
        (own_a, next_a), (own_b, next_b) = (lattice_points(unit @ rng.standard_normal((unit.shape[1], 8)) * scale) for _ in range(2))
        a, b = rng.integers(1, 1 << 62, (2, 8)) | 1
        out += [own_a @ a + own_b @ b + table, next_a @ a + own_b @ b + table, own_a @ a + next_b @ b + table]
    return np.stack(out, axis=1)


def _hash_vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        vectors = [None if v is None else np.asarray(v, float) for v in batch["vector"]]
        good = np.array([v is not None and len(v) > 0 and bool(np.isfinite(v).all()) and bool(v.any()) for v in vectors], bool)
        rows = pd.DataFrame({"vec_id": batch["vec_id"], "same": None, "unit": None, "cells": None}, dtype=object)
        for size in {len(v) for v, g in zip(vectors, good) if g}:
            at = [i for i, g in enumerate(good) if g and len(vectors[i]) == size]
            x = np.stack([vectors[i] for i in at])
            x /= np.abs(x).max(axis=1, keepdims=True)  # keeps the squares in range
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            for i, u, c in zip(at, x, cells(x)):
                rows.at[i, "same"] = hashlib.blake2b(vectors[i].tobytes(), digest_size=16).digest()
                rows.at[i, "unit"], rows.at[i, "cells"] = u.tobytes(), c
        yield rows


def _first_shared(cells: np.ndarray, a: np.ndarray, b: np.ndarray, cell: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of ``a`` and ``b`` that share no cell below ``cell``; ``cells`` has a row of three per table."""
    table = 0
    while len(a) and table < cells.shape[1]:
        more = slice(table, table + max(1, (1 << 16) // len(a)))
        x, y = cells[a, more], cells[b, more]
        new = ~((x[..., :, None] == y[..., None, :]) & (x < cell)[..., None]).any(axis=(1, 2, 3))
        a, b, table = a[new], b[new], more.stop
    return a, b


def _compare(cosine: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in sorted_groups(batches, ["cell", "i", "j", "size"]):
            cell, i, j = (int(group[c].iloc[0]) for c in ("cell", "i", "j"))
            ids, copies, side = (group[c].to_numpy() for c in ("vec_id", "copies", "side"))
            unit = np.frombuffer(b"".join(group["unit"])).reshape(len(ids), -1)
            own = np.stack(list(group["cells"])).reshape(len(ids), -1, 3)
            linked, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
            rows = max(1, PAIRS // len(ids))
            for begin in range(0, len(ids), rows):
                a, b = np.nonzero(unit[begin:begin + rows] @ unit.T >= cosine)
                a += begin
                new = (a < b) & (side[a] != side[b]) if i < j else a < b
                a, b = _first_shared(own, a[new], b[new], cell)
                if len(a):
                    np.add.at(linked, a, copies[b])
                    np.add.at(linked, b, copies[a])
                    label = merge_labels(label, a, b)
            at = np.flatnonzero(linked)
            if len(at):
                yield pd.DataFrame({"same": group["same"].to_numpy()[at], "vec_id": ids[at], "n": linked[at], "low": ids[label[at]]})
    return run


def near_vectors(vectors: DataFrame, cosine: float = COSINE, vector: str = "embedding", ident: str = "vec_id") -> DataFrame:
    """Per row: ``vec_id``, ``n_links`` (other vectors at ``cosine`` or more), ``component_id``
    (the smallest id reachable over links) and ``kept`` (whether it is that smallest one)."""
    ship_package(vectors.sparkSession)
    hashed = store_table(vectors.select(F.col(ident).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
                         .mapInPandas(_hash_vectors, "vec_id long, same binary, unit binary, cells array<long>"), "cells")
    classes = store_table(hashed.where("same is not null").groupBy("same").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.first("unit").alias("unit"), F.first("cells").alias("cells")), "classes")

    entered = classes.where("first is not null").select("same", F.explode(F.array_distinct("cells")).alias("cell"))
    groups = (shared_keys(entered, "cell", "same", BLOCK)
              .join(classes.withColumnRenamed("first", "vec_id").withColumn("size", F.length("unit")), "same")
              .repartition("cell", "i", "j").sortWithinPartitions("cell", "i", "j", "size", "vec_id"))
    compared = store_table(groups.mapInPandas(_compare(cosine), "same binary, vec_id long, n long, low long"), "links")
    linked = compared.groupBy("same").agg(F.sum("n").alias("linked"))
    found = components(compared.select("vec_id", "low")).withColumnRenamed("id", "first")
    return (hashed.select("vec_id", "same").join(classes.select("same", "first", "copies"), "same", "left")
            .join(linked, "same", "left").join(found, "first", "left")
            .select("vec_id", (F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("linked", F.lit(0))).alias("n_links"),
                    F.coalesce("component", "first", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings with their links and group at cosine 0.95."""
    return near_vectors(read_table(spark, sf_dir, "embeddings"))
