"""Whiten embeddings: turn them onto their main directions and give each the same variance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.session import saved

BLOCK = 1024  # rows and columns of a matrix block
KEY = ["_k1", "_k2"]


def stepped_vectors(table: DataFrame, scale: int) -> DataFrame:
    """(vec_id, x): each entry as a whole number of steps of 1 / ``scale``, rounded down.

    Left out: vectors that are null, empty or hold null or non-finite entries, or entries of more
    than 2**50 steps.
    """
    x = F.transform("embedding", lambda c: c.cast("double") * scale)
    unfit = F.exists("x", lambda c: F.coalesce(F.isnan(c) | (F.abs(c) >= 2.0 ** 50), F.lit(True)))
    return (table.select("vec_id", x.alias("x")).where(F.col("x").isNotNull() & (F.size("x") > 0)).where(~unfit)
            .withColumn("x", F.transform("x", lambda c: F.floor(c))))


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` saved with ``index``: 0, 1, 2 and so on.  The window is over one row per written partition."""
    rows = saved(rows.withColumn("_id", F.monotonically_increasing_id()), "fit-vectors")
    part = F.shiftright("_id", 33).alias("_part")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(part).count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    return (rows.select("*", part).join(F.broadcast(parts), "_part")
            .withColumn("index", F.col("_before") + F.col("_id") - F.shiftleft("_part", 33)).drop("_part", "_before", "_id"))


def _centred(n: int, sums: np.ndarray):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Vectors less the mean, and the exact sum of squares of n times that."""
        for frame in frames:
            x = np.stack(frame["x"].to_list())
            if n * max(1, int(np.abs(x).max())) >= 2 ** 61:
                x = x.astype(object)
            gap = n * x - sums
            exact = gap if x.shape[1] * int(np.abs(gap).max()) ** 2 < 2 ** 63 else gap.astype(object)
            yield pd.DataFrame({**{c: frame[c] for c in ("index", *KEY)}, "centred": list((gap / n).astype(np.float64)),
                                "deviation": [str(d) for d in (exact * exact).sum(axis=1)]})

    return run


def _product(a: BlockMatrix, b: BlockMatrix) -> np.ndarray:
    """The small matrix a x b whose inner dimension is long: that is cut into parts, added up in a tree."""
    wrapper = a._java_matrix_wrapper
    parts = max(1, min(a.numCols() // BLOCK, 1000))
    product = wrapper.call("multiply", b._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(product, a.rowsPerBlock, b.colsPerBlock).toLocalMatrix().toArray()


def _blocks(matrix: np.ndarray) -> list:
    return [((i // BLOCK, j // BLOCK), DenseMatrix(*part.shape, part.flatten("F")))
            for i in range(0, matrix.shape[0], BLOCK) for j in range(0, matrix.shape[1], BLOCK)
            for part in [matrix[i:i + BLOCK, j:j + BLOCK]]]


def _whitened_alike(rows: DataFrame, components: int) -> DataFrame:
    """``whiten`` for saved rows (vec_id, x and its key) of one length."""
    spark = rows.sparkSession
    fit = _numbered(rows.groupBy(*KEY).agg(F.any_value("x").alias("x")))
    totals = fit.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("sum"), F.count("x").alias("n")).orderBy("at").collect()
    n, sums = totals[0]["n"], np.array([r["sum"] for r in totals])

    centred = saved(fit.mapInPandas(_centred(n, sums), "index long, _k1 long, _k2 long, centred array<double>, deviation string"), "centred-vectors")
    vectors = MLUtils.convertVectorColumnsFromML(centred.select("index", array_to_vector("centred").alias("v")), "v")
    matrix = IndexedRowMatrix(vectors, n, len(sums)).toBlockMatrix(BLOCK, BLOCK).persist(StorageLevel.MEMORY_AND_DISK)
    covariance = _product(matrix.transpose(), matrix) / n
    values, axes = np.linalg.eigh((covariance + covariance.T) / 2)
    values, axes = values[::-1], axes[:, ::-1]
    used = int((values[:components] > values[0] * len(sums) * np.finfo(float).eps).sum())
    if not used:
        return None
    turn = BlockMatrix(spark.sparkContext.parallelize(_blocks(axes[:, :used] / np.sqrt(values[:used]))), BLOCK, BLOCK, len(sums), used)
    projected = matrix.multiply(turn)
    error = float(np.abs(_product(projected.transpose(), projected) / n - np.eye(used)).max())

    projected = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    projected = projected.toDF("index", "v").select("index", vector_to_array("v").alias("whitened"))
    projected = saved(centred.select("index", *KEY, "deviation").join(projected, "index").drop("index"), "whitened-vectors")
    explained = F.array(*[F.lit(float(v / np.trace(covariance))) for v in values[:used]])
    return (rows.select("vec_id", *KEY).join(projected, KEY)
            .select("vec_id", F.col("deviation").cast("decimal(38,0)").alias("deviation"), F.posexplode("whitened").alias("_at", "whitened"))
            .select("vec_id", (F.col("_at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    explained[F.col("_at")].alias("explained"), F.lit(error).alias("identity_error")))


def whiten(table: DataFrame, components: int = 16, scale: int = 64) -> DataFrame:
    """Embeddings (vec_id, embedding) on their main directions, each with variance 1.

    Entries are taken in steps of 1 / ``scale``, and directions, mean and variances are those of the
    n distinct vectors, so copies carry no extra weight.  A row for each vector and component up to
    ``components``: vec_id, component (1 has the largest variance), n, deviation (the squared distance
    from the mean, in steps and times n squared, exact), whitened (the coordinate), explained (the
    component's share of the variance) and identity_error (how far the whitened covariance is from
    the identity).

    Vectors that ``stepped_vectors`` leaves out have no rows.  Repeated rows each have theirs.
    Vectors of each length are a space of their own.  Components without variance are left out, so
    a single distinct vector has none.  An empty table gives an empty result.

    Distinct vectors are the rows of a block matrix; its transpose times itself gives the
    covariance, which has one entry per pair of dimensions and is decomposed on the driver.
    """
    keys = [F.xxhash64("x").alias(KEY[0]), F.xxhash64(F.lit(1), "x").alias(KEY[1])]
    rows = saved(stepped_vectors(table, scale).select("vec_id", "x", *keys), "stepped-vectors")
    lengths = [r[0] for r in rows.select(F.size("x")).distinct().collect()]
    out = table.sparkSession.createDataFrame([], (
        f"vec_id {table.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"))
    for length in sorted(lengths):
        part = _whitened_alike(rows.where(F.size("x") == length), components)
        out = out if part is None else out.union(part)
    return out
