"""Near-duplicate vectors by learned binary codes in several hash tables, reranked by exact cosine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcela.llm.graph import connected_components
from parcela.session import cut_lineage

TABLES, WIDTH = 4, 16
#: random directions whose signs tell pairs in the same place of a table apart
SIGNS = 128


def learn_codes(sample: np.ndarray, rounds: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """``(mean, projection)`` to 64 signs: principal axes, rotated so that their signs lose the least.

    Vectors of fewer than 64 dimensions get random directions for the other signs.
    """
    rng = np.random.default_rng(11)
    mean = sample.mean(0)
    centred = sample - mean
    _, axes = np.linalg.eigh(centred.T @ centred)
    axes = axes[:, ::-1][:, :64]
    reduced = centred @ axes
    turn, _ = np.linalg.qr(rng.normal(size=(axes.shape[1],) * 2))
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.sign(reduced @ turn).T @ reduced)
        turn = (u @ v).T
    extra = rng.normal(size=(len(mean), 64 - axes.shape[1]))
    return mean, np.hstack([axes @ turn, extra])


def _matrix(values: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit rows in double precision, zero where a vector can't be compared, and which rows can."""
    lengths = values.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    fits = lengths == size
    out = np.zeros((len(values), size))
    picked = values.filter(pa.array(fits)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    out[fits] = picked.reshape(-1, size)
    fits &= np.isfinite(out).all(1) & (np.abs(out).max(1, initial=0) > 0)
    out[~fits] = 0
    out /= np.maximum(np.abs(out).max(1, initial=0, keepdims=True), 1e-300)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-300), fits


def meeting_pairs(codes: DataFrame, max_signs: int, max_bits: int) -> DataFrame:
    """``(a, b)``, ids of rows whose ``code`` agrees nearly in some part and whose signs ``s0`` and ``s1`` in most places.

    Pairs that meet by chance in a table grow with the square of the rows; the signs end them before they are a row.
    """
    places = [(t, 0 if b < 0 else 1 << b) for t in range(TABLES) for b in range(-1, WIDTH)]
    place = F.explode(F.array(*[F.struct(F.lit(t).alias("t"), F.lit(m).alias("m")) for t, m in places])).alias("p")
    entries = (codes.select("id", "code", "s0", "s1", place)
               .select("id", "code", "s0", "s1", F.col("p.t").alias("t"), F.expr(
                   f"cast(shiftrightunsigned(code, p.t * {WIDTH}) & {(1 << WIDTH) - 1} as int) ^ p.m").alias("key")))
    a, b = entries.alias("a"), entries.alias("b")
    part = [f"(shiftrightunsigned(a.code ^ b.code, {t * WIDTH}) & {(1 << WIDTH) - 1})" for t in range(TABLES)]
    once = " or ".join(
        "(" + " and ".join([f"a.t = {t}", *[f"bit_count({p}) > 2" for p in part[:t]],
                            f"a.key = ((shiftrightunsigned(a.code, {t * WIDTH}) & {(1 << WIDTH) - 1})"
                            f" ^ ({part[t]} & -{part[t]}))"]) + ")" for t in range(TABLES))
    return a.join(b, F.expr(f"a.t = b.t and a.key = b.key and a.id < b.id and "
                            f"bit_count(a.code ^ b.code) <= {max_bits} and "
                            f"bit_count(a.s0 ^ b.s0) + bit_count(a.s1 ^ b.s1) <= {max_signs} and ({once})")).select(
        F.col("a.id").alias("a"), F.col("b.id").alias("b"))


def near_vectors(vectors: DataFrame, threshold: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding",
                 sample: int = 20_000, max_bits: int = 22) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` of every vector.

    Vectors link where their cosine is ``threshold`` or more.  One that is null, zero, of another length than the
    rest or holds a null or non-finite number links with nothing.  Equal vectors are searched for once and count
    once each.  Ids are unique and not null.

    The codes are learned on ``sample`` vectors chosen by a hash of their id; every vector is indexed.  Two vectors
    are compared if some 16-bit part of their 64-bit codes differs in two bits at most: each enters a part's table
    under all values one bit away, so that both meet half way.  A pair is taken up at one such place alone.

    Of these pairs, only those whose signs along ``SIGNS`` random directions agree as often as at the threshold, less
    five standard deviations, are joined to their vectors and compared.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    some = (rows.where("v is not null and size(v) > 0 and not exists(v, x -> x is null or isnan(x))")
            .orderBy(F.xxhash64("id"), "id").limit(sample).toArrow().column("v").combine_chunks())
    if not len(some):
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("bigint").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    size = int(np.bincount(some.value_lengths().to_numpy()).argmax())
    units, fits = _matrix(some, size)
    mean, projection = learn_codes(units[fits]) if fits.any() else (np.zeros(size), np.zeros((size, 64)))

    directions = np.random.default_rng(5).normal(size=(size, SIGNS))
    share = float(np.arccos(np.clip(threshold, -1, 1)) / np.pi)
    max_signs = int(np.ceil(SIGNS * share + 5 * np.sqrt(SIGNS * share * (1 - share))))

    def encode(batches):
        for batch in batches:
            units, fits = _matrix(batch.column(1), size)
            codes = np.packbits((units - mean) @ projection > 0, axis=1).view(">i8")[:, 0].astype(np.int64)
            signs = np.packbits(units @ directions > 0, axis=1).view(np.int64)
            yield pa.RecordBatch.from_pydict({
                "id": batch.column(0), "code": pa.array(codes), "s0": pa.array(signs[:, 0]), "s1": pa.array(signs[:, 1]),
                "unit": [u.tobytes() if f else None for u, f in zip(units, fits)]})

    kind = rows.schema["id"].dataType.simpleString()
    coded = cut_lineage(rows.mapInArrow(encode, f"id {kind}, code bigint, s0 bigint, s1 bigint, unit binary"))
    distinct = cut_lineage(coded.where("unit is not null").groupBy("unit", "code", "s0", "s1").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")))

    pairs = meeting_pairs(distinct, max_signs, max_bits)

    def compare(batches):
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(k).to_pylist()), dtype=np.float64).reshape(-1, size) for k in (4, 5))
            yield batch.select([0, 1, 2, 3]).filter(pa.array(np.einsum("ij,ij->i", x, y) >= threshold))

    side = [distinct.select(F.col("id").alias(c), F.col("copies").alias(f"{c}_copies"), F.col("unit").alias(f"{c}_unit"))
            for c in "ab"]
    links = cut_lineage(pairs.join(side[0], "a").join(side[1], "b")
                        .select("a", "b", "a_copies", "b_copies", "a_unit", "b_unit")
                        .mapInArrow(compare, f"a {kind}, b {kind}, a_copies bigint, b_copies bigint"))
    counts = (links.select(F.col("a").alias("id"), F.col("b_copies").alias("n"))
              .unionAll(links.select("b", "a_copies")).groupBy("id").agg(F.sum("n").alias("n")))
    groups = connected_components(links).withColumnRenamed("node", "id")
    known = cut_lineage(distinct.join(counts, "id", "left").join(groups, "id", "left").select(
        "unit", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id")))
    found = F.coalesce("component_id", "id")
    return coded.join(known, "unit", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        found.alias("component_id"), (found == F.col("id")).alias("kept"))
