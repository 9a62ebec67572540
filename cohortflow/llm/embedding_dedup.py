"""Near-duplicate embeddings by product quantisation over inverted lists.

A sample gives centres on two levels: coarse ones, and finer ones for what
remains of a vector after its coarse centre is taken off. Each pair of them is
a list, so that lists keep their size while their number grows with the table.
What remains after both is coded with one codebook per subspace. Every vector
is stored in the lists of its nearest centres. Two vectors that share a list meet there:
table lookups of one against the other's codes give a distance that is off
by at most the coding error, which is known, so only pairs that cannot be
near are passed over, and the exact cosine decides about the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.blocks import meeting_blocks
from cohortflow.llm.components import connected_components
from cohortflow.llm.storage import saved

SIMILARITY = 0.93
#: Lists that each vector is stored in, vectors per list, and the most coarse centres.
PROBES, LIST_SIZE, MOST_COARSE = 8, 400, 1024
SUBSPACES, CODES, SAMPLE, SEED = 8, 256, 20_000, 11
#: Vectors of one list that meet in a task at once.
BLOCK = 4096


def centres(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """At most ``k`` centres of ``points`` by Lloyd's algorithm."""
    random = np.random.default_rng(SEED)
    found = points[random.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        own = nearest(points, found, 1)[:, 0]
        sums, counts = np.zeros_like(found), np.bincount(own, minlength=len(found))
        np.add.at(sums, own, points)
        found = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], found)
    return found


def nearest(points: np.ndarray, found: np.ndarray, n: int) -> np.ndarray:
    """Positions of the ``n`` nearest centres of each point, nearest first."""
    out = []
    for at in range(0, len(points), 4096):
        far = (found ** 2).sum(1) - 2 * points[at:at + 4096] @ found.T
        best = np.argpartition(far, min(n, far.shape[1]) - 1, axis=1)[:, :n] if n > 1 else far.argmin(1)[:, None]
        out.append(np.take_along_axis(best, np.take_along_axis(far, best, 1).argsort(1, kind="stable"), 1))
    return np.concatenate(out) if out else np.zeros((0, n), np.int64)


class Quantiser:
    """Two levels of centres and residual codebooks for unit vectors of one width."""

    def __init__(self, sample: np.ndarray, n_lists: int):
        """Index for about ``n_lists`` lists; ten sampled vectors or more stand behind each centre."""
        self.width = sample.shape[1]
        most = max(1, len(sample) // 10)
        self.coarse = centres(sample, max(1, min(MOST_COARSE, n_lists, most)))
        rest = sample - self.coarse[nearest(sample, self.coarse, 1)[:, 0]]
        n_fine = min(-(-n_lists // len(self.coarse)), most)
        self.fine = centres(rest, n_fine) if n_fine > 1 else np.zeros((1, self.width))
        rest = rest - self.fine[nearest(rest, self.fine, 1)[:, 0]]
        self.cuts = np.array_split(np.arange(self.width), min(SUBSPACES, self.width))
        self.books = [centres(rest[:, cut], CODES) for cut in self.cuts]

    def centre(self, lists: np.ndarray) -> np.ndarray:
        """The centre of each list."""
        return self.coarse[lists // len(self.fine)] + self.fine[lists % len(self.fine)]

    def lists(self, vectors: np.ndarray, n: int = PROBES) -> np.ndarray:
        """The ``n`` nearest lists of each vector among those of its ``n`` nearest coarse centres."""
        coarse, out = nearest(vectors, self.coarse, n), []
        for at in range(0, len(vectors), 256):
            own = coarse[at:at + 256]
            rest = vectors[at:at + 256, None] - self.coarse[own]
            far = (rest ** 2).sum(2)[:, :, None] - 2 * rest @ self.fine.T + (self.fine ** 2).sum(1)
            far = far.reshape(len(own), -1)
            best = np.argpartition(far, min(n, far.shape[1]) - 1, axis=1)[:, :n]
            out.append(np.take_along_axis(own, best // len(self.fine), 1) * len(self.fine) + best % len(self.fine))
        return np.concatenate(out)

    def codes(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Subspace codes of residuals, and how far each lies from its code."""
        codes = np.stack([nearest(rest[:, cut], book, 1)[:, 0] for cut, book in zip(self.cuts, self.books)], 1)
        off = sum(((rest[:, cut] - book[codes[:, m]]) ** 2).sum(1) for m, (cut, book) in enumerate(zip(self.cuts, self.books)))
        return codes.astype(np.uint8), np.sqrt(off)

    def distances(self, rest: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Distance of each residual to each code, from one table per subspace."""
        total = np.zeros((len(rest), len(codes)))
        for m, (cut, book) in enumerate(zip(self.cuts, self.books)):
            table = ((rest[:, None, cut] - book[None]) ** 2).sum(2)
            total += table[:, codes[:, m]]
        return np.sqrt(total)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows of length 1 in double precision; scaled first, so squares stay finite."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors ** 2).sum(1, keepdims=True))


def meet(group: pd.DataFrame, model: Quantiser, similarity: float) -> pd.DataFrame:
    """Links between the vectors of one block: numbers for each, and joining pairs."""
    here = int(group["list"].iloc[0])
    group = group.sort_values(["part", "first"], ignore_index=True)
    vectors = unit(np.stack(group["vector"].to_numpy()).astype(float))
    codes = np.stack([np.frombuffer(c, np.uint8) for c in group["codes"]])
    off, copies, ids = (group[c].to_numpy() for c in ("off", "copies", "first"))
    lists = np.stack(group["lists"].to_numpy())
    part = group["part"].to_numpy()
    twice = group["left"].iloc[0] != group["right"].iloc[0]
    rest = vectors - model.centre(np.array([here]))
    reach = np.sqrt(max(0.0, 2 - 2 * similarity)) + off + 1e-6
    n_links, joined, root = np.zeros(len(ids), np.int64), [], np.arange(len(ids))
    for at in range(0, len(ids), 128):
        rows = slice(at, at + 128)
        possible = model.distances(rest[rows], codes) <= reach
        some = np.flatnonzero(possible.any(0))
        near = (vectors[rows] @ vectors[some].T >= similarity) & possible[:, some]
        near &= np.arange(len(ids))[rows, None] != some
        if twice:  # vectors of the same part meet in that part's own block
            near &= part[rows, None] != part[some]
        # A pair that also shares a list of a lower number is counted there.
        one, other = np.nonzero(near)
        mine, theirs = lists[at + one], lists[some[other]]
        near[one, other] = ~((mine[:, :, None] == theirs[:, None]) & (mine < here)[:, :, None]).any((1, 2))
        n_links[rows] += near @ copies[some]
        for k in np.flatnonzero(near.any(1)):
            # The first neighbours of all are enough to join what belongs together.
            own = root[some[near[k]]]
            low = min(own.min(), root[at + k])
            fresh = np.unique(np.append(own, root[at + k]))
            for r in fresh[fresh != low]:
                joined.append((ids[low], ids[r]))
                root[root == r] = low
    a, b = np.array(joined, np.int64).reshape(-1, 2).T
    linked = n_links > 0
    return pd.DataFrame({"a": np.concatenate([ids[linked], a]), "b": pd.array(np.concatenate([ids[linked], b]), "Int64"),
                         "n": np.concatenate([n_links[linked], np.zeros(len(a), np.int64)])})


def near_duplicate_embeddings(embeddings: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``embeddings``.

    Reads ``vec_id``, ``label`` and ``embedding``. Vectors link when their
    labels are equal, their lengths too, and their cosine reaches
    ``similarity``. Null labels, and vectors that are null, empty or zero or
    hold null or non-finite numbers, link with nothing. ``n_links`` counts
    the other rows linked directly, equal vectors included; ``component_id``
    is the smallest ``vec_id`` reachable. Other columns are left out.
    """
    e = F.col("embedding")
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size(e) > 0) & F.exists(e, lambda x: x != 0) \
        & F.forall(e, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = embeddings.select("vec_id", "label", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"))
    # Equal vectors take part once, with their number.
    distinct = saved(rows.where("usable").groupBy("label", "embedding").agg(
        F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")).withColumn("width", F.size("embedding")), "distinct-vectors")
    sizes = {r.width: r.n for r in distinct.groupBy("width").agg(F.count(F.lit(1)).alias("n")).collect()}
    found = None
    for width, n in sorted(sizes.items()):
        own = _links(distinct.where(F.col("width") == width), n, similarity)
        found = own if found is None else found.union(own)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = saved(found, "vector-links")
    numbers = found.where("a = b").groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("others"))
    groups = connected_components(found.where("a != b").select("a", "b")).withColumnRenamed("node", "first")
    result = distinct.join(numbers, "first", "left").join(groups, "first", "left").select(
        F.col("label"), F.col("embedding"), F.lit(True).alias("usable"),
        (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"))
    return rows.join(result, ["label", "embedding", "usable"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def _links(distinct: DataFrame, n: int, similarity: float) -> DataFrame:
    """Numbers of links (``a = b``) and joining links of vectors of one width."""
    # The index is fitted on a bounded sample, whatever the size of the table.
    sample = distinct.orderBy(F.xxhash64("first")).limit(SAMPLE).select("embedding").toArrow()["embedding"]
    sample = unit(np.stack([v.values.to_numpy() for v in sample]).astype(float))
    model = Quantiser(sample, max(1, n // LIST_SIZE))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = unit(np.stack([v.values.to_numpy() for v in batch["embedding"]]).astype(float))
            lists = np.sort(model.lists(vectors), axis=1)
            probes = lists.shape[1]
            codes, off = model.codes(np.repeat(vectors, probes, 0) - model.centre(lists.ravel()))
            places = pa.StructArray.from_arrays(
                [pa.array(lists.ravel()), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(off)], ["list", "codes", "off"])
            yield pa.record_batch([
                batch["label"], batch["first"], batch["copies"], batch["embedding"].cast(pa.list_(pa.float64())),
                pa.ListArray.from_arrays(pa.array(np.arange(0, lists.size + 1, probes), pa.int32()), places)],
                ["label", "first", "copies", "vector", "places"])

    stored = saved(distinct.select(F.col("label").cast("string").alias("label"), "first", "copies", "embedding").mapInArrow(
        index, "label string, first long, copies long, vector array<double>, places array<struct<list: long, codes: binary, off: double>>"),
        "indexed-vectors")
    stored = stored.select("label", "first", "copies", "vector", F.col("places.list").alias("lists"), F.inline("places"))
    blocks = meeting_blocks(stored, ["label", "list"], "first", BLOCK // 2)
    return blocks.groupBy("label", "list", "left", "right").applyInPandas(
        lambda group: meet(group, model, similarity), "a long, b long, n long")
