"""Near duplicates by banded MinHash, odd sketches and a check on whole shingle sets.

1. Each text becomes a set of word shingles; documents with equal sets form one
   class and are handled once from then on.
2. Classes that agree in one band of MinHash samples are candidates. An odd sketch
   (the parity bitmap of all samples) estimates the similarity of two classes from
   the population count of an XOR, so that few candidates need their full sets.
3. Candidates are confirmed on full sets, and links form components. First every class
   is held against the least member of its band. What is left are pairs between
   different components; they meet band by band, in blocks of bounded size. A large
   group of copies melts into one component early, and its pairs are never written.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from rebatewise.llm.components import components
from rebatewise.llm.grouped import whole_groups
from rebatewise.llm.grouping import join_groups, spread
from rebatewise.llm.shingles import Signer, shingle_sets
from rebatewise.llm.textbytes import WordHasher, byte_view, slices
from rebatewise.llm.workers import frugal
from rebatewise.session import materialize

#: Up to so many document ids are sent to every executor to pick out texts.
BROADCAST_IDS = 1_000_000
#: Bytes of text that are hashed at a time, each of which takes some 50 bytes of memory.
SLICE = 1 << 18
#: Tasks over which the members of one band key are spread.
PARTS = 8
#: Members of one band key that meet in one task.
BLOCK = 4096


def similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have so many percent of their union in common."""
    if len(x) > len(y):
        x, y = y, x
    if 100 * len(x) < percent * len(y):
        return False
    common = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
    return 100 * common >= percent * (len(x) + len(y) - common)


@dataclass(frozen=True)
class NearDuplicates:
    """Settings. A pair at exactly the threshold of 0.8 misses all 40 bands of 5 samples
    with a probability of 1e-7; at 0.7 and 0.9 that is 6e-4 and 3e-16."""

    width: int = 5
    percent: int = 80
    bands: int = 40
    rows: int = 5
    samples: int = 512
    bits: int = 1024

    def signer(self) -> Signer:
        return Signer(self.bands, self.rows, self.samples, self.bits)

    # -- per document -------------------------------------------------------
    def signatures(self, docs: DataFrame) -> DataFrame:
        """id, n_shingles, set_a and set_b (a digest of the set), bands, sketch."""
        width, make = self.width, self.signer

        def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hasher, signer = WordHasher(), make()
            for batch in batches:
                data, at = byte_view(batch.column(1))
                for i, j in slices(at, SLICE):
                    sets = shingle_sets(data[at[i]:at[j]], at[i:j + 1] - at[i], width, hasher)
                    samples = signer.samples(sets)
                    n = np.array([len(s) for s in sets], np.int64)
                    sums = [np.array([f(s) for s in sets], np.uint64).view(np.int64)
                            for f in (lambda s: s.sum(dtype=np.uint64),
                                      lambda s: (s * (s >> np.uint64(7))).sum(dtype=np.uint64))]
                    lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1])
                             .cast(pa.list_(pa.int64()))
                             for x in (signer.band_keys(samples), signer.sketches(samples))]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0)[i:j], pa.array(n), *map(pa.array, sums), *lists],
                        ["id", "n_shingles", "set_a", "set_b", "bands", "sketch"])

        return docs.mapInArrow(frugal(sign), "id long, n_shingles long, set_a long, set_b long, "
                                     "bands array<long>, sketch array<long>")

    def apart(self, a: str, b: str) -> Column:
        """Bits in which two sketches differ."""
        words = [F.bit_count(F.get(a, F.lit(k)).bitwiseXOR(F.get(b, F.lit(k))))
                 for k in range(self.bits // 64)]
        return sum(words[1:], words[0])

    # -- pairs --------------------------------------------------------------
    def full_sets(self, docs: DataFrame, ids: DataFrame) -> DataFrame:
        """(id, shingles) for the documents with these ids."""
        width = self.width

        def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hasher = WordHasher()
            for batch in batches:
                data, at = byte_view(batch.column(1))
                for i, j in slices(at, SLICE):
                    found = shingle_sets(data[at[i]:at[j]], at[i:j + 1] - at[i], width, hasher)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0)[i:j],
                         pa.array([np.sort(s.view(np.int64)) for s in found], pa.list_(pa.int64()))],
                        ["id", "shingles"])

        ids = materialize(ids, "candidate_ids")
        if ids.count() <= BROADCAST_IDS:
            ids = F.broadcast(ids)
        return materialize(docs.join(ids, "id", "left_semi")
                           .mapInArrow(frugal(sets), "id long, shingles array<long>"), "shingle_sets")

    def confirmed(self, docs: DataFrame, links: DataFrame) -> DataFrame:
        """The links (a, b) whose full shingle sets are similar enough."""
        full = self.full_sets(docs, links.select(F.col("a").alias("id"))
                              .union(links.select("b")).distinct())
        pairs = join_groups(links, full.select(F.col("id").alias("a"), F.col("shingles").alias("x")),
                            ["a"], by="b")
        pairs = join_groups(pairs, full.select(F.col("id").alias("b"), F.col("shingles").alias("y")),
                            ["b"], by="a")
        common = F.size(F.array_intersect("x", "y"))
        union = F.size("x") + F.size("y") - common
        return materialize(pairs.filter(100 * common >= self.percent * union)
                           .select("a", "b").distinct(), "links")

    def close(self, pairs: DataFrame, classes: DataFrame, most: int) -> DataFrame:
        """The distinct pairs (a, b) whose sketches differ in at most `most` bits, with `apart`."""
        side = {c: classes.select(F.col("id").alias(c), F.col("sketch").alias(f"{c}_sketch"))
                for c in ("a", "b")}
        pairs = join_groups(pairs.select("a", "b").distinct(), side["a"], ["a"], by="b")
        pairs = join_groups(pairs, side["b"], ["b"], by="a")
        return pairs.withColumn("apart", self.apart("a_sketch", "b_sketch")) \
            .filter(F.col("apart") <= most).select("a", "b", "apart")

    def shared_bands(self, classes: DataFrame) -> DataFrame:
        """(band, id, centre) for every band key that two or more classes have."""
        rows = classes.select("id", F.explode("bands").alias("band"))
        shared = rows.groupBy("band").agg(F.min("id").alias("centre"), F.max("id").alias("last")) \
            .filter("centre < last").select("band", "centre")
        parts = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))
        return materialize(rows.withColumn("part", spread("id", parts=PARTS))
                           .join(shared.withColumn("part", parts), ["band", "part"])
                           .select("band", "id", "centre"), "shared_bands")

    def across(self, docs: DataFrame, members: DataFrame, classes: DataFrame,
               labels: DataFrame) -> DataFrame:
        """Links (a, b) between components, from the bands that hold more than one.

        The members of a band meet in blocks of at most BLOCK, two blocks at a time.
        Sketches pick the pairs worth a look, each in the first band that it shares;
        the members of such pairs then meet again with their full sets. Of the links
        found in a block only those are returned that connect something new.
        """
        most, percent = self.signer().farthest(self.percent / 100), self.percent
        label = labels.select(F.col("node").alias("id"), "component")
        known = classes.join(label, "id", "left").withColumn("component", F.coalesce("component", "id"))
        bands = members.join(known.select("id", "component"), "id").groupBy("band") \
            .agg(F.min("component").alias("x"), F.max("component").alias("y"),
                 F.count("*").alias("n")).filter("x < y") \
            .select("band", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
        mixed = join_groups(members.select("band", "id"), bands, ["band"], by="id") \
            .filter("blocks IS NOT NULL")
        block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
        mixed = mixed.withColumn("block", block) \
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
            .select("band", "id", "block", F.least("block", "other").alias("i"),
                    F.greatest("block", "other").alias("j"))

        def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, bounds in whole_groups(batches, ["band", "i", "j"]):
                n = len(rows)
                ids, comp, block, i, j, band = (rows.column(c).to_numpy() for c in
                                                ("id", "component", "block", "i", "j", "band"))
                sketch, keys = (rows.column(c).combine_chunks().flatten().to_numpy().reshape(n, -1)
                                for c in ("sketch", "bands"))
                partners: list[np.ndarray] = [ids[:0]] * n
                needed = np.zeros(n, bool)
                for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                    for x in range(a, b - 1):
                        y = np.arange(x + 1, b)
                        y = y[comp[y] != comp[x]]
                        if i[x] != j[x]:
                            y = y[block[y] != block[x]]
                        y = y[np.bitwise_count(sketch[y] ^ sketch[x]).sum(axis=1) <= most]
                        if len(y):
                            first = (keys[y] == keys[x]).argmax(axis=1)
                            y = y[keys[x][first] == band[x]]
                        if len(y):
                            partners[x] = ids[y]
                            needed[x] = True
                            needed[y] = True
                at = np.flatnonzero(needed)
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(v[at]) for v in (band, i, j, ids, comp)),
                     pa.array([partners[k] for k in at], pa.list_(pa.int64()))],
                    ["band", "i", "j", "id", "component", "partners"])

        def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, bounds in whole_groups(batches, ["band", "i", "j"]):
                ids, comp = rows.column("id").to_numpy(), rows.column("component").to_numpy()
                sets, partners = rows.column("shingles"), rows.column("partners")
                found = []
                for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                    root = {int(c): int(c) for c in comp[a:b]}

                    def top(c: int, root: dict[int, int] = root) -> int:
                        while root[c] != c:
                            root[c] = c = root[root[c]]
                        return c

                    own: dict[int, list[tuple[int, np.ndarray]]] = {}
                    for k in range(a, b):
                        own.setdefault(int(ids[k]), []).append(
                            (int(comp[k]), sets[k].values.to_numpy()))
                    for k in range(a, b):
                        x = sets[k].values.to_numpy() if len(partners[k]) else None
                        for other in partners[k].values.to_numpy() if x is not None else ():
                            for c, y in own[int(other)]:
                                if top(c) != top(int(comp[k])) and similar(x, y, percent):
                                    root[top(c)] = top(int(comp[k]))
                                    found.append((int(ids[k]), int(other)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f[s] for f in found], pa.int64()) for s in (0, 1)], ["a", "b"])

        group = ["band", "i", "j"]
        near = materialize(
            mixed.join(known, "id").repartition(*group).sortWithinPartitions(*group)
            .mapInArrow(frugal(look), "band long, i int, j int, id long, component long, "
                              "partners array<long>"), "near_members")
        sets = self.full_sets(docs, near.select("id").distinct())
        return materialize(join_groups(near, sets, ["id"], by="band").repartition(*group)
                           .sortWithinPartitions(*group).mapInArrow(frugal(meet), "a long, b long"), "links")

    # -- all documents ------------------------------------------------------
    def find(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """One row per row of `docs`: id, n_shingles, component_id, kept.

        Words are runs of characters other than ASCII white space, with A-Z in lower
        case. Two documents are linked when their sets of `width`-word shingles have
        `percent` percent of their union in common; a text with fewer words is one
        shingle, and one without words (NULL too) is linked with nothing. component_id
        is the least id that links lead to, and the document with that id is kept.

        Rows that repeat an id are texts of one document, linked with whatever one of
        them is linked with; one of them is kept if their document is. Rows without an
        id can't be linked: component_id is NULL and they are kept.
        """
        docs = docs.select(F.col(id_col).cast("long").alias("id"),
                           F.col(text_col).cast("string").alias("text"))
        signed = materialize(self.signatures(docs), "signatures")
        key = ["set_a", "set_b", "n_shingles"]
        usable = signed.filter("n_shingles > 0 AND id IS NOT NULL").select("id", *key)
        least = usable.groupBy(*key).agg(F.min("id").alias("class"))
        placed = materialize(join_groups(usable, least, key, by="id"), "placed")
        classes = materialize(
            signed.join(placed.filter("id = class").distinct(), ["id", *key], "left_semi")
            .dropDuplicates(["id", *key]).select("id", "bands", "sketch"), "classes")

        most = self.signer().farthest(self.percent / 100)
        same = placed.groupBy("id").agg(F.min("class").alias("a"), F.max("class").alias("b")) \
            .filter("a < b").select("a", "b")
        members = self.shared_bands(classes)
        stars = members.filter("id != centre").select(F.col("id").alias("a"), F.col("centre").alias("b"))
        links = same.union(self.confirmed(docs, materialize(self.close(stars, classes, most), "pairs")))
        labels = components(links)
        links = links.union(self.across(docs, members, classes, labels))
        labels = materialize(components(links), "components")

        ends = join_groups(placed.select("id", *key, "class").distinct(),
                           labels.withColumnRenamed("node", "class"), ["class"], by="id") \
            .groupBy("id").agg(F.min(F.coalesce("component", "class")).alias("component_id"))
        first = F.row_number().over(W.partitionBy("id").orderBy(F.desc("n_shingles"), "set_a")) == 1
        return (signed.select("id", "n_shingles", "set_a").filter("id IS NOT NULL").join(ends, "id", "left")
                .select(F.col("id").alias(id_col), "n_shingles",
                        F.coalesce("component_id", "id").alias("component_id"),
                        ((F.coalesce("component_id", "id") == F.col("id")) & first).alias("kept"))
                .union(signed.filter("id IS NULL").select(
                    "id", "n_shingles", F.lit(None).cast("long"), F.lit(True))))
