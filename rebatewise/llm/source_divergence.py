"""How far the sources of a language differ in their use of words.

1. Every task counts the terms of its texts by language and source. Terms that enough
   documents of a language hold are kept, and dealt out to cells of a bounded size.
2. In a cell, each source's counts are the leaves of a segment tree over the cell's terms.
   Equal subtrees, of whatever source, are one node: nodes get their number from the
   numbers of their children.
3. The trees of two sources are walked together, level by level. Where the same pair of nodes
   comes up again, it is counted, not walked again; each pair of counts is priced once.
   A source's prices against the others, summed over all cells, say how far it is from them.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from rebatewise.llm.grouped import whole_groups
from rebatewise.llm.grouping import join_groups
from rebatewise.llm.terms import LETTERS, pieces, terms
from rebatewise.llm.textbytes import byte_view
from rebatewise.session import materialize

#: Terms that a task counts before it hands them on.
COUNTED = 1_000_000
#: About so many terms go into one cell.
CELL = 16_384
#: Pairs of sources that are walked at a time.
PAIRS = 64
#: Shares of words are whole parts of this.
SCALE = 1_000_000_000


def share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + SCALE * (count + 2) div total, exact for totals up to 9e15."""
    rest, found = count + 2, np.zeros_like(count)
    for _ in range(3):
        rest = rest * 1000
        found, rest = found * 1000 + rest // total, rest % total
    return found + 1


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """What two shares of a term add to the distance of two sources."""
    return (p - q) ** 2 // (p + q)


class CountTrees:
    """Segment trees over the counts of `size` terms, one for each of `owners` owners.

    Node 0 of every level stands for terms without a count. `owner`, `term` and `count`
    give the other counts in the order of owners and terms.
    """

    def __init__(self, owners: int, size: int, owner: np.ndarray, term: np.ndarray,
                 count: np.ndarray) -> None:
        self.size = size
        values, node = np.unique(count, return_inverse=True)
        self.counts, node = np.append(0, values), node + 1
        self.children: list[tuple[np.ndarray, np.ndarray]] = []
        width = size
        while width > 1:
            width = (width + 1) // 2
            at, place = np.unique(owner * width + term // 2, return_inverse=True)
            sides = np.zeros((2, len(at)), np.int64)
            sides[term % 2, place] = node
            most = int(node.max(initial=0)) + 1
            kinds, node = np.unique(sides[0] * most + sides[1], return_inverse=True)
            self.children.append((np.append(0, kinds // most), np.append(0, kinds % most)))
            owner, term, node = at // width, at % width, node + 1
        self.roots = np.zeros(owners, np.int64)
        self.roots[owner] = node

    def compare(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
        """(pair, count of a, count of b, terms): how many terms owners a[i] and b[i] have with
        these counts, where not both are 0."""
        pair, times = np.arange(len(a)), np.ones(len(a))
        x, y = self.roots[a], self.roots[b]
        for level in range(len(self.children), -1, -1):
            most = int(max(x.max(initial=0), y.max(initial=0))) + 1
            some = (x > 0) | (y > 0)
            met, again = np.unique((pair[some] * most + x[some]) * most + y[some], return_inverse=True)
            times = np.bincount(again, times[some], len(met))
            pair, x, y = met // most // most, met // most % most, met % most
            if level:
                left, right = self.children[level - 1]
                pair, times = np.tile(pair, 2), np.tile(times, 2)
                x, y = np.append(left[x], right[x]), np.append(left[y], right[y])
        return pair, self.counts[x], self.counts[y], times


def distances(trees: CountTrees, totals: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Summed gaps between owners a[i] and b[i] over all terms; all sums are exact."""
    out = np.zeros(len(a), np.int64)
    for i in range(0, len(a), PAIRS):
        one, two = a[i:i + PAIRS], b[i:i + PAIRS]
        pair, x, y, times = trees.compare(one, two)
        value = gap(share(x, totals[one][pair]), share(y, totals[two][pair]))
        none = np.zeros(len(one), np.int64)
        rest = trees.size - np.bincount(pair, times, len(one))
        out[i:i + PAIRS] = np.bincount(pair, value * times, len(one)) \
            + rest * gap(share(none, totals[one]), share(none, totals[two]))
    return out


def counted_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, held): occurrences and documents, several rows a term."""
    names = ["lang", "source", "term", "n", "held"]

    def rows(found: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, held) in found.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(n), pa.string()), pa.array([source] * len(n), pa.string()),
                 pa.array(list(n), pa.binary()).cast(pa.string()), pa.array(list(n.values()), pa.int64()),
                 pa.array([held[t] for t in n], pa.int64())], names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict = defaultdict(lambda: (Counter(), Counter()))
        size = 0
        for batch in batches:
            data, at = byte_view(batch.column(2))
            groups = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            for i, group in enumerate(groups):
                n, held = found[group]
                size, own = size - len(n), set()
                for piece in pieces(data[at[i]:at[i + 1]].tobytes()):
                    own.update(split := terms(piece, LETTERS))
                    n.update(split)
                held.update(own)
                size += len(n)
                if size > COUNTED:
                    yield from rows(found)
                    found.clear()
                    size = 0
        yield from rows(found)

    return docs.mapInArrow(count, "lang string, source string, term string, n long, held long")


def cells(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, cell, term, source, n): the counts, dealt into cells by their term.

    Each cell also has a row without a term for every source of its language, and one without
    a source for the language itself, in which n is what counts are divided by.
    """
    used = kept.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sizes = kept.select("lang", "term").distinct().groupBy("lang").agg(F.count("*").alias("v"))
    sizes = groups.select("lang").distinct().join(sizes, "lang", "left") \
        .select("lang", F.coalesce("v", F.lit(0)).alias("v")) \
        .withColumn("cells", F.greatest(F.ceil(F.col("v") / CELL), F.lit(1)).cast("int"))
    totals = groups.join(used, ["lang", "source"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    totals = totals.union(totals.groupBy("lang").agg(F.lit(None).cast("string"), F.sum("n")))
    heads = totals.join(sizes, "lang").select(
        "lang", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)).alias("cell"),
        F.lit(None).cast("string").alias("term"), "source", (F.col("n") + 2 * F.col("v")).alias("n"))
    # One language may hold most terms.
    dealt = join_groups(kept, sizes, ["lang"], by="term").select(
        "lang", F.pmod(F.xxhash64("term"), F.col("cells")).cast("int").alias("cell"), "term", "source", "n")
    return heads.union(dealt)


def divergence(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
               min_docs: int = 10, top: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Terms are runs of letters and of characters beyond ASCII, with A-Z in lower case; those in
    `min_docs` documents of a language or more are kept for it. A term's share in a source is
    1 + 10^9 * (count + 2) div (all counts + 2 * kept terms), and the gap between two shares
    p and q is (p - q)^2 div (p + q).

    Part `pair` ranks the language's other sources by the sum of all gaps, the farthest first.
    Part `term` names the `top` terms that a source uses more than its language as a whole does,
    by that gap. Equal values rank by name. NULL counts as an empty text, language or source;
    repeated rows count each time, other columns are ignored, and an empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in
                         ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    # A task's own counts are summed already; one shuffle serves both sums here.
    counts = counted_terms(docs).repartition("lang", "term").groupBy("lang", "term", "source") \
        .agg(F.sum("n").alias("n"), F.sum("held").alias("held"))
    kept = counts.withColumn("held", F.sum("held").over(W.partitionBy("lang", "term"))) \
        .filter(F.col("held") >= min_docs).select("lang", "source", "term", "n")
    kept = materialize(kept, "kept_terms")
    groups = materialize(docs.select("lang", "source").distinct(), "sources")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(lang: str, part: str, source: pa.Array, item: pa.Array, value: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(value), pa.string()), source, pa.array([part] * len(value), pa.string()), item,
                 pa.array(value, pa.int64())], ["lang", "source", "part", "item", "value"])

        now, names, sums, pairs = None, None, None, None
        for table, bounds in whole_groups(batches, ["lang", "cell"]):
            for x, y in zip(bounds[:-1], bounds[1:], strict=True):
                rows = table.slice(int(x), int(y - x)).combine_chunks()
                lang = rows.column("lang")[0].as_py()
                head = rows.column("term").null_count
                source, n = rows.column("source").combine_chunks(), rows.column("n").to_numpy()
                if lang != now:
                    if now is not None and len(sums):
                        yield result(now, "pair", names.take(pairs[0]), names.take(pairs[1]), sums)
                    now, names = lang, source[1:head]  # the first is the language itself
                    pairs = np.triu_indices(len(names), 1)
                    sums = np.zeros(len(pairs[0]), np.int64)
                if head == len(rows):
                    continue
                whole, totals, count = n[0], n[1:head], n[head:]
                term = rows.column("term").combine_chunks()[head:].dictionary_encode()
                place = term.indices.to_numpy()  # in the order of terms, since rows are sorted
                owner = pc.index_in(source[head:], names).to_numpy().astype(np.int64)
                order = np.lexsort((place, owner))
                size = len(term.dictionary)
                trees = CountTrees(len(names), size, owner[order], place[order].astype(np.int64), count[order])
                sums += distances(trees, totals, *pairs)
                every = np.bincount(place, count, size).astype(np.int64)[place]
                kinds, back = np.unique(np.stack([owner, count, every]), axis=1, return_inverse=True)
                p, q = share(kinds[1], totals[kinds[0]]), share(kinds[2], np.full(kinds.shape[1], whole))
                value = np.where(p > q, gap(p, q), -1)[back.ravel()]
                best = np.lexsort((place, -value, owner))
                best = best[value[best] >= 0]
                first = np.searchsorted(owner[best], owner[best])
                best = best[np.arange(len(best)) - first < top]
                yield result(lang, "term", names.take(owner[best]), term.dictionary.take(place[best]), value[best])
        if now is not None and len(sums):
            yield result(now, "pair", names.take(pairs[0]), names.take(pairs[1]), sums)

    found = cells(kept, groups).repartition("lang", "cell") \
        .sortWithinPartitions("lang", "cell", "term", "source") \
        .mapInArrow(walk, "lang string, source string, part string, item string, value long")
    found = materialize(found, "gaps")
    pairs = found.filter("part = 'pair'")
    pairs = pairs.union(pairs.select("lang", "item", "part", "source", "value")) \
        .groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(W.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(
        found.filter("part = 'term'").withColumn("rank", rank).filter(F.col("rank") <= top))
