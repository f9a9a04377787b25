"""Language identification by cross-parsing.

A suffix automaton of a language's labelled text knows every string that occurs in it.
A text is parsed against it: each phrase is the longest match from where the last one
ended. The language that needs the fewest phrases a character explains the text best.
Words are parsed one by one, so that each distinct word costs its parse once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebatewise.llm.vocabulary import WordValues, total_by_text
from rebatewise.llm.workers import frugal

UNKNOWN = "und"
#: Texts a batch hands on at a time.
TEXTS = 256
#: Characters after which a phrase ends in any case.
PART = 256
#: Bits of a character.
CHARACTER = 21


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """Transitions by state; from state 0, exactly the substrings of `text` can be walked."""
    step: list[dict[str, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text:
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        p, last = last, new
        while p >= 0 and c not in step[p]:
            step[p][c] = new
            p = link[p]
        if p < 0:
            continue
        q = step[p][c]
        if length[q] != length[p] + 1:
            copy = len(step)
            step.append(dict(step[q]))
            length.append(length[p] + 1)
            link.append(link[q])
            link[q] = copy
            while p >= 0 and step[p].get(c) == q:
                step[p][c] = copy
                p = link[p]
            q = copy
        link[new] = q
    return step


@dataclass
class Language:
    """A suffix automaton as two arrays: `after` is the state that a state and a character lead to."""

    keys: np.ndarray
    after: np.ndarray

    @classmethod
    def of(cls, text: str) -> Language:
        found = sorted((state << CHARACTER | ord(c), to) for state, step in enumerate(suffix_automaton(text))
                       for c, to in step.items())
        keys, after = np.array(found, np.int64).reshape(-1, 2).T
        return cls(keys.copy(), after.astype(np.int32))

    def step(self, state: np.ndarray, character: np.ndarray) -> np.ndarray:
        """The next states, 0 where a match ends."""
        key = state << CHARACTER | character
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.after[at], 0)

    def phrases(self, texts: list[str]) -> np.ndarray:
        """How many longest matches, one after the other, make up each text.

        An unknown character is a phrase of its own, and none is longer than PART characters.
        All texts are read at once, one character each at a time.
        """
        parts = [t[k:k + PART] for t in texts for k in range(0, len(t), PART)]
        length = np.fromiter(map(len, parts), np.int64, len(parts))
        order = np.argsort(-length, kind="stable")
        data = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        first, left = (np.cumsum(length) - length)[order], -length[order]
        n, state = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)  # state 0: no open phrase
        for k in range(int(length.max(initial=0))):
            open_ = int(np.searchsorted(left, -k))  # parts longer than k
            now, before = data[first[:open_] + k], state[:open_]
            after = self.step(before, now)
            new = np.flatnonzero(after == 0)
            n[:open_][new] += before[new] > 0
            after[new] = self.step(np.zeros(len(new), np.int64), now[new])
            n[:open_][new] += after[new] == 0
            state[:open_] = after
        total = np.empty(len(parts), np.int64)
        total[order] = n + (state > 0)
        owner = np.repeat(np.arange(len(texts)), [-(-len(t) // PART) for t in texts])
        return np.bincount(owner, total, len(texts)).astype(np.int64)


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
          texts: int = 150) -> dict[str, Language]:
    """An automaton per language from labelled rows.

    The bound: at most `texts` distinct texts a language, chosen by their hash; their texts are
    used whole. Words are parsed one by one, so the automaton needs each of their words only once.
    """
    rows = docs.filter(F.col(lang_col).isNotNull() & (F.length(text_col) > 0)) \
        .select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    key = F.xxhash64("text")
    # Copies are chosen together, so only distinct texts tell how large a share is needed.
    distinct = rows.select("lang", key.alias("key")).distinct()
    counts = {r["lang"]: r["n"] for r in distinct.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return {}
    # About four times the hashes that are needed; the driver takes the first.
    share = F.create_map(*[F.lit(x) for lang, n in counts.items()
                           for x in (lang, min(1.0, 4 * texts / n + 20 / n))])
    wanted = F.get(F.array(share[F.col("lang")]), F.lit(0)) * (1 << 30)
    near = distinct.filter(F.pmod("key", F.lit(1 << 30)) < wanted).collect()
    keys = {lang: sorted(r["key"] for r in near if r["lang"] == lang)[:texts] for lang in counts}
    chosen = F.create_map(*[x for lang, own in keys.items()
                            for x in (F.lit(lang), F.array(*map(F.lit, own)).cast("array<bigint>"))])
    words = rows.filter(F.array_contains(chosen[F.col("lang")], key)) \
        .select("lang", F.explode(F.array_distinct(F.split("text", " "))).alias("word")).distinct().collect()
    return {lang: Language.of(" " + " ".join(sorted(
        {w for r in words if r["lang"] == lang for w in r["word"].lower().split()})) + " ")
        for lang in sorted(counts)}


def identify(docs: DataFrame, model: dict[str, Language], text_col: str = "text",
             keep: list[str] | None = None) -> DataFrame:
    """The rows of `docs` with lang_pred and score, which replace columns of that name.

    `keep` names the columns of `docs` to return, by default all. lang_pred is a language of
    the model, or `und` for a text that is NULL or has no letter, or if the model is empty.
    score tells how many more phrases the runner-up needs: 0 for a tie, towards 1 for a
    clear case. Equal languages go by name.
    """
    columns = [c for c in keep or docs.columns if c not in ("lang_pred", "score")]
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, languages = list(sent.value), list(sent.value.values())

        def parse(words: list[str]) -> np.ndarray:
            """Phrases by language, and whether the word has a letter."""
            edged = [f" {w} " for w in words]
            return np.stack([*(x.phrases(edged) for x in languages),
                             [any(map(str.isalpha, w)) for w in words]], axis=1).astype(np.int32)

        parsed = WordValues(parse, most=100_000)
        for batch in batches:
            for i in range(0, len(batch), TEXTS):
                texts = [(t or "").lower().split() for t in batch.column(len(columns))[i:i + TEXTS].to_pylist()]
                lang, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
                if names:
                    values = parsed.of([w for t in texts for w in t])
                    found = total_by_text(values.reshape(-1, len(names) + 1), list(map(len, texts)))
                    need = np.sort(found[:, :-1], axis=1)
                    ok = found[:, -1] > 0
                    lang = [names[k] if o else UNKNOWN
                            for k, o in zip(found[:, :-1].argmin(axis=1), ok, strict=True)]
                    if len(names) > 1:
                        score[ok] = 1 - need[ok, 0] / need[ok, 1]
                    else:
                        score[ok] = 1
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c)[i:i + TEXTS] for c in range(len(columns))),
                     pa.array(lang, pa.string()), pa.array(score)], [*columns, "lang_pred", "score"])

    kinds = dict(docs.dtypes)
    return docs.select(*columns, F.col(text_col).cast("string").alias("_parsed")) \
        .mapInArrow(frugal(predict), ", ".join([*(f"`{c}` {kinds[c]}" for c in columns),
                                        "lang_pred string", "score double"]))
