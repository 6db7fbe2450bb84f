"""Toxicity of whole texts from a learned lexicon that tolerates misspelling."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ratewise.llm.common import stored
from ratewise.llm.lexicon import KnownWords, LexiconAutomaton
from ratewise.sources.tables import read_table

MAX_LABELS = 3000
SHORTEST_STEM = 4
QUOTED = 0.25


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon stems with the evidence of a use and of a misspelling, and how evidence turns into log odds."""

    stems: list[str]
    exact: list[float]
    misspelled: list[float]
    base: float
    slope: float

    def evidence(self, hits: set[tuple[int, int, bool]]) -> float:
        """Sum over the stems found; a quoted use counts a quarter, and each stem once."""
        evidence: dict[int, float] = {}
        for stem, edits, quoted in hits:
            weight = (self.misspelled if edits else self.exact)[stem] * (QUOTED if quoted else 1)
            evidence[stem] = max(weight, evidence.get(stem, 0.0))
        return math.fsum(evidence.values())

    def score(self, hits: set[tuple[int, int, bool]]) -> float:
        """Probability that a text with these hits is toxic."""
        return 1 / (1 + math.exp(-min(30.0, self.base + self.slope * self.evidence(hits))))


def logistic(evidence: list[float], labels: list[int], ridge: float = 0.01, steps: int = 50) -> tuple[float, float]:
    """Intercept and slope of a logistic regression on one feature, by Newton's method.

    The ridge pulls towards an intercept of -2 and a slope of 0, which also is
    the result without any rows.
    """
    x = np.column_stack([np.ones(len(evidence)), np.array(evidence, float)])
    y, start = np.array(labels, float), np.array([-2.0, 0.0])
    found = start.copy()
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(x @ found, -30, 30)))
        slope = x.T @ (y - chance) - ridge * (found - start)
        change = np.linalg.solve((x.T * (chance * (1 - chance))) @ x + ridge * np.eye(2), slope)
        found += np.clip(change, -1, 1)
        if abs(change).max() < 1e-9:
            break
    return float(found[0]), max(0.0, float(found[1]))


def log_odds(toxic: float, clean: float, all_toxic: int, all_clean: int) -> float:
    return math.log((toxic + 0.5) / (all_toxic + 1)) - math.log((clean + 0.5) / (all_clean + 1))


def shortest_stems(rows: list, least_odds: float, all_toxic: int, all_clean: int) -> list:
    """Telling stems without those that a shorter telling stem covers.

    A stem that only ever occurs within one longer stem gives way to it.
    """
    telling = {r.stem: r for r in rows if log_odds(r.toxic, r.clean, all_toxic, all_clean) >= least_odds}
    longer = {s[:-1] for s, r in telling.items() if s[:-1] in telling and telling[s[:-1]].toxic == r.toxic}
    chosen: dict[str, object] = {}
    for stem in sorted(set(telling) - longer, key=lambda s: (len(s), s)):
        if not any(stem[:k] in chosen for k in range(SHORTEST_STEM, len(stem))):
            chosen[stem] = telling[stem]
    return [chosen[s] for s in sorted(chosen)]


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", max_labels: int = MAX_LABELS, least_odds: float = 3.0) -> ToxicityModel:
    """Learn the lexicon from at most ``max_labels`` labelled texts of each class.

    A stem is the beginning of a word, or a whole word.  It enters the lexicon
    if at least three toxic texts, and one in fifty of them, hold it and it is
    at least ``exp(least_odds)`` times as frequent there as in clean texts.
    Misspellings have log odds of their own, for which half of the stem's
    texts count as misspelled too: they weigh less than the stem, and nothing
    once clean texts show them often.  Rows without an id, a text or a label of 0 or 1 teach
    nothing.  Without toxic texts the lexicon is empty and every score is low.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("toxic"))
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    prior = math.log((counts.get(1, 0) + 1) / (counts.get(0, 0) + 9))
    drawn = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("id"), "id").limit(max_labels) for k in (0, 1)]
    # At most twice max_labels ids: small enough to send to every executor.
    texts = stored(docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("text")).where("text is not null")
                   .join(F.broadcast(drawn[0].union(drawn[1])), "id").dropDuplicates(["text"]), "labelled")
    size = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    toxic, clean = size.get(1, 0), size.get(0, 0)
    stems = F.flatten(F.transform(F.array_distinct(F.regexp_extract_all("text", F.lit(r"[\p{L}\p{N}]+"), F.lit(0))),
                                  lambda w: F.transform(F.sequence(F.lit(SHORTEST_STEM), F.greatest(F.length(w), F.lit(SHORTEST_STEM))),
                                                        lambda n: F.substring(w, F.lit(1), n))))
    found = (texts.select("toxic", F.explode(F.array_distinct(stems)).alias("stem"))
             .where(F.length("stem") >= SHORTEST_STEM).groupBy("stem")
             .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
             .where((F.col("toxic") >= max(3, toxic / 50)) & (F.col("toxic") * clean >= 10 * F.col("clean") * toxic)))
    chosen = shortest_stems(found.collect(), least_odds, toxic, clean)
    lexicon = [r.stem for r in chosen]

    def found_in(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = KnownWords(LexiconAutomaton(lexicon))
        for batch in batches:
            yield pd.DataFrame({"toxic": batch.toxic, "hits": [
                [[stem, edits, int(quoted)] for stem, edits, quoted in words.hits(text)] for text in batch.text]})

    seen = [(r.toxic, {(k, edits, bool(quoted)) for k, edits, quoted in r.hits}) for r in
            texts.select("toxic", "text").mapInPandas(found_in, "toxic int, hits array<array<int>>").collect()]
    misread = Counter((k, label) for label, hits in seen for k in {k for k, edits, _ in hits if edits})
    exact = [log_odds(r.toxic, r.clean, toxic, clean) for r in chosen]
    altered = [max(0.0, min(exact[k], log_odds(misread[k, 1] + r.toxic / 2, misread[k, 0] + r.clean / 2, toxic, clean)))
               for k, r in enumerate(chosen)]
    model = ToxicityModel(lexicon, exact, altered, 0.0, 1.0)
    base, slope = logistic([model.evidence(hits) for _, hits in seen], [label for label, _ in seen])
    drawn_odds = math.log((toxic + 1) / (clean + 9))
    return ToxicityModel(lexicon, exact, altered, base + prior - drawn_odds, slope)


def toxicity_score(model: ToxicityModel, text: str | Column = "text") -> Column:
    """Score of a whole text, 0 to 1; null and empty texts get the score of a text without evidence."""

    @F.arrow_udf("double")
    def score(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = KnownWords(LexiconAutomaton(model.stems))
        for texts in parts:
            yield pa.array([model.score(words.hits((text.as_py() or "").lower())) for text in texts], pa.float64())

    return score(text)


def held_out(id_col: str) -> Column:
    """Whether a row is in the fifth of all rows that nothing is learned from."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out fifth."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = learn_toxicity(docs, labels.where(~held_out("doc_id")))
    return (docs.select("doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"),
                        toxicity_score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
